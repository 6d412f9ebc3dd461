import gzip

import pytest
from pyspark.errors import AnalysisException
from skyledger.schemas import FLIGHTS_SCHEMA, INT, TEXT, schema
from skyledger.sources import delimited
from tests.builders import write_source_files
from tests.support import assert_same_rows

THREE_FIELD_SCHEMA = schema(a=INT, b=TEXT, c=INT)

# Synthetic malformed input: (line, expected row with quoting off, expected row with quoting on).
MALFORMED_LINE_CASES = [
    ('0005,"p,q",7', (5, '"p', None), (5, "p,q", 7)),
    ("12.0,,8", (None, None, 8), (None, None, 8)),
    ("1,b", (1, "b", None), (1, "b", None)),
    ("2,c,3,extra", (2, "c", 3), (2, "c", 3)),
    ('x,"",6', (None, '""', 6), (None, None, 6)),
    ("+7, d , 5", (7, " d ", None), (7, " d ", None)),
    ('"9",#,2147483648', (None, "#", None), (9, "#", None)),
    (",,", (None, None, None), (None, None, None)),
    ("4,e,5" + "," * 50_000, (4, "e", 5), (4, "e", 5)),
    ("5,f,6" + "," * 1_100_000, (5, "f", 6), (5, "f", 6)),
    ('6,"g,""h""",7' + ',""' * 50_000, (6, '"g', None), (6, 'g,"h"', 7)),
    ("\f", (None, None, None), (None, None, None)),
    ("２０１５,i,٣", (None, "i", None), (None, "i", None)),
    ("\x001,\x00j,2\x7f", (None, "\x00j", None), (None, "\x00j", None)),
    ("-0,k k,-2147483648", (0, "k k", -(2**31)), (0, "k k", -(2**31))),
    ("+,l,1.", (None, "l", None), (None, "l", None)),
    ("1L,m,1e1", (None, "m", None), (None, "m", None)),
    ("\u00a01,n,1\u0085", (None, "n", None), (None, "n", None)),
    ("a,b,c", (None, "b", None), (None, "b", None)),
]


@pytest.mark.parametrize(
    ("dialect", "reading"), [(delimited.UNQUOTED, 1), (delimited.QUOTED, 2)]
)
def test_each_data_line_parses_to_one_row(spark, tmp_path, dialect, reading):
    (tmp_path / "a.csv").write_text(
        "\n".join(["", "a,b,c", " \t", *(case[0] for case in MALFORMED_LINE_CASES)])
    )
    df = delimited.scan_delimited(spark, str(tmp_path), THREE_FIELD_SCHEMA, dialect)
    assert_same_rows(df, [case[reading] for case in MALFORMED_LINE_CASES])


def test_recursive_scan_skips_header_of_each_file(spark, tmp_path):
    (tmp_path / "may").mkdir()
    (tmp_path / "may" / "a.csv").write_bytes("\ufeffA;B;C\r\n1;'é;x';2\r\n".encode())
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"0;first line;0\n3;y;4"))
    (tmp_path / "c.csv").write_text("a;b;c")
    df = delimited.scan_delimited(
        spark, str(tmp_path), THREE_FIELD_SCHEMA, delimited.Dialect(";", "'")
    )
    assert_same_rows(df, [(1, "é;x", 2), (3, "y", 4)])


def test_flight_columns_are_mapped_by_position(spark, tmp_path):
    (tmp_path / "a.csv").write_text("any header\n" + ",".join(map(str, range(1, 32))))
    row = delimited.scan_flights(spark, str(tmp_path)).first()
    assert [int(row[name]) for name in FLIGHTS_SCHEMA.names] == list(range(1, 32))
    assert (row.airline, row.distance, row.event_date.isoformat()) == (
        "5",
        18,
        "0001-02-03",
    )


def test_coordinates_preserve_trailing_zeros(spark, tmp_path):
    (tmp_path / "a.csv").write_text("header\nAAA,Aport,A,ST,Land,40.500,")
    df = delimited.scan_airports(spark, str(tmp_path)).select("latitude", "longitude")
    assert_same_rows(df, [("40.500", None)])


def test_missing_source_raises_unless_missing_ok(spark, tmp_path, caplog):
    missing_sources = delimited.SourceFiles(*(f"{tmp_path}/lost-{i}" for i in range(3)))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        missing_sources.read(spark)
    source_dfs = write_source_files(tmp_path).read(spark)
    for empty_df, source_df in zip(
        missing_sources.read(spark, missing_ok=True), source_dfs, strict=True
    ):
        assert empty_df.dtypes == source_df.dtypes
        assert empty_df.isEmpty()
    assert all(f"lost-{i}" in caplog.text for i in range(3))


def test_missing_ok_handles_unknown_filesystem_scheme(spark, caplog):
    assert delimited.scan_airlines(
        spark, "nowhere://landing/airlines", missing_ok=True
    ).isEmpty()
    assert 'No FileSystem for scheme "nowhere"' in caplog.text


def test_header_is_skipped_once_per_file_across_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 4000)
    configure("spark.sql.files.openCostInBytes", 0)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text("\n \n" + "1,x,2\n" * 3001)
    df = delimited.scan_delimited(spark, str(tmp_path), THREE_FIELD_SCHEMA)
    assert df.rdd.getNumPartitions() > 6
    assert_same_rows(df.filter("a = 1"), [(1, "x", 2)] * 6000)
