from skyledger.quality import lines
from skyledger.schemas import FLIGHTS_SCHEMA, RAW_LINES_SCHEMA
from skyledger.sources.dataset import read_table
from tests.builders import make_df
from tests.support import assert_same_rows


def line(**overrides):
    defaults = {"year": "2015", "month": "1", "day": "+02", "airline": "XA"}
    defaults |= {"origin_airport": "AAA", "destination_airport": "BBB"}
    return ",".join(
        (defaults | overrides).get(name, "") for name in FLIGHTS_SCHEMA.names
    )


def test_rejected_line_reports_first_validation_error(spark, tmp_path):
    # These malformed lines are synthetic test data.
    errors_by_line = {
        line(year="x") + ",": ("field_count", None),
        line(day="32", taxi_out="١٢", distance="1.0"): ("bad_integer", "taxi_out"),
        line(weather_delay="2147483648"): ("bad_integer", "weather_delay"),
        line(day="32", airline=""): ("bad_date", None),
        line(origin_airport="", destination_airport=""): (
            "missing_code",
            "origin_airport",
        ),
    }
    raw_lines = [" \t", "header", line(), "", *errors_by_line]
    rows = [
        {"file_name": "a", "line_no": n, "line_text": text}
        for n, text in enumerate(raw_lines)
    ]
    accepted, rejected = lines.quarantine(
        make_df(spark, RAW_LINES_SCHEMA, rows), f"{tmp_path}/out"
    )
    assert_same_rows(accepted.read(spark).select("day", "tail_number"), [(2, None)])
    assert_same_rows(
        rejected.read(spark).select("line_text", "reason", "bad_column"),
        [(text, *error) for text, error in errors_by_line.items()],
    )


def test_every_data_line_is_either_accepted_or_rejected(spark, tmp_path, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "flight_lines")
    counts = [
        table.read(spark).count()
        for table in lines.quarantine(raw_df, f"{tmp_path}/out")
    ]
    assert min(counts) > 0
    assert sum(counts) == lines.filter_data_lines(raw_df).count()
