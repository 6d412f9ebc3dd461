"""Read flights, airlines and airports from delimited text files.

Parsing is permissive, so a malformed line never fails a load: blank lines and each file's header
are skipped, fields map to columns by position, missing, empty and unparseable fields become null,
and extra fields are ignored. These parsing functions are shared by batch scans, streams and
``skyledger.quality.lines``, which rejects malformed lines instead.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.functions.times import event_date
from skyledger.sources.dataset import Sources
from skyledger.sources.locations import empty_dataframe

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dialect:
    """Delimiter and quoting settings. If ``quote`` is empty, quotes are literal characters.

    A fully quoted field may contain separators, as well as quotes escaped by doubling.
    """

    separator: str = ","
    quote: str = ""

    def split(self, line: Column, limit: int = -1) -> Column:
        """Split a line into fields. Fields from position ``limit`` onward may remain unsplit."""
        separator = _escape_regex(self.separator)
        quote = _escape_regex(self.quote or "")
        # A literal comma takes Java's split fast path, which bypasses the regex engine.
        simple_split = F.split(line, "," if self.separator == "," else separator, limit)
        if not quote:
            return simple_split
        quoted_pattern = f"{quote}(?:[^{quote}]|{quote}{quote})*+{quote}"
        field_pattern = rf"(?s){separator}({quoted_pattern}(?={separator}|\z)|(?:(?!{separator}).)*+)"

        def unquote(field: Column) -> Column:
            inner = F.substring(field, 2, F.length(field) - 2)
            unescaped = F.replace(inner, F.lit(2 * self.quote), F.lit(self.quote))
            return F.when(field.rlike(rf"\A{quoted_pattern}\z"), unescaped).otherwise(
                field
            )

        fields = F.regexp_extract_all(
            F.concat(F.lit(self.separator), line), F.lit(field_pattern), 1
        )
        return F.when(
            line.contains(self.quote), F.transform(fields, unquote)
        ).otherwise(simple_split)


UNQUOTED = Dialect()
QUOTED = Dialect(quote='"')


def is_blank(column: str) -> Column:
    """Check whether a column's value is empty or contains only spaces and tabs."""
    return F.btrim(column, F.lit(" \t")) == ""


def mark_headers(text_df: DataFrame) -> DataFrame:
    """Drop blank lines from a text source and flag headers: ``file_path, line_text, is_header``.

    No built-in function identifies a file's first line without a shuffle, so an Arrow UDF is used.
    It receives one hash per line; the text stays in the JVM. A file may be read in multiple splits,
    but its header must start in the first.
    """

    @F.arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous = pa.nulls(1, pa.int64())
        for batch in batches:
            values = pa.concat_arrays([previous, batch])
            lagged, previous = values[:-1], values[-1:]
            yield pc.or_kleene(pc.is_null(lagged), pc.not_equal(batch, lagged))

    lines = text_df.filter(~is_blank("value")).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS start",
        "value AS line_text",
    )
    is_first_in_split = differs_from_previous.asNondeterministic()(
        F.xxhash64("file_path", "start")
    )
    return lines.withColumn(
        "is_header", is_first_in_split & (F.col("start") == 0)
    ).drop("start")


def parse_lines(
    lines: DataFrame, schema: StructType, dialect: Dialect = UNQUOTED
) -> DataFrame:
    """Split ``line_text`` into a ``fields`` array and add a typed column for each schema field.

    The split limit allows one extra element beyond the schema. An integer must be an optional sign
    followed by ASCII digits. Spark's cast would also accept surrounding whitespace and control
    characters, so fields are checked for these when their line contains any.
    """

    def build_cast_expr(position: int, dtype: str) -> str:
        raw_field = f"get(fields, {position})"
        is_unpadded = rf"{raw_field} RLIKE r'\A[!-~].*(?<=[!-~])\z'"
        padding_check = (
            "true" if dtype == "string" else f"(NOT spaced OR {is_unpadded})"
        )
        return f"try_cast(IF({raw_field} <> '' AND {padding_check}, {raw_field}, NULL) AS {dtype})"

    fields = dialect.split(F.col("line_text"), len(schema) + 1).alias("fields")
    has_space_or_control = F.col("line_text").rlike(r"[\x00-\x20\x7F]").alias("spaced")
    # The generator blocks predicate pushdown, which would repeat the split for each later filter.
    split_lines = lines.select(
        "*", F.inline(F.array(F.struct(fields, has_space_or_control)))
    )
    cast_exprs = (
        f"{build_cast_expr(i, f.dataType.simpleString())} AS `{f.name}`"
        for i, f in enumerate(schema)
    )
    return split_lines.selectExpr("* EXCEPT (spaced)", *cast_exprs)


def parse_files(
    text_df: DataFrame, schema: StructType, dialect: Dialect = UNQUOTED
) -> DataFrame:
    """Parse each data line of a text source into ``file_path`` and the schema's columns."""
    lines = mark_headers(text_df).filter("NOT is_header")
    return parse_lines(lines, schema, dialect).select("file_path", *schema.names)


def open_text(
    spark: SparkSession, path: str | list[str], missing_ok: bool = False
) -> DataFrame | None:
    """Read files with Spark's text source, searching directories recursively.

    Raises if the source cannot be opened. With ``missing_ok``, logs the error and returns None.
    """
    try:
        return spark.read.text(path, recursiveFileLookup=True)
    except (PySparkException, Py4JJavaError) as error:
        if not missing_ok:
            raise
        cause = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else error
        )
        log.warning(
            "Source %s could not be opened and is read as empty: %s", path, cause
        )
        return None


def scan_delimited(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    dialect: Dialect = UNQUOTED,
    missing_ok: bool = False,
) -> DataFrame:
    """Read delimited files with an explicit schema, searching directories recursively.

    Raises if the source cannot be opened. With ``missing_ok``, logs the error and returns an empty
    DataFrame.
    """
    text_df = open_text(spark, path, missing_ok)
    if text_df is None:
        return empty_dataframe(spark, schema)
    return parse_files(text_df, schema, dialect).drop("file_path")


def scan_airlines(
    spark: SparkSession,
    path: str,
    dialect: Dialect = UNQUOTED,
    missing_ok: bool = False,
) -> DataFrame:
    """Read airline codes and names."""
    return scan_delimited(spark, path, schemas.AIRLINES_SCHEMA, dialect, missing_ok)


def scan_airports(
    spark: SparkSession,
    path: str,
    dialect: Dialect = UNQUOTED,
    missing_ok: bool = False,
) -> DataFrame:
    """Read airports. Coordinates remain strings to preserve their original digits."""
    return scan_delimited(spark, path, schemas.AIRPORTS_SCHEMA, dialect, missing_ok)


def scan_flights(
    spark: SparkSession,
    path: str | list[str],
    dialect: Dialect = UNQUOTED,
    missing_ok: bool = False,
) -> DataFrame:
    """Read flight records and add their ``event_date``."""
    flights = scan_delimited(spark, path, schemas.FLIGHTS_SCHEMA, dialect, missing_ok)
    return flights.withColumn("event_date", event_date())


@dataclass(frozen=True)
class SourceFiles:
    """Input paths for the three sources. ``flights`` may also be a list of files."""

    flights: str | list[str]
    airlines: str
    airports: str
    dialect: Dialect = UNQUOTED

    def read(self, spark: SparkSession, missing_ok: bool = False) -> Sources:
        """Read all three sources.

        Load jobs leave ``missing_ok`` disabled so that a missing source cannot empty a target.
        """
        return Sources(
            scan_flights(spark, self.flights, self.dialect, missing_ok),
            scan_airlines(spark, self.airlines, self.dialect, missing_ok),
            scan_airports(spark, self.airports, self.dialect, missing_ok),
        )


def _escape_regex(text: str) -> str:
    return "".join(f"\\x{{{ord(character):X}}}" for character in text)
