"""Strict validation of raw flight lines, as an alternative to the permissive file reader."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import event_date
from skyledger.schemas import (
    DATE,
    FLIGHTS_SCHEMA,
    INT,
    RAW_LINES_SCHEMA,
    ROUTE_KEY,
    TEXT,
    schema,
)
from skyledger.scratch import materialize
from skyledger.sources.delimited import is_blank, parse_lines
from skyledger.sources.table import Table

ACCEPTED = schema(*FLIGHTS_SCHEMA, event_date=DATE)
REJECTED = schema(*RAW_LINES_SCHEMA, reason=TEXT, bad_column=TEXT)


class ValidationResult(NamedTuple):
    """The accepted and rejected tables, which together contain every data line."""

    accepted: Table
    rejected: Table


def filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Drop blank lines and each file's header (its first non-blank line)."""
    non_blank_df = lines_df.filter(~is_blank("line_text"))
    headers_df = non_blank_df.groupBy("file_name").agg(
        F.min("line_no").alias("line_no")
    )
    # Including line_no in the join key avoids skew from a very large file if the join shuffles.
    return non_blank_df.join(
        materialize(headers_df, "headers"), ["file_name", "line_no"], "left_anti"
    )


def validate(lines_df: DataFrame) -> DataFrame:
    """Parse each line and add its first rejection ``reason``, or null if the line is valid.

    Checks run in this order: ``field_count``, ``bad_integer``, ``bad_date`` and ``missing_code``.
    For ``bad_integer`` and ``missing_code``, ``bad_column`` names the first invalid column.
    """
    bad_integer_conditions = {
        field.name: f"{field.name} IS NULL AND get(fields, {position}) <> ''"
        for position, field in enumerate(FLIGHTS_SCHEMA)
        if field.dataType == INT
    }
    missing_code_conditions = {
        column: f"{column} IS NULL" for column in ("airline", *ROUTE_KEY)
    }
    rejection_conditions = {
        "field_count": f"size(fields) <> {len(FLIGHTS_SCHEMA)}",
        "bad_integer": "bad_integer IS NOT NULL",
        "bad_date": "event_date IS NULL",
        "missing_code": "missing_code IS NOT NULL",
    }
    return (
        parse_lines(lines_df, FLIGHTS_SCHEMA)
        .withColumn("bad_integer", _first_matching_label(bad_integer_conditions))
        .withColumns(
            {
                "event_date": event_date(),
                "missing_code": _first_matching_label(missing_code_conditions),
            }
        )
        .withColumn("reason", _first_matching_label(rejection_conditions))
        .selectExpr(
            "* EXCEPT (fields, bad_integer, missing_code)",
            """CASE reason WHEN 'bad_integer' THEN bad_integer
                           WHEN 'missing_code' THEN missing_code END AS bad_column""",
        )
    )


def _first_matching_label(conditions: dict[str, str]) -> Column:
    branches = (
        f"WHEN {condition} THEN '{label}'" for label, condition in conditions.items()
    )
    return F.expr(f"CASE {' '.join(branches)} END")


def quarantine(lines_df: DataFrame, output_dir: str) -> ValidationResult:
    """Write valid lines as typed flights, and invalid lines with their position and reason.

    Both tables are partitions of a single write to a new ``output_dir``, so each line is parsed
    only once and either both tables are committed or neither is.
    """
    validated_df = validate(filter_data_lines(lines_df)).withColumns(
        {
            "verdict": F.expr("IF(reason IS NULL, 'accepted', 'rejected')"),
            "line_text": F.expr("IF(reason IS NULL, NULL, line_text)"),
        }
    )
    validated_df.write.partitionBy("verdict").parquet(output_dir)
    return ValidationResult(
        Table(ACCEPTED, f"{output_dir}/verdict=accepted"),
        Table(REJECTED, f"{output_dir}/verdict=rejected"),
    )
