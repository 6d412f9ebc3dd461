"""Column profiling and field validation rules for flight records."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.outcomes import DELAY_CAUSES
from skyledger.functions.times import hhmm_to_minutes, iso_weekday
from skyledger.operators.curation import with_event_date
from skyledger.schemas import FLIGHTS_SCHEMA, INT, TEXT


def profile_columns(flights: DataFrame) -> DataFrame:
    """Profile the 31 source columns: null count, exact distinct count, range and maximum length.

    All metrics come from per-column histograms. These are partially aggregated before the shuffle
    and partitioned by value, so a high-cardinality column is spread across tasks.
    """
    histograms = []
    for data_type, value_column in ((INT, "number"), (TEXT, "text")):
        columns = [
            field.name for field in FLIGHTS_SCHEMA if field.dataType == data_type
        ]
        histograms.append(
            flights.selectExpr(
                f"posexplode(array({', '.join(columns)})) AS (position, {value_column})"
            )
            .groupBy("position", value_column)
            .agg(F.count("*").alias("n"))
            .select(
                F.get(F.lit(columns), "position").alias("column_name"),
                value_column,
                "n",
            )
        )
    # Include every column in the output even when the input is empty.
    all_columns_df = flights.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(FLIGHTS_SCHEMA.names)).alias("column_name"), F.lit(0).alias("n")
    )
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    value_counts_df = reduce(union_by_name, histograms, all_columns_df)
    return value_counts_df.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.expr("sum(IF(number IS NULL AND text IS NULL, n, 0)) AS null_count"),
        F.expr("count(number) + count(text) AS distinct_count"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.max(F.length("text")).alias("max_length"),
    )


class Rule(NamedTuple):
    """A named check that is true if satisfied, false if violated and null if not applicable."""

    name: str
    holds: Column


def _equals_sum(total_column: str, part_columns: list[str]) -> Column:
    return F.expr(
        f"{total_column} = {' + '.join(f'BIGINT({column})' for column in part_columns)}"
    )


def flight_rules() -> list[Rule]:
    """Return the field consistency rules for a flight record."""
    scheduled_minutes_sum = hhmm_to_minutes("scheduled_departure") + hhmm_to_minutes(
        "scheduled_arrival"
    )
    return [
        Rule("date", F.isnotnull("event_date")),
        Rule("clock", F.isnotnull(scheduled_minutes_sum)),
        Rule("flags", F.expr("(cancelled IN (0, 1) AND diverted IN (0, 1)) IS TRUE")),
        Rule("reason", F.expr("(cancellation_reason IS NOT NULL) = (cancelled <=> 1)")),
        Rule("weekday", F.col("day_of_week") == iso_weekday("event_date")),
        Rule(
            "elapsed", _equals_sum("elapsed_time", ["taxi_out", "air_time", "taxi_in"])
        ),
        Rule(
            "causes",
            _equals_sum("arrival_delay", [f"{cause}_delay" for cause in DELAY_CAUSES]),
        ),
    ]


def rule_violations(flights: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Count checked rows and violations per airline code and rule."""
    rule_counts = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.count(rule.holds).alias("checked"),
            F.count_if(~rule.holds).alias("violated"),
        )
        for rule in rules or flight_rules()
    ]
    return (
        with_event_date(flights)
        .groupBy("airline")
        .agg(F.array(*rule_counts).alias("results"))
        .select("airline", F.inline("results"))
    )
