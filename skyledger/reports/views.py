"""The standard reports as catalog views, for SQL clients and dashboards.

Views are stored as SQL text and resolved at query time, so they always reflect the table's current
data. Tests verify that these definitions match those in ``skyledger.reports.standard``.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.outcomes import CANCELLATION_REASONS

_REASON_CASES = " ".join(
    f"WHEN '{code}' THEN '{label}'" for code, label in CANCELLATION_REASONS.items()
)


class View(NamedTuple):
    """A report's catalog view name and its SQL template, which selects from ``{table}``."""

    name: str
    query: str


VIEWS = {
    "monthly_flights": View(
        "task1_view",
        """SELECT count(*) AS flight_count, year, month, airline_name, origin_airport_name
           FROM {table}
           GROUP BY ALL""",
    ),
    "on_time_ratio": View(
        "task2_view",
        """SELECT round(count_if(arrival_delay <= 0) / count(*), 6) AS ontime_percnt, airline_name
           FROM {table}
           WHERE airline_name IS NOT NULL
           GROUP BY airline_name
           HAVING count_if(arrival_delay <= 0) > 0""",
    ),
    "delayed_flights": View(
        "task3_view",
        """SELECT count(*) AS delayed_flights_count, airline_name
           FROM {table}
           WHERE total_delay > 0
           GROUP BY airline_name
           ORDER BY delayed_flights_count DESC, airline_name""",
    ),
    "cancellation_reasons": View(
        "task4_view",
        """SELECT count(*) AS total_cancelled, label AS cancellation_reason, origin_airport_name
           FROM (SELECT CASE cancellation_reason {reason_cases} END AS label, origin_airport_name
                 FROM {table}
                 WHERE cancellation_reason IS NOT NULL)
           GROUP BY label, origin_airport_name""",
    ),
    "single_flight_routes": View(
        "task6_view",
        """WITH tallies AS (SELECT origin_airport, destination_airport, airline_name, count(*) AS n
                            FROM {table}
                            GROUP BY ALL),
                flown_once AS (SELECT max(airline_name) AS airline_name
                               FROM tallies
                               GROUP BY origin_airport, destination_airport
                               HAVING sum(n) = 1)
           SELECT count(*) AS total_unique_routes, airline_name
           FROM flown_once
           GROUP BY airline_name""",
    ),
}


def publish_views(
    spark: SparkSession, table_name: str, temporary: bool = False
) -> None:
    """Create or replace the five views over a curated table, in the current database.

    A ``temporary`` view is session-scoped and may also be defined over another temporary view.
    """
    view_type = "TEMPORARY VIEW" if temporary else "VIEW"
    for view in VIEWS.values():
        query = view.query.format(table=table_name, reason_cases=_REASON_CASES)
        spark.sql(f"CREATE OR REPLACE {view_type} {view.name} AS {query}")


def read_views(spark: SparkSession) -> dict[str, DataFrame]:
    """Return the published views as DataFrames, keyed by report name."""
    return {report_name: spark.table(view.name) for report_name, view in VIEWS.items()}
