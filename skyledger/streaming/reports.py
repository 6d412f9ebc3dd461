"""Streaming versions of the standard reports.

The state holds one row of counts per group, so it scales with the number of months and lookup
entries, not with flight volume. There is no watermark, so late-arriving records are always counted.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.outcomes import has_cancellation_reason, is_delayed, is_on_time
from skyledger.reports.standard import (
    MONTHLY_KEY,
    count_flights_by_route,
    single_flight_routes,
)
from skyledger.schemas import CURATED_SCHEMA, LONG, TEXT, schema
from skyledger.sources.table import Table
from skyledger.streaming.runs import Progress

MONTHLY_COUNTS_SCHEMA = schema(
    *(CURATED_SCHEMA[name] for name in MONTHLY_KEY),
    flight_count=LONG,
    on_time_count=LONG,
    delayed_count=LONG,
    reason_count=LONG,
)

SINGLE_FLIGHT_ROUTES_SCHEMA = schema(total_unique_routes=LONG, airline_name=TEXT)


def track_monthly_counts(
    curated: DataFrame, target: Table, config: Progress
) -> StreamingQuery:
    """Maintain flight, on-time, delay and reason counts per month, airline and origin airport."""
    counts = curated.groupBy(*MONTHLY_KEY).agg(
        F.count("*").alias("flight_count"),
        F.count_if(is_on_time()).alias("on_time_count"),
        F.count_if(is_delayed()).alias("delayed_count"),
        F.count_if(has_cancellation_reason()).alias("reason_count"),
    )
    return config.start_snapshots(counts, target)


def track_single_flight_routes(
    curated: DataFrame, target: Table, config: Progress
) -> StreamingQuery:
    """Maintain each airline's count of single-flight routes. A second flight excludes the route."""
    build_report = partial(single_flight_routes, weight="flights")
    return config.start_snapshots(count_flights_by_route(curated), target, build_report)
