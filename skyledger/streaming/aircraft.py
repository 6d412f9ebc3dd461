"""Streaming jobs that track aircraft positions and flag departures at risk from late arrivals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.outcomes import was_flown
from skyledger.functions.times import MINUTES_PER_DAY, period_index, to_timestamp
from skyledger.operators.curation import with_planned_departure
from skyledger.schemas import INT, LONG, TEXT, TIMESTAMP, schema
from skyledger.scratch import cached, materialize
from skyledger.sources.merges import upsert
from skyledger.sources.table import Table
from skyledger.streaming.journal import append_and_read_periods
from skyledger.streaming.runs import Progress

POSITIONS_SCHEMA = schema(
    tail_number=TEXT,
    last_departure=TIMESTAMP,
    airport=TEXT,
    arrival_delay=INT,
    report_count=LONG,
)

ALERTS_SCHEMA = schema(
    tail_number=TEXT,
    airport=TEXT,
    inbound_arrival=TIMESTAMP,
    outbound_departure=TIMESTAMP,
    slack_minutes=LONG,
)

# A departure matches an arrival if it is planned within this many minutes after the planned arrival.
MAX_TURNAROUND_MINUTES = 180

# Minimum ground time an aircraft needs between flights.
MIN_TURNAROUND_MINUTES = 30

# Number of hash partitions in the positions table. A batch overwrites only those it changes.
_POSITION_BUCKETS = 8

_TURNAROUND_KEY = ["slot", "tail_number", "airport"]


def positions_table(path: str) -> Table:
    """Return the output table for ``track_positions``."""
    return Table(schema(*POSITIONS_SCHEMA, bucket=INT), path, partition_by=("bucket",))


def track_positions(
    flights: DataFrame, positions: Table, config: Progress
) -> StreamingQuery:
    """Track each aircraft's last known airport: the destination of its latest completed flight.

    Flights are ordered by planned departure, then delivery time, so a late-arriving record of an
    older flight never overwrites a newer position. The state holds one row per aircraft, and each
    batch upserts the changed rows.
    """
    report = F.struct("departure", "landed_at", "destination_airport", "arrival_delay")
    latest_positions = (
        with_planned_departure(flights)
        .filter(was_flown() & (F.col("diverted") == 0))
        .dropna(subset=["tail_number", "destination_airport"])
        .groupBy("tail_number")
        .agg(F.max(report).alias("latest"), F.count("*").alias("report_count"))
        .select(
            "tail_number",
            to_timestamp("latest.departure").alias("last_departure"),
            F.col("latest.destination_airport").alias("airport"),
            "latest.arrival_delay",
            "report_count",
            F.expr(f"pmod(hash(tail_number), {_POSITION_BUCKETS}) AS bucket"),
        )
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df.repartition("bucket")) as updates:
            upsert(positions, updates, ["bucket", "tail_number"])

    return config.start_aggregate(latest_positions, "update", write_batch)


def alerts_table(path: str) -> Table:
    """Return the output table for ``alert_late_inbounds``, partitioned by originating batch."""
    return Table(
        schema(*ALERTS_SCHEMA, batch_id=LONG), path, partition_by=("batch_id",)
    )


def alert_late_inbounds(
    flights: DataFrame, alerts: Table, config: Progress, period_days: int = 7
) -> StreamingQuery:
    """Alert once for each departure left with too little turnaround time by a late inbound flight.

    The two records may arrive in either order and arbitrarily far apart, so both are journalled in
    periods of ``period_days``. The alert is emitted by the first batch in which both are available.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        events = _extract_ground_events(batch_df).withColumn(
            "period",
            period_index(
                f"slot * {MAX_TURNAROUND_MINUTES}", period_days * MINUTES_PER_DAY
            ),
        )
        journal_path = f"{config.checkpoint}/journal"
        is_new = F.col("batch_id") == batch_id
        history = append_and_read_periods(
            journal_path, events, batch_id, lambda df: df.distinct()
        )
        # Only events that share a join key (slot, aircraft, airport) with this batch are relevant.
        batch_keys = materialize(
            history.filter(is_new).select(*_TURNAROUND_KEY), "new-stands"
        )
        alerts.replace_partitions(
            _detect_alerts(history.join(batch_keys, _TURNAROUND_KEY, "semi")).filter(
                is_new
            )
        )

    required_columns = ["tail_number", "origin_airport", "destination_airport"]
    required_columns += ["departure", "scheduled_time", "arrival_delay"]
    return config.start_batches(
        with_planned_departure(flights).select(*required_columns), write_batch
    )


def _extract_ground_events(flights: DataFrame) -> DataFrame:
    """Return distinct departures and late arrivals, bucketed into time slots for a range join.

    ``actual`` is set on arrivals only. An arrival can match departures in its own slot or the next.
    """
    departures = flights.select(
        "tail_number",
        F.col("origin_airport").alias("airport"),
        F.col("departure").alias("planned"),
        period_index("departure", MAX_TURNAROUND_MINUTES).alias("slot"),
    )
    slot = period_index("planned", MAX_TURNAROUND_MINUTES)
    arrivals = (
        flights.filter("arrival_delay > 0")
        .selectExpr(
            "tail_number",
            "destination_airport AS airport",
            "departure + scheduled_time AS planned",
            "departure + scheduled_time + arrival_delay AS actual",
        )
        .withColumn("slot", F.explode(F.array(slot, slot + 1)))
    )
    return (
        arrivals.dropna()
        .unionByName(departures.dropna(), allowMissingColumns=True)
        .distinct()
    )


def _detect_alerts(events: DataFrame) -> DataFrame:
    """Detect alerts in journalled events, tagging each with the first batch that had both flights.

    A slot has at most one distinct departure per minute, which bounds the join fan-out per arrival.
    """
    first_seen = events.groupBy(*_TURNAROUND_KEY, "planned", "actual").agg(
        F.min("batch_id").alias("seen")
    )
    departures = first_seen.filter("actual IS NULL").selectExpr(
        *_TURNAROUND_KEY, "planned AS departure", "seen AS departure_seen"
    )
    return (
        first_seen.filter("actual IS NOT NULL")
        .join(departures, _TURNAROUND_KEY)
        .filter(
            f"departure > planned AND departure <= planned + {MAX_TURNAROUND_MINUTES}"
        )
        .filter(f"departure - actual < {MIN_TURNAROUND_MINUTES}")
        .groupBy(*_TURNAROUND_KEY, "actual", "departure")
        .agg(F.min(F.greatest("seen", "departure_seen")).alias("batch_id"))
        .select(
            "tail_number",
            "airport",
            to_timestamp("actual").alias("inbound_arrival"),
            to_timestamp("departure").alias("outbound_departure"),
            F.expr("departure - actual AS slack_minutes"),
            "batch_id",
        )
    )
