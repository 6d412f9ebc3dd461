"""Track each aircraft's sequence of flights across days and airlines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.outcomes import was_flown
from skyledger.functions.times import (
    MINUTES_PER_DAY,
    actual_arrival,
    actual_departure,
    planned_departure,
)
from skyledger.operators.timelines import SLICE_COLUMN, Timeline
from skyledger.operators.versions import current_flights
from skyledger.schemas import FLIGHT_KEY

ITINERARY = Timeline(key=["tail_number"], position="departure", ties=FLIGHT_KEY)

# Guards against skew: no real aircraft flies this often in a day, but a placeholder tail number can.
MAX_SLICE_ROWS = 10_000

_LEG_COLUMNS = (
    "tail_number",
    "destination_airport",
    "scheduled_departure",
    "arrival_delay",
    "cancelled",
)


def fleet_utilization(flights: DataFrame) -> DataFrame:
    """Compute the number of active aircraft and their utilization per airline and day.

    Block minutes are the actual minutes from gate to gate; missing values count as 0.
    """
    return (
        current_flights(flights, ["tail_number", "elapsed_time", "cancelled"])
        .filter(was_flown() & F.isnotnull("tail_number"))
        .groupBy("airline", "event_date", "tail_number")
        .agg(
            F.count("*").alias("legs"),
            F.expr("sum(greatest(elapsed_time, 0)) AS minutes"),
        )
        .groupBy("airline", "event_date")
        .agg(
            F.count("*").alias("aircraft_count"),
            F.sum("legs").alias("flight_count"),
            F.avg("minutes").alias("mean_block_minutes"),
            F.max("minutes").alias("max_block_minutes"),
        )
    )


def turnarounds(flights: DataFrame, max_slice_rows: int = MAX_SLICE_ROWS) -> DataFrame:
    """Compute each flight's minutes on the ground since the aircraft's previous arrival.

    The status is ``overlap`` if it departed before that arrival, ``gap`` if it departed from
    another airport, and otherwise ``ok``. An aircraft's first flight is omitted.
    """
    legs = (
        current_flights(flights, [*_LEG_COLUMNS, "scheduled_time", "departure_delay"])
        .filter(was_flown())
        .select(
            *FLIGHT_KEY,
            "tail_number",
            "destination_airport",
            actual_departure().alias("departure"),
            actual_arrival().alias("arrival"),
        )
        .dropna()
    )
    legs = ITINERARY.with_fitted_slices(legs, max_slice_rows)
    return (
        ITINERARY.with_previous(
            legs, F.struct("destination_airport", "arrival"), "previous"
        )
        .filter("previous IS NOT NULL")
        .selectExpr(
            *FLIGHT_KEY,
            "tail_number",
            "previous.destination_airport AS previous_destination",
            "departure - previous.arrival AS ground_minutes",
            """CASE WHEN departure < previous.arrival THEN 'overlap'
                    WHEN previous.destination_airport <> origin_airport THEN 'gap'
                    ELSE 'ok' END AS status""",
        )
    )


def delay_chains(
    flights: DataFrame,
    max_gap_minutes: int = MINUTES_PER_DAY,
    max_slice_rows: int = MAX_SLICE_ROWS,
) -> DataFrame:
    """Return the root flight of each late-aircraft delay chain and the minutes it propagated.

    A flight inherits a delay if it reports a late aircraft and the aircraft's previous flight,
    scheduled to depart at most ``max_gap_minutes`` earlier, arrived late at its origin. A chain is
    a root, which does not inherit, and the consecutive inheriting flights after it.
    """
    legs = (
        current_flights(flights, [*_LEG_COLUMNS, "late_aircraft_delay"])
        .withColumn("departure", planned_departure())
        .filter(was_flown())
        .dropna(subset=["tail_number", "departure"])
    )
    legs = ITINERARY.with_fitted_slices(legs, max_slice_rows)
    lag_fields = F.struct("destination_airport", "departure", "arrival_delay")
    inherits_delay = F.expr(f"""(late_aircraft_delay > 0
             AND previous.arrival_delay > 0
             AND previous.destination_airport = origin_airport
             AND departure - previous.departure <= {max_gap_minutes}) IS TRUE""")
    flagged = ITINERARY.with_previous(legs, lag_fields, "previous").withColumn(
        "inherits", inherits_delay
    )
    return _merge_fragments(_chain_fragments(flagged)).selectExpr(
        *(f"root.{column}" for column in FLIGHT_KEY),
        "tail_number",
        "root.arrival_delay AS root_delay",
        "follower_count",
        "inherited_minutes",
    )


def _chain_fragments(flagged: DataFrame) -> DataFrame:
    """Aggregate each chain into one fragment per aircraft time slice.

    A fragment without a root continues a chain from an earlier slice. One that reaches the end of
    its slice may be continued by a later one.
    """
    slice_window = ITINERARY.within_slice()
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    root_flight = F.when(~F.col("inherits"), F.struct(*FLIGHT_KEY, "arrival_delay"))
    return (
        flagged.withColumns(
            {
                "root": F.last(root_flight, ignorenulls=True).over(running_window),
                "ends_slice": F.lead("departure").over(slice_window).isNull(),
            }
        )
        .groupBy("tail_number", SLICE_COLUMN, "root")
        .agg(
            F.count_if("inherits").alias("followers"),
            F.expr("sum(IF(inherits, late_aircraft_delay, 0)) AS minutes"),
            F.bool_or("ends_slice").alias("ends_slice"),
        )
        .filter("followers > 0 OR ends_slice")
    )


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge the fragments of each chain and sum their totals.

    Only fragments at a slice boundary, at most two per slice, go to the aircraft's shared window
    partition (a null ``lane``). The others are already complete and stay partitioned by slice.
    """
    partition_cols = ["tail_number", "lane"]
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(SLICE_COLUMN, F.isnotnull("root"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        fragments.withColumn(
            "lane", F.expr(f"IF(root IS NULL OR ends_slice, NULL, {SLICE_COLUMN})")
        )
        .withColumn("root", F.last("root", ignorenulls=True).over(running_window))
        .filter("followers > 0")
        .groupBy(*partition_cols, "root")
        .agg(
            F.sum("followers").alias("follower_count"),
            F.sum("minutes").alias("inherited_minutes"),
        )
    )
