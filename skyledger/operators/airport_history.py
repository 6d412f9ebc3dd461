"""The airports lookup as a slowly changing dimension. Updates are full, effective-dated rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.curation import drop_undated, with_event_date
from skyledger.operators.versions import get_max_row_per_key
from skyledger.schemas import (
    AIRPORT_DETAIL_COLUMNS,
    AIRPORT_ROLES,
    AIRPORTS_SCHEMA,
    FLIGHT_KEY,
)


def _filter_valid_updates(updates: DataFrame) -> DataFrame:
    return updates.filter("iata_code IS NOT NULL AND effective_date IS NOT NULL")


def apply_updates(airports: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest update per code into the lookup, leaving one row for each updated code.

    Updates are ordered by effective date, then update id. Other rows are unchanged, including
    duplicates.
    """
    order_columns = ["effective_date", "update_id", "airport", *AIRPORT_DETAIL_COLUMNS]
    latest = get_max_row_per_key(
        _filter_valid_updates(updates), ["iata_code"], order_columns
    ).select(*AIRPORTS_SCHEMA.names)
    return airports.join(latest, "iata_code", "left_anti").unionByName(latest)


def build_name_history(airports: DataFrame, updates: DataFrame) -> DataFrame:
    """Build non-overlapping validity periods for each code's names (SCD Type 2).

    A null bound is open-ended. The period before the first update takes its name from the lookup,
    using the name that sorts first if the code has several.
    """
    initial_names = airports.groupBy("iata_code").agg(
        F.min(F.trim("airport")).alias("name")
    )
    name_updates = get_max_row_per_key(
        _filter_valid_updates(updates),
        ["iata_code", "effective_date"],
        ["update_id", "airport"],
    ).selectExpr(
        "iata_code",
        "effective_date AS valid_from",
        "update_id",
        "trim(airport) AS name",
    )
    history_window = Window.partitionBy("iata_code").orderBy(
        F.asc_nulls_first("valid_from")
    )
    return name_updates.unionByName(initial_names, allowMissingColumns=True).withColumn(
        "valid_before", F.lead("valid_from").over(history_window)
    )


def join_names_as_of_flight(
    flights: DataFrame, airports: DataFrame, updates: DataFrame
) -> DataFrame:
    """Join each dated flight to its airport names as of the flight date.

    At most one period matches, so no flight is dropped or duplicated. The periods are derived from
    the lookups alone; as long as they are small enough to broadcast, flights are not shuffled.
    """
    name_history = build_name_history(airports, updates)
    enriched = drop_undated(with_event_date(flights)).select(
        *FLIGHT_KEY, "destination_airport"
    )
    for role in AIRPORT_ROLES:
        join_condition = F.expr(f"""{role}_airport = iata_code
                AND (valid_from IS NULL OR valid_from <= event_date)
                AND (valid_before IS NULL OR event_date < valid_before)""")
        enriched = enriched.join(name_history, join_condition, "left").selectExpr(
            *enriched.columns,
            f"update_id AS {role}_update_id",
            f"name AS {role}_airport_name",
        )
    return enriched
