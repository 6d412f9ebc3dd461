"""Referential integrity checks: the flights that lookup joins drop, duplicate or merge.

Flights are pre-aggregated by code before joining to a lookup, so hot keys cannot skew the joins.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.curation import with_event_date
from skyledger.schemas import AIRPORT_ROLES, ROUTE_KEY
from skyledger.scratch import materialize

EARTH_RADIUS_MILES = 3958.8

# The flight column used as the join key for each role.
CODE_COLUMNS = {
    "airline": "airline",
    "origin": "origin_airport",
    "destination": "destination_airport",
}


def _explode_codes_by_role(*roles: str) -> Column:
    """Unpivot a flight's code columns into one (``role``, ``code``) row per role."""
    pairs = ", ".join(f"'{role}', {CODE_COLUMNS[role]}" for role in roles)
    return F.expr(f"stack({len(roles)}, {pairs}) AS (role, code)")


def _union_lookups(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Union both lookups as ``lookup``, ``code`` and trimmed ``name``, dropping null codes."""
    return (
        airlines.selectExpr(
            "'airlines' AS lookup", "iata_code AS code", "trim(airline) AS name"
        )
        .union(airports.selectExpr("'airports'", "iata_code", "trim(airport)"))
        .filter("code IS NOT NULL")
    )


def unmatched_codes(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return codes missing from the lookups, per role, with their flight count and date range.

    A code is ``repairable`` if it would match after trimming spaces and uppercasing ASCII letters.
    """
    known_codes = _union_lookups(airlines, airports).select("lookup", "code").distinct()
    repair_lookup = known_codes.selectExpr(
        "lookup", "code AS tidied", "true AS repairable"
    )
    normalized_code = F.translate(
        F.trim("code"), string.ascii_lowercase, string.ascii_uppercase
    )
    return (
        with_event_date(flights)
        .select("event_date", _explode_codes_by_role(*CODE_COLUMNS))
        .groupBy("role", "code")
        .agg(
            F.count("*").alias("flight_count"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
        .withColumn("lookup", F.expr("IF(role = 'airline', 'airlines', 'airports')"))
        .join(known_codes, ["lookup", "code"], "left_anti")
        .withColumn("tidied", normalized_code)
        .join(repair_lookup, ["lookup", "tidied"], "left")
        .select("role", "code", "flight_count", "first_date", "last_date", "repairable")
        .fillna({"repairable": False})
    )


def reconcile_counts(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Reconcile monthly source and curated row counts, including dropped rows and join fan-out.

    A dropped row is attributed to the first lookup that fails, so every output row satisfies
    ``curated_rows = source_rows - no_airline - no_origin - no_destination + extra_rows``.
    """
    counts = flights.groupBy("year", "month", *CODE_COLUMNS.values()).agg(
        F.count("*").alias("n")
    )
    for role, column in CODE_COLUMNS.items():
        lookup = airlines if role == "airline" else airports
        match_counts = lookup.groupBy(F.col("iata_code").alias(column)).agg(
            F.count("*").alias(f"{role}_rows")
        )
        counts = counts.join(match_counts, column, "left")
    first_failure = " ".join(
        f"WHEN {role}_rows IS NULL THEN '{role}'" for role in CODE_COLUMNS
    )
    return (
        counts.selectExpr(
            "*",
            f"CASE {first_failure} END AS dropped_by",
            "coalesce(airline_rows * origin_rows * destination_rows, 0) AS copies",
        )
        .groupBy("year", "month")
        .agg(
            F.sum("n").alias("source_rows"),
            *(
                F.expr(f"sum(IF(dropped_by = '{role}', n, 0)) AS no_{role}")
                for role in CODE_COLUMNS
            ),
            F.expr("sum(n * greatest(copies - 1, 0)) AS extra_rows"),
            F.expr("sum(n * copies) AS curated_rows"),
        )
    )


def lookup_conflicts(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Find duplicate codes, which fan out joins, and shared names, which merge report groups."""
    codes_per_name = F.count("name").over(Window.partitionBy("lookup", "name"))
    conflicts = (
        _union_lookups(airlines, airports)
        .groupBy("lookup", "code", "name")
        .agg(F.count("*").alias("n"))
        .withColumn("shared", codes_per_name > 1)
        .groupBy("lookup", "code")
        .agg(
            F.sum("n").alias("lookup_rows"),
            F.count("name").alias("name_count"),
            F.bool_or("shared").alias("shares_name"),
        )
        .filter("lookup_rows > 1 OR shares_name")
    )
    flight_counts = (
        flights.selectExpr("""stack(3, 'airlines', airline,
                        'airports', origin_airport,
                        'airports', nullif(destination_airport, origin_airport))
               AS (lookup, code)""")
        .groupBy("lookup", "code")
        .agg(F.count("*").alias("flight_count"))
    )
    return conflicts.join(flight_counts, ["lookup", "code"], "left").fillna(
        {"flight_count": 0}
    )


def recover_airport_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Suggest a known airport code for each code that is missing from the lookup.

    A scheduled service uses the same airports from day to day, so every service reported under both
    an unknown and a known code counts as one vote for that mapping. The set of known codes
    collected per service is bounded by the lookup size, regardless of the number of flights.
    """
    key_cols = ["role", "airline", "flight_number", "scheduled_departure"]
    observed = (
        flights.select(*key_cols[1:], _explode_codes_by_role(*AIRPORT_ROLES))
        .dropna()
        .distinct()
    )
    observed = materialize(observed, "service-codes")
    known_codes = airports.select(F.col("iata_code").alias("code"))
    candidates = (
        observed.join(known_codes, "code", "left_semi")
        .groupBy(*key_cols)
        .agg(F.collect_set("code").alias("candidates"))
    )
    return (
        observed.join(known_codes, "code", "left_anti")
        .join(candidates, key_cols, "left")
        .selectExpr("code AS unknown_code", "explode_outer(candidates) AS candidate")
        .groupBy("unknown_code", "candidate")
        .agg(F.count("candidate").alias("n"))
        .groupBy("unknown_code")
        .agg(
            F.expr("min_by(candidate, struct(-n, candidate)) AS suggested_code"),
            F.max("n").alias("votes"),
            F.sum("n").alias("total_votes"),
        )
    )


def airport_positions(airports: DataFrame) -> DataFrame:
    """Return the minimum ``position`` per code, using only in-range, plain decimal coordinates."""

    def parse_degrees(column: str, limit: int) -> Column:
        text = F.col(column)
        value = F.when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text).try_cast("double")
        return F.when(F.abs(value) <= limit, value).alias(column)

    return (
        airports.select(
            "iata_code", parse_degrees("latitude", 90), parse_degrees("longitude", 180)
        )
        .dropna()
        .groupBy("iata_code")
        .agg(F.min(F.struct("latitude", "longitude")).alias("position"))
    )


def great_circle_miles(start: str, end: str) -> Column:
    """Compute the miles between two position columns. Numerically stable at any distance."""
    a = f"radians({start}.latitude)"
    b = f"radians({end}.latitude)"
    dlon = f"radians({end}.longitude - {start}.longitude)"
    sine = f"hypot(cos({b}) * sin({dlon}), cos({a}) * sin({b}) - sin({a}) * cos({b}) * cos({dlon}))"
    cosine = f"sin({a}) * sin({b}) + cos({a}) * cos({b}) * cos({dlon})"
    return F.expr(f"atan2({sine}, {cosine}) * {EARTH_RADIUS_MILES}")


def check_distances(
    flights: DataFrame, airports: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Count flights per route whose distance is null or too far from the great-circle distance."""
    positions = airport_positions(airports)
    counts = flights.groupBy(*ROUTE_KEY, "distance").agg(F.count("*").alias("n"))
    for role in AIRPORT_ROLES:
        counts = counts.join(
            positions.toDF(CODE_COLUMNS[role], role), CODE_COLUMNS[role]
        )
    exceeds_tolerance = (
        f"abs(distance - great_circle_miles) > {tolerance} * great_circle_miles"
    )
    return (
        counts.withColumn("great_circle_miles", great_circle_miles(*AIRPORT_ROLES))
        .groupBy(*ROUTE_KEY, "great_circle_miles")
        .agg(
            F.sum("n").alias("flight_count"),
            F.expr("sum(IF(distance IS NULL, n, 0)) AS missing_count"),
            F.expr(f"sum(IF({exceeds_tolerance}, n, 0)) AS mismatch_count"),
        )
    )
