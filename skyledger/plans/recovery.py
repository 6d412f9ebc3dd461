"""Recover flights dropped during curation because of a malformed or numeric code."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.curation import curate
from skyledger.quality.lookups import recover_airport_codes
from skyledger.schemas import CURATED_SCHEMA, FLIGHTS_SCHEMA, ROUTE_KEY
from skyledger.scratch import materialize, materialize_and_observe
from skyledger.sources.dataset import Sources
from skyledger.sources.merges import append_missing, prefilter_by_hash
from skyledger.sources.table import Table

_CODE_COLUMNS = ("airline", *ROUTE_KEY)

# Columns that pass through curation unchanged for a valid flight.
_PASSTHROUGH_COLUMNS = [
    name for name in FLIGHTS_SCHEMA.names if name in CURATED_SCHEMA.names
]


def reload_dropped_flights(sources: Sources, target: Table, quarantine: Table) -> None:
    """Append the dropped flights whose codes can all be repaired, and quarantine the rest.

    A code missing from its lookup is trimmed and uppercased. A numeric airport code is mapped to
    the airport that most of its scheduled services use on other days. Existing rows are unchanged,
    no watermark applies, and the operation is idempotent. The quarantine table is overwritten with
    the original records of the flights that remain unmatched.
    """
    flights, airlines, airports = sources
    # Deduplicate, since repairs depend on which codes a scheduled service used, not how often.
    services_df = flights.select(
        *_CODE_COLUMNS, "flight_number", "scheduled_departure"
    ).distinct()
    services_df = materialize(services_df, "services")
    airport_mapping_df = _build_code_mapping(
        services_df,
        ROUTE_KEY,
        airports,
        _infer_codes_by_majority(services_df, airports),
    )
    mappings = dict.fromkeys(ROUTE_KEY, airport_mapping_df)
    mappings["airline"] = _build_code_mapping(services_df, ["airline"], airlines)
    mapped_df = flights
    for column, mapping_df in mappings.items():
        mapped_df = mapped_df.join(
            mapping_df.toDF(column, f"listed_{column}"), column, "left"
        )
    is_valid = " AND ".join(f"{column} = listed_{column}" for column in _CODE_COLUMNS)
    dropped_df = materialize(
        mapped_df.filter(f"({is_valid}) IS NOT TRUE"), "dropped-flights"
    )

    repaired_df = dropped_df.withColumns(
        {column: F.col(f"listed_{column}") for column in _CODE_COLUMNS}
    )
    recovered_df = materialize(
        curate(repaired_df, airlines, airports), "rescued-flights"
    )
    append_missing(
        target, recovered_df, _find_previously_recovered(recovered_df, sources, target)
    )
    is_unmatched = " OR ".join(f"listed_{column} IS NULL" for column in _CODE_COLUMNS)
    quarantine.overwrite(
        dropped_df.filter(is_unmatched).select(*quarantine.schema.names)
    )


def _find_previously_recovered(
    recovered_df: DataFrame, sources: Sources, target: Table
) -> DataFrame:
    """Return target rows that match ``recovered_df`` by hash, excluding those from valid flights.

    A recovered flight may be identical to a valid one, whose target row must not count as an earlier
    recovery. The sources are only scanned for these if a target row matches on the full row hash.
    """
    row_hash = F.xxhash64(*CURATED_SCHEMA.names)
    # Use a sort-merge join: Spark underestimates this side and would broadcast it far over the limit.
    hashes_df = recovered_df.select(row_hash.alias("rescued_hash")).hint("merge")
    target_df = prefilter_by_hash(
        target.read_partitions_of(recovered_df).select(*CURATED_SCHEMA.names),
        recovered_df,
    )
    matched_df = target_df.join(hashes_df, row_hash == F.col("rescued_hash"), "semi")
    matched_df, match_count = materialize_and_observe(
        matched_df, "stored-twins", F.count("*")
    )
    if not match_count:
        return matched_df
    flights, *lookups = sources
    candidates_df = prefilter_by_hash(flights, matched_df.select(*_PASSTHROUGH_COLUMNS))
    return materialize(
        matched_df.exceptAll(curate(candidates_df, *lookups)), "rescued-before"
    )


def _infer_codes_by_majority(flights: DataFrame, airports: DataFrame) -> DataFrame:
    return (
        recover_airport_codes(flights, airports)
        .filter(r"unknown_code RLIKE r'\A[0-9]+\z' AND 2 * votes > total_votes")
        .selectExpr("unknown_code AS code", "suggested_code")
    )


def _build_code_mapping(
    flights: DataFrame,
    columns: list[str],
    lookup: DataFrame,
    suggestions_df: DataFrame | None = None,
) -> DataFrame:
    """Map each resolvable code in ``columns`` to its lookup code. Valid codes map to themselves."""
    valid_codes_df = lookup.select("iata_code").distinct()
    normalized_code = F.translate(F.trim("code"), ascii_lowercase, ascii_uppercase)
    codes_df = (
        flights.select(F.explode(F.array(*columns)).alias("code"))
        .distinct()
        .join(valid_codes_df.toDF("exact"), F.col("code") == F.col("exact"), "left")
        .join(valid_codes_df.toDF("tidied"), normalized_code == F.col("tidied"), "left")
    )
    if suggestions_df is not None:
        codes_df = codes_df.join(suggestions_df, "code", "left")
    best_match = F.coalesce(*codes_df.drop("code").columns).alias("listed")
    return materialize(codes_df.select("code", best_match).dropna(), "code-repairs")
