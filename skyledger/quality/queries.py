"""Entry points that run the data quality checks on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.quality import deliveries, fields, lines, lookups
from skyledger.scratch import new_scratch_path
from skyledger.sources.dataset import read_flights, read_sources, read_table


def quarantine_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid flight lines as typed rows and return the rejected lines with their reason."""
    raw = read_table(spark, data_dir, "flight_lines")
    return lines.quarantine(
        raw, new_scratch_path(spark, "screened-lines")
    ).rejected.read(spark)


def unmatched_flight_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the unmatched airline and airport codes that cause curation to drop flights."""
    return lookups.unmatched_codes(*read_sources(spark, data_dir))


def reconcile_curated_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly source row counts with dropped, duplicated and curated rows."""
    return lookups.reconcile_counts(*read_sources(spark, data_dir))


def lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lookup codes and shared names, with the number of affected flights."""
    return lookups.lookup_conflicts(*read_sources(spark, data_dir))


def recover_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a known airport code for each code that is missing from the lookup."""
    airports = read_table(spark, data_dir, "airports")
    return lookups.recover_airport_codes(read_flights(spark, data_dir), airports)


def route_distance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported distances with the great-circle distance between the airports."""
    airports = read_table(spark, data_dir, "airports")
    return lookups.check_distances(read_flights(spark, data_dir), airports)


def repeated_flight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flight keys, distinguishing exact duplicates from conflicting versions."""
    return deliveries.repeated_keys(read_flights(spark, data_dir))


def flight_correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field that a later delivery changed, with its old and new value."""
    return deliveries.correction_log(read_flights(spark, data_dir))


def late_rows_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving rows that a nightly incremental load would miss."""
    return deliveries.late_rows_missed(*read_sources(spark, data_dir))


def delivery_lag_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag in days until each airline's flights are first reported."""
    return deliveries.delivery_lag(read_flights(spark, data_dir))


def missing_flight_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges for which an airline delivered no flight records."""
    airlines = read_table(spark, data_dir, "airlines")
    return deliveries.missing_days(read_flights(spark, data_dir), airlines)


def profile_flight_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column: nulls, distinct values, range and maximum string length."""
    return fields.profile_columns(read_flights(spark, data_dir))


def flight_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights that violate cross-field consistency rules, per airline and rule."""
    return fields.rule_violations(read_flights(spark, data_dir))
