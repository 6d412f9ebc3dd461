"""Entry points that run the aircraft and airport movement analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.movements import aircraft, congestion, connections, rebooking
from skyledger.sources.dataset import read_flights


def fleet_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each airline's active aircraft per day, with their mean and maximum block minutes."""
    return aircraft.fleet_utilization(read_flights(spark, data_dir))


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each aircraft's ground time between flights, and flag breaks in its itinerary."""
    return aircraft.turnarounds(read_flights(spark, data_dir))


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace late-aircraft delays back to the flight that started them."""
    return aircraft.delay_chains(read_flights(spark, data_dir))


def airport_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airport's busiest 60 minutes of scheduled movements per day."""
    return congestion.peak_periods(read_flights(spark, data_dir))


def taxi_queue_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other aircraft that are taxiing out as each flight leaves its gate."""
    return congestion.taxi_queues(read_flights(spark, data_dir))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled and missed connections per airline, airport and day."""
    return connections.missed_connections(read_flights(spark, data_dir))


def rebooking_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the next flight on the same route for every cancelled flight."""
    return rebooking.next_flights(read_flights(spark, data_dir))
