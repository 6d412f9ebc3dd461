"""Entry points that run the network analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.network import components, journeys, pagerank, paths
from skyledger.operators.queries import curate_flights
from skyledger.sources.dataset import read_flights


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by their PageRank score in the flight network."""
    return pagerank.pagerank(curate_flights(spark, data_dir))


def fewest_legs_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fewest legs between any two airports in each airline's network."""
    return paths.fewest_legs(curate_flights(spark, data_dir))


def shortest_route_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest flown distance between any two airports."""
    return paths.shortest_miles(curate_flights(spark, data_dir))


def daily_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each airline's daily network."""
    return components.daily_components(curate_flights(spark, data_dir))


def earliest_arrival_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest arrival at each airport from the busiest hub, per day."""
    return journeys.earliest_arrivals(read_flights(spark, data_dir))
