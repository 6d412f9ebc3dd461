"""Builders for small synthetic test tables."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.operators.curation import curate
from skyledger.schemas import (
    AIRLINES_SCHEMA,
    AIRPORTS_SCHEMA,
    DELIVERED_FLIGHTS_SCHEMA,
    FLIGHTS_SCHEMA,
    ROUTE_KEY,
)
from skyledger.sources.dataset import Sources
from skyledger.sources.delimited import SourceFiles

AIRLINE_NAMES = {"XA": " Alpha ", "XB": "Beta", "XC": "Gamma"}
AIRPORT_NAMES = {"AAA": "Aport ", "BBB": "Bport", "CCC": "Cport"}


def make_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def flight(
    on: str = "2015-01-01", route: str = "AAA-BBB", landed: str | None = None, **fields
):
    """Build one flight record. The flight date ``on`` need not be a valid calendar date."""
    year, month, day = map(int, on.split("-"))
    origin, destination = route.split("-")
    return {
        "year": year,
        "month": month,
        "day": day,
        "airline": "XA",
        "flight_number": 1,
        "tail_number": "N1",
        "origin_airport": origin,
        "destination_airport": destination,
        "scheduled_departure": 1000,
        "scheduled_time": 60,
        "departure_delay": 0,
        "arrival_delay": 0,
        "diverted": 0,
        "cancelled": 0,
        "landed_at": datetime.fromisoformat(landed or "2015-01-02").replace(tzinfo=UTC),
        **fields,
    }


def flights(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, DELIVERED_FLIGHTS_SCHEMA, list(rows))


def sources(
    spark: SparkSession, *rows: dict, airports: dict = AIRPORT_NAMES
) -> Sources:
    return Sources(
        flights(spark, *rows),
        make_df(
            spark,
            AIRLINES_SCHEMA,
            [{"iata_code": c, "airline": n} for c, n in AIRLINE_NAMES.items()],
        ),
        make_df(
            spark,
            AIRPORTS_SCHEMA,
            [{"iata_code": c, "airport": n} for c, n in airports.items()],
        ),
    )


def curated(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build curated flights, adding each referenced airport to the lookup with its code as its name."""
    airport_names = {row[column]: row[column] for row in rows for column in ROUTE_KEY}
    return curate(*sources(spark, *rows, airports=airport_names))


def write_flight_file(path: Path, *rows: dict) -> None:
    csv_rows = [
        [
            "" if row.get(name) is None else str(row[name])
            for name in FLIGHTS_SCHEMA.names
        ]
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(map(",".join, [FLIGHTS_SCHEMA.names, *csv_rows])))


def write_source_files(folder: Path, *rows: dict) -> SourceFiles:
    write_flight_file(folder / "flights" / "first.csv", *rows)
    for lookup, names in (("airlines", AIRLINE_NAMES), ("airports", AIRPORT_NAMES)):
        lines = ["code,name", *(f"{code},{name}" for code, name in names.items())]
        (folder / f"{lookup}.csv").write_text("\n".join(lines))
    return SourceFiles(
        f"{folder}/flights", f"{folder}/airlines.csv", f"{folder}/airports.csv"
    )


def list_data_files(folder: str | Path) -> set[Path]:
    """List a folder's Parquet files recursively. Spark generates new file names on every write."""
    return set(Path(folder).rglob("*.parquet"))
