"""Explicit schemas for the source, curated and control tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from existing fields, followed by nullable ``name=type`` columns."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


AIRLINES_SCHEMA = schema(iata_code=TEXT, airline=TEXT)

AIRPORTS_SCHEMA = schema(
    iata_code=TEXT,
    airport=TEXT,
    city=TEXT,
    state=TEXT,
    country=TEXT,
    latitude=TEXT,
    longitude=TEXT,
)

AIRPORT_UPDATES_SCHEMA = schema(
    *schema(update_id=LONG), *AIRPORTS_SCHEMA, effective_date=DATE
)

# The 31 fields of a flight record, in file order.
FLIGHTS_SCHEMA = schema(
    year=INT,
    month=INT,
    day=INT,
    day_of_week=INT,
    airline=TEXT,
    flight_number=INT,
    tail_number=TEXT,
    origin_airport=TEXT,
    destination_airport=TEXT,
    scheduled_departure=INT,
    departure_time=INT,
    departure_delay=INT,
    taxi_out=INT,
    wheels_off=INT,
    scheduled_time=INT,
    elapsed_time=INT,
    air_time=INT,
    distance=INT,
    wheels_on=INT,
    taxi_in=INT,
    scheduled_arrival=INT,
    arrival_time=INT,
    arrival_delay=INT,
    diverted=INT,
    cancelled=INT,
    cancellation_reason=TEXT,
    air_system_delay=INT,
    security_delay=INT,
    airline_delay=INT,
    late_aircraft_delay=INT,
    weather_delay=INT,
)

# landed_at is when the record's file was delivered, not when the aircraft landed.
DELIVERED_FLIGHTS_SCHEMA = schema(*FLIGHTS_SCHEMA, landed_at=TIMESTAMP)

CURRENT_FLIGHTS_SCHEMA = schema(*DELIVERED_FLIGHTS_SCHEMA, event_date=DATE)

FLIGHT_KEY = ("event_date", "airline", "flight_number", "origin_airport")
ROUTE_KEY = ("origin_airport", "destination_airport")
AIRPORT_ROLES = ("origin", "destination")
AIRPORT_DETAIL_COLUMNS = ("city", "state", "country", "latitude", "longitude")

CURATED_SCHEMA = schema(
    *(field for field in FLIGHTS_SCHEMA if field.name != "airline"),
    event_date=DATE,
    airline_name=TEXT,
    total_delay=INT,
    **{
        f"{role}_airport_{attribute}": TEXT
        for role in AIRPORT_ROLES
        for attribute in ("name", *AIRPORT_DETAIL_COLUMNS)
    },
)

# Sorting by route improves compression: flights on a route share all twelve airport column values.
CURATED_SORT_COLUMNS = (*ROUTE_KEY, "airline_name", "flight_number")

RAW_LINES_SCHEMA = schema(file_name=TEXT, line_no=LONG, line_text=TEXT)

RUN_HISTORY_SCHEMA = schema(
    id=LONG,
    etl_name=TEXT,
    skip_execution=TEXT,
    full_load=TEXT,
    is_active=TEXT,
    run_date=TIMESTAMP,
    filter_col1_name=TEXT,
    filter_col1_value=TEXT,
    filter_col2_name=TEXT,
    filter_col2_value=TEXT,
)

EXCEPTION_LOG_SCHEMA = schema(
    id=LONG, etl_name=TEXT, run_id=LONG, date_time=TIMESTAMP, exception_message=TEXT
)
