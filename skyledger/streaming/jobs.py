"""Registry and launcher for the streaming jobs exposed by the CLI."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.curation import curate
from skyledger.schemas import CURATED_SCHEMA
from skyledger.sources.dataset import read_table
from skyledger.sources.table import Table
from skyledger.streaming import aircraft, airports, bursts, ingest, reports
from skyledger.streaming.runs import Progress, watch_deliveries, watch_flight_files

BATCH_BYTES = 8 << 30

JOBS = {
    "ingest": "Curate delimited flight files into a target as they appear.",
    "drop-repeats": "Pass each distinct record on once.",
    "monthly-counts": "Keep flight counts per month, airline and origin airport.",
    "single-flight-routes": "Keep each airline's count of once-flown routes.",
    "positions": "Keep each aircraft's last known airport.",
    "late-inbound-alerts": "Alert where a late arrival leaves too little time to turn around.",
    "delay-windows": "Keep departure counts per airport in sliding three-hour windows.",
    "cancellation-bursts": "Group each airport's cancellations into bursts.",
}


class RunningJob(NamedTuple):
    """A started streaming query and its output table."""

    query: StreamingQuery
    result: Table


def start_job(
    spark: SparkSession,
    name: str,
    inbox: str,
    folder: str,
    data_dir: str | None = None,
    interval: str | None = None,
    by_month: bool = False,
    batch_bytes: int = BATCH_BYTES,
    state_partitions: int = Progress.state_partitions,
) -> RunningJob:
    """Start or resume one of ``JOBS``, storing its checkpoint and output tables under ``folder``.

    ``ingest`` reads delimited files from ``inbox``; the other jobs read Parquet. Jobs that curate
    flights load their lookup tables from ``data_dir``. ``by_month`` makes ``drop-repeats``
    partition by month instead of by day, which suits small volumes. A backlog is processed in
    batches of about ``batch_bytes``.
    """
    output_path = f"{folder}/result"
    config = Progress(f"{folder}/checkpoint", interval, state_partitions)
    read_stream = watch_flight_files if name == "ingest" else watch_deliveries
    flights = read_stream(spark, inbox, maxBytesPerTrigger=batch_bytes)

    def read_lookups() -> list[DataFrame]:
        if data_dir is None:
            raise ValueError(
                f"The job {name} needs a data folder with airlines and airports"
            )
        return [
            read_table(spark, data_dir, table) for table in ("airlines", "airports")
        ]

    match name:
        case "ingest":
            target = Table(CURATED_SCHEMA, output_path)
            query = ingest.ingest_flights(flights, *read_lookups(), target, config)
        case "drop-repeats":
            target = ingest.distinct_records_table(output_path, by_month)
            query = ingest.drop_repeats(flights, target, config)
        case "monthly-counts":
            target = Table(reports.MONTHLY_COUNTS_SCHEMA, output_path)
            query = reports.track_monthly_counts(
                curate(flights, *read_lookups()), target, config
            )
        case "single-flight-routes":
            target = Table(reports.SINGLE_FLIGHT_ROUTES_SCHEMA, output_path)
            curated = curate(flights, *read_lookups())
            query = reports.track_single_flight_routes(curated, target, config)
        case "positions":
            target = aircraft.positions_table(output_path)
            query = aircraft.track_positions(flights, target, config)
        case "late-inbound-alerts":
            target = aircraft.alerts_table(output_path)
            query = aircraft.alert_late_inbounds(flights, target, config)
        case "delay-windows":
            target = airports.delay_windows_table(output_path)
            late_records = airports.late_records_table(f"{folder}/too-late")
            query = airports.track_delay_windows(flights, target, late_records, config)
        case "cancellation-bursts":
            target = bursts.bursts_table(output_path)
            query = bursts.track_cancellation_bursts(flights, target, config)
        case _:
            raise ValueError(f"Unknown streaming job {name!r}; there are {list(JOBS)}")
    return RunningJob(query, target)
