"""Test streaming jobs across deliveries, restarting for each one and replaying the last batch."""

import pytest
from pyspark.sql import functions as F

from skyledger.operators.curation import curate
from skyledger.schemas import CURATED_SCHEMA
from skyledger.sources.table import BY_DATE, Table
from skyledger.streaming import aircraft, airports, bursts, ingest, reports
from skyledger.streaming.jobs import start_job
from skyledger.streaming.journal import append_and_read_periods
from skyledger.streaming.runs import Progress, watch_deliveries, watch_flight_files
from tests.builders import list_data_files, flight, flights, sources, write_flight_file
from tests.support import assert_same_rows, parse_timestamp


class StreamHarness:
    """Manage the input directory and checkpoint for a single streaming job."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.inbox = folder / "inbox"
        self.checkpoint = folder / "checkpoint"
        self.progress = Progress(str(self.checkpoint), state_partitions=2)
        self.result_path = f"{folder}/result"

    def deliver(self, start_query, sink, *rows):
        flights(self.spark, *rows).coalesce(1).write.mode("append").parquet(
            str(self.inbox)
        )
        return self._run(start_query, sink)

    def replay(self, start_query, sink):
        self.forget_last_commit()
        return self._run(start_query, sink)

    def forget_last_commit(self):
        """Delete the latest commit to simulate a failure between a batch's write and its commit."""
        commits_dir = self.checkpoint / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    def _run(self, start_query, sink):
        stream = watch_deliveries(self.spark, str(self.inbox))
        query = start_query(stream, sink, self.progress)
        query.awaitTermination()
        assert any(progress.numInputRows for progress in query.recentProgress)
        return sink.read(self.spark)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def with_curated_input(spark, start_query):
    _, *lookups = sources(spark)
    return lambda stream, *args: start_query(curate(stream, *lookups), *args)


def test_each_file_is_ingested_exactly_once(spark, feed):
    target = Table(CURATED_SCHEMA, feed.result_path, partition_by=BY_DATE)
    batches = [
        [flight("2015-05-01")] * 2,
        [flight(), flight("2015-02-30"), flight(airline="ZZ")],
    ]
    inputs = sources(spark, *batches[0], *batches[1])

    def run_ingest():
        stream = watch_flight_files(spark, str(feed.inbox))
        ingest.ingest_flights(
            stream, *inputs[1:], target, feed.progress
        ).awaitTermination()

    for i, rows in enumerate(batches):
        write_flight_file(feed.inbox / f"{i}.csv", *rows)
        run_ingest()
    feed.forget_last_commit()
    run_ingest()
    assert_same_rows(target.read(spark), curate(*inputs))


def test_removes_duplicates_and_keeps_corrections(feed):
    job = (ingest.drop_repeats, ingest.distinct_records_table(feed.result_path))
    feed.deliver(*job, flight(), flight(), flight(year=None))
    duplicate = flight(landed="2016-01-01")
    corrected = flight(cancellation_reason="")
    feed.deliver(*job, duplicate, corrected, flight(year=None))
    result_df = feed.replay(*job).select("year", "cancellation_reason")
    assert_same_rows(result_df, [(2015, None), (None, None), (2015, "")])


def test_late_record_updates_monthly_counts(spark, feed):
    start_query = with_curated_input(spark, reports.track_monthly_counts)
    job = (start_query, Table(reports.MONTHLY_COUNTS_SCHEMA, feed.result_path))
    feed.deliver(*job, flight(), flight(month=None))
    feed.deliver(
        *job, flight(landed="2019-01-01", arrival_delay=9, cancellation_reason="")
    )
    result_df = feed.replay(*job).drop("year", "airline_name", "origin_airport_name")
    assert_same_rows(result_df, [(1, 2, 1, 1, 1), (None, 1, 1, 0, 0)])


def test_state_partitions_are_independent_of_session_shuffle_partitions(
    spark, feed, configure
):
    configure("spark.sql.shuffle.partitions", 500)
    feed.deliver(
        aircraft.track_positions, aircraft.positions_table(feed.result_path), flight()
    )
    assert len(list((feed.checkpoint / "state" / "0").glob("[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_second_flight_retracts_single_flight_route(spark, feed):
    start_query = with_curated_input(spark, reports.track_single_flight_routes)
    job = (start_query, Table(reports.SINGLE_FLIGHT_ROUTES_SCHEMA, feed.result_path))
    result_df = feed.deliver(*job, flight(), flight(route="BBB-AAA", airline="XB"))
    assert_same_rows(result_df, [(1, "Alpha"), (1, "Beta")])
    feed.deliver(*job, flight(airline="XC"))
    assert_same_rows(feed.replay(*job), [(1, "Beta")])
    assert feed.deliver(*job, flight(route="BBB-AAA", airline="XB")).isEmpty()


def test_out_of_order_record_does_not_overwrite_newer_aircraft_position(feed):
    job = (aircraft.track_positions, aircraft.positions_table(feed.result_path))
    feed.deliver(
        *job, *(flight("2015-01-05", tail_number=tail) for tail in ("N1", "N2", "N3"))
    )
    feed.deliver(
        *job,
        flight("2015-01-04", "BBB-OLD", landed="2015-06-01"),
        flight("2015-01-09", "BBB-NOT", cancelled=1),
        flight("2015-01-05", "AAA-ACC", landed="2015-06-01", tail_number="N2"),
    )
    result_df = feed.replay(*job).select("tail_number", "airport", "report_count")
    assert_same_rows(result_df, [("N1", "BBB", 2), ("N2", "ACC", 2), ("N3", "BBB", 1)])


def test_alert_is_emitted_once_regardless_of_record_order(feed):
    def inbound(tail, **overrides):
        return flight(tail_number=tail, **{"arrival_delay": 31} | overrides)

    def outbound(tail, hhmm=1200):
        return flight(route="BBB-CCC", tail_number=tail, scheduled_departure=hhmm)

    job = (aircraft.alert_late_inbounds, aircraft.alerts_table(feed.result_path))
    feed.deliver(*job, inbound("N1"), outbound("N2"), inbound("N3"), outbound("N3"))
    same_arrival = inbound("N3", scheduled_time=61, arrival_delay=30)
    feed.deliver(
        *job, outbound("N1"), outbound("N1", 1201), inbound("N2"), same_arrival
    )
    result_df = feed.replay(*job).select("tail_number", "slack_minutes", "batch_id")
    assert_same_rows(result_df, [("N1", 29, 1), ("N2", 29, 1), ("N3", 29, 0)])


def test_windows_exclude_only_records_over_one_week_late(spark, tmp_path, feed):
    late_table = airports.late_records_table(f"{tmp_path}/too-late")

    def start_query(stream, windows_table, config):
        return airports.track_delay_windows(stream, windows_table, late_table, config)

    job = (start_query, airports.delay_windows_table(feed.result_path))
    feed.deliver(*job, flight(cancelled=1), flight("2025-01-01"))
    feed.deliver(
        *job,
        flight(landed="2015-01-08 10:00:00", departure_delay=7),
        flight(landed="2015-01-08 10:00:00.000001", departure_delay=99),
    )
    result_df = feed.replay(*job).filter("year(window_start) = 2015").drop("period")
    assert_same_rows(
        result_df,
        [
            ("AAA", parse_timestamp(f"2015-01-01 {h:02}:00"), 2, 1, 1, 7)
            for h in (8, 9, 10)
        ],
    )
    assert_same_rows(late_table.read(spark).select("departure_delay"), [(99,)])


def test_late_cancellation_merges_adjacent_bursts(feed):
    def cancelled(hhmm, reason="A"):
        return flight(scheduled_departure=hhmm, cancelled=1, cancellation_reason=reason)

    job = (bursts.track_cancellation_bursts, bursts.bursts_table(feed.result_path))
    assert (
        feed.deliver(*job, cancelled(800), cancelled(1200), cancelled(1401)).count()
        == 3
    )
    feed.deliver(
        *job,
        cancelled(1000, "B"),
        cancelled(1000, "B"),
        flight(scheduled_departure=1300),
    )
    assert_same_rows(
        feed.replay(*job).drop("period"),
        [
            (
                "AAA",
                parse_timestamp("2015-01-01 08:00"),
                parse_timestamp("2015-01-01 12:00"),
                4,
                2,
            ),
            (
                "AAA",
                parse_timestamp("2015-01-01 14:01"),
                parse_timestamp("2015-01-01 14:01"),
                1,
                0,
            ),
        ],
    )


def test_bursts_merge_across_periods_without_rewriting_other_partitions(feed):
    def cancelled(day, hhmm):
        return flight(day, scheduled_departure=hhmm, cancelled=1)

    # A period boundary falls between 2015-01-28 and 2015-01-29.
    job = (bursts.track_cancellation_bursts, bursts.bursts_table(feed.result_path))
    initial_rows = [cancelled("2015-01-28", 2100), cancelled("2015-01-29", 100)]
    initial_rows += [cancelled("2015-06-01", 0)]
    assert feed.deliver(*job, *initial_rows).count() == 3
    june_files = list_data_files(f"{feed.result_path}/period=592")
    assert_same_rows(
        feed.deliver(*job, cancelled("2015-01-28", 2300)).select(
            "burst_start", "cancelled_count"
        ),
        [
            (parse_timestamp("2015-01-28 21:00"), 3),
            (parse_timestamp("2015-06-01 00:00"), 1),
        ],
    )
    assert june_files and june_files <= list_data_files(feed.result_path)


def test_journal_compacts_files_and_reads_only_affected_partitions(spark, tmp_path):
    def sum_by_period(df):
        return df.groupBy("period").agg(F.sum("n").alias("n"))

    # Write a deliberately corrupt file so that reading this partition fails.
    (tmp_path / "period=2").mkdir()
    (tmp_path / "period=2" / "broken.parquet").write_text("not parquet")
    df = spark.range(1).selectExpr("1L AS period", "10L AS n")
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        result_df = append_and_read_periods(
            str(tmp_path), df, batch_id, sum_by_period, max_files=2
        )
        assert_same_rows(
            sum_by_period(result_df.distinct()), [(1, 10 * (batch_id + 1))]
        )
        assert len(list_data_files(tmp_path / "period=1")) <= 2


def test_backlog_is_split_into_batches_and_invalid_dates_share_a_partition(
    spark, tmp_path
):
    for day in ("2015-02-30", "2015-13-01"):
        flights(spark, flight(day)).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
    job = start_job(
        spark, "drop-repeats", f"{tmp_path}/inbox", f"{tmp_path}/job", batch_bytes=1
    )
    job.query.awaitTermination()
    assert job.query.lastProgress.batchId == 1
    assert job.result.read(spark).count() == 2
    assert len({path.parent for path in list_data_files(job.result.path)}) == 1
