"""Tests for the execution plan properties that determine whether the jobs scale."""

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from skyledger import scratch
from skyledger.movements import connections
from skyledger.movements import queries as movements
from skyledger.movements.aircraft import turnarounds
from skyledger.movements.congestion import taxi_queues
from skyledger.network import queries as network
from skyledger.operators import queries as operators
from skyledger.operators.curation import curate
from skyledger.operators.versions import current_flights
from skyledger.plans import loads, recovery, repairs
from skyledger.quality import deliveries
from skyledger.reports import queries as reports
from skyledger.schemas import (
    AIRPORT_UPDATES_SCHEMA,
    AIRPORTS_SCHEMA,
    DELIVERED_FLIGHTS_SCHEMA,
    ROUTE_KEY,
)
from skyledger.sources import merges
from skyledger.sources.dataset import Sources, read_flights
from skyledger.sources.table import BY_MONTH, Table
from skyledger.statements import load_statement
from tests.builders import list_data_files, flight, make_df, sources
from tests.support import assert_matches_sql, assert_same_rows, to_tuples

COMPLETED_FLIGHT_FIELDS = {
    "flight_number": "id",
    "destination_airport": "'B'",
    "scheduled_time": "60",
}
COMPLETED_FLIGHT_FIELDS |= dict.fromkeys(
    ["departure_delay", "arrival_delay", "cancelled"], "0"
)


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 2000)

    def get_executed_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_executed_plan


@pytest.fixture
def saved(monkeypatch):
    """Capture every DataFrame written to a table so that its plan can be inspected."""
    saved_dfs, original_save = [], Table._save

    def capture_save(table, df, *args):
        saved_dfs.append(df)
        original_save(table, df, *args)

    monkeypatch.setattr(Table, "_save", capture_save)
    return saved_dfs


def find_flight_scans(plan):
    return re.findall(
        r"FileScan parquet \[(.*?)\].*flights\.parquet", re.sub(r"#\d+", "", plan)
    )


def count_shuffled_rows(df):
    """Execute the DataFrame and return the total shuffle records written by its plan."""

    def sum_shuffle_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def make_skewed_flights(spark, **fields):
    """Materialize 40,000 flights from one airport on one day. Fields are SQL expressions over ``id``."""
    common_fields = {
        "year": "2015",
        "month": "1",
        "day": "1",
        "airline": "'XA'",
        "origin_airport": "'A'",
    }
    fields |= common_fields | {"landed_at": "timestamp_seconds(id % 3)"}
    columns = (
        f"{fields.get(name, 'NULL')} AS {name}"
        for name in DELIVERED_FLIGHTS_SCHEMA.names
    )
    flights_df = (
        spark.range(40_000, numPartitions=8)
        .selectExpr(*columns)
        .to(DELIVERED_FLIGHTS_SCHEMA)
    )
    return scratch.materialize(flights_df, "flights")


def two_month_sources(spark):
    """Materialize sources with 20 flights each in January and February. CCC appears only in February."""
    routes = [(1, "BBB-AAA"), (1, "AAA-BBB"), (2, "CCC-BBB"), (2, "BBB-CCC")]
    rows = [
        flight(f"2015-{month}-{day}", route)
        for day in range(1, 11)
        for month, route in routes
    ]
    flights_df, *lookups = sources(spark, *rows)
    source_dfs = (
        flights_df.repartition(4),
        *(lookup.coalesce(1) for lookup in lookups),
    )
    return Sources(*(scratch.materialize(df, "source") for df in source_dfs))


def assert_joins_after_shuffle(plan):
    post_shuffle_plan, _ = plan.split("ShuffleQueryStage")
    assert post_shuffle_plan.count("BroadcastHashJoin") == 3


def test_curation_broadcasts_small_lookups_without_shuffle(spark, small_dir, plan_of):
    plan = plan_of(operators.curate_flights(spark, small_dir))
    assert plan.count("BroadcastHashJoin") == 3
    assert "ShuffleQueryStage" not in plan


def test_lookups_above_threshold_are_not_broadcast(
    spark, small_dir, plan_of, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    result_df = operators.curate_flights(spark, small_dir)
    assert "Broadcast" not in plan_of(result_df)
    assert_matches_sql(
        result_df, small_dir, load_statement("skyledger.operators", "curate_flights")
    )


def test_airport_update_shuffles_only_affected_months_before_lookup_joins(
    spark, tmp_path, saved, plan_of
):
    inputs = two_month_sources(spark)
    target = loads.curated_table(f"{tmp_path}/target", BY_MONTH)
    update = {
        "iata_code": "CCC",
        "airport": "Renamed",
        "effective_date": date(2015, 6, 1),
    }
    airports = Table(AIRPORTS_SCHEMA, f"{tmp_path}/airports")
    loads.full_load(inputs, target)
    repairs.merge_airport_updates(
        inputs, make_df(spark, AIRPORT_UPDATES_SCHEMA, [update]), airports, target
    )
    loaded_df, restated_df, _ = saved
    assert_joins_after_shuffle(plan_of(loaded_df))
    assert_joins_after_shuffle(plan_of(restated_df))
    assert count_shuffled_rows(restated_df) == 20
    assert_same_rows(
        target.read(spark), curate(*inputs._replace(airports=airports.read(spark)))
    )


def test_delta_load_shuffles_only_new_flights_before_lookup_joins(
    spark, tmp_path, saved, plan_of
):
    inputs = two_month_sources(spark)
    target = loads.curated_table(f"{tmp_path}/target", BY_MONTH)
    watermark = loads.delta_load(inputs, target, date(2015, 2, 5))
    assert_joins_after_shuffle(plan_of(saved[0]))
    assert count_shuffled_rows(saved[0]) == 10
    assert loads.delta_load(inputs, target, watermark) == watermark == date(2015, 2, 10)
    assert_same_rows(
        target.read(spark), curate(*inputs).filter("month = 2 AND day > 5")
    )


def test_delta_load_rerun_compares_rows_after_single_shuffle(
    spark, tmp_path, monkeypatch, plan_of
):
    inputs = two_month_sources(spark)
    target = loads.curated_table(f"{tmp_path}/target", BY_MONTH)
    comparisons = []
    monkeypatch.setattr(
        merges, "materialize", lambda df, _: comparisons.append(df) or df
    )
    for _ in range(2):
        assert loads.delta_load(inputs, target, date(2015, 2, 5)) == date(2015, 2, 10)
    [missing_df] = comparisons
    assert "Aggregate" not in plan_of(missing_df).partition("ShuffleQueryStage")[2]
    assert count_shuffled_rows(missing_df) == 20
    assert missing_df.isEmpty()


def test_except_all_partition_count_scales_with_row_count(spark):
    missing_df = merges._except_all_bounded(
        spark.range(3), spark.range(2), 1_000 * merges._COMPARED_ROWS_PER_TASK
    )
    assert missing_df.rdd.getNumPartitions() == 1_000


def test_load_lowers_advisory_partition_size_unless_configured(spark, tmp_path, saved):
    config_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session = spark.newSession()
    inputs = sources(session, flight())
    target = loads.curated_table(f"{tmp_path}/target")
    loads.full_load(inputs, target)
    assert session.conf.get(config_key, None) is None
    assert not any(table.isTemporary for table in session.catalog.listTables())
    session.conf.set(config_key, "256m")
    loads.full_load(inputs, target)
    assert [df.sparkSession.conf.get(config_key) for df in saved] == ["32m", "256m"]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_load_writes_one_file_per_small_partition_sorted_by_route(
    spark, tmp_path, configure, broadcast_limit
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    inputs = two_month_sources(spark)
    target = loads.curated_table(f"{tmp_path}/target", BY_MONTH)
    loads.full_load(inputs, target)
    assert_same_rows(target.read(spark), curate(*inputs))
    assert len(list_data_files(target.path)) == 2
    routes = to_tuples(target.read(spark).filter("month = 1").select(*ROUTE_KEY))
    assert routes == sorted(routes)


@pytest.mark.parametrize(
    ("dropped_on", "scans"), [("2015-01-02", 2), ("2015-01-01", 3)]
)
def test_reload_needs_third_scan_only_if_recovered_flight_is_already_loaded(
    spark, tmp_path, monkeypatch, dropped_on, scans
):
    inputs = sources(spark, flight(), flight(dropped_on, "10001-bbb"))
    inputs = inputs._replace(flights=scratch.materialize(inputs.flights, "flights"))
    target = loads.curated_table(f"{tmp_path}/target", BY_MONTH)
    loads.full_load(inputs, target)
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_write_plan(writer, path):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write_plan)
    recovery.reload_dropped_flights(
        inputs, target, Table(DELIVERED_FLIGHTS_SCHEMA, f"{tmp_path}/rest")
    )
    assert len(re.findall(r"Relation \[year.*,airline#", "".join(plans))) == scans
    assert_same_rows(
        target.read(spark), curate(*sources(spark, flight(), flight(dropped_on)))
    )


def test_watermark_filter_is_pushed_down_to_scan(spark, small_dir, plan_of):
    plan = plan_of(operators.filter_after_watermark(spark, small_dir))
    assert (
        "Or(GreaterThan(year,2015),And(EqualTo(year,2015),GreaterThanOrEqual(month,9)))"
        in plan
    )


def test_report_scans_flights_once_with_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(reports.report_on_time_ratio(spark, small_dir))
    assert find_flight_scans(plan) == [
        "airline,origin_airport,destination_airport,arrival_delay"
    ]


def test_deduplication_shuffles_only_flights_with_duplicate_keys(
    spark, small_dir, plan_of
):
    plan = plan_of(current_flights(read_flights(spark, small_dir)))
    unique_plan, _, duplicate_plan = plan.partition("SortAggregate")
    assert "LeftAnti" in unique_plan and "ShuffleQueryStage" not in unique_plan
    assert duplicate_plan.count("ShuffleQueryStage") == 1
    assert duplicate_plan.index("ShuffleQueryStage") < duplicate_plan.index("LeftSemi")


@pytest.mark.parametrize(
    ("query", "lookups_by_minute"),
    [
        (movements.aircraft_turnarounds, 0),
        (movements.knock_on_delay_chains, 0),
        (movements.airport_peak_hour, 0),
        (movements.missed_connections, 0),
        (movements.taxi_queue_lengths, 1),
        (movements.rebooking_options, 1),
    ],
)
def test_movement_queries_avoid_pairwise_joins_and_python_udfs(
    spark, small_dir, plan_of, query, lookups_by_minute
):
    plan = plan_of(query(spark, small_dir))
    # One scan reads flights with duplicate keys; the other reads the rest.
    assert len(find_flight_scans(plan)) <= 2
    joins = re.findall("Join (?!.*(?:key_hash|crowded)).*", plan)
    assert len(joins) == lookups_by_minute
    assert not re.search("NestedLoop|Cartesian|Python", plan)


def test_placeholder_tail_number_does_not_skew_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    hhmm_expr = "id % 24 * 100 + id DIV 24 % 60"
    df = make_skewed_flights(
        spark,
        **COMPLETED_FLIGHT_FIELDS,
        tail_number="'UNKNOWN'",
        scheduled_departure=hhmm_expr,
    )
    partition_sizes = [
        n for _, n in turnarounds(df).groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 39_999
    assert max(partition_sizes) < 8_000


def test_skewed_hub_block_aggregates_events_by_minute(spark):
    df = make_skewed_flights(
        spark,
        **COMPLETED_FLIGHT_FIELDS,
        scheduled_departure="IF(id % 2 = 0, 800, 1000) + id % 10",
    )
    assert (
        connections._block_events(
            connections._prepare_legs(df, 30), 30, 151, 13
        ).count()
        == 60
    )
    outbound_route = {"origin_airport": F.lit("B"), "destination_airport": F.lit("C")}
    combined_df = df.union(df.withColumns(outbound_route))
    assert_same_rows(
        connections.missed_connections(combined_df).drop("event_date"),
        [("XA", "B", 20_000**2, 0)],
    )


def test_counting_connections_shuffles_five_events_per_flight(spark):
    time_fields = {
        "scheduled_departure": "id % 24 * 100",
        "departure_delay": "id",
        "arrival_delay": "id",
    }
    inbound_df = make_skewed_flights(spark, **COMPLETED_FLIGHT_FIELDS | time_fields)
    outbound_df = inbound_df.withColumns(
        {"origin_airport": F.lit("B"), "destination_airport": F.lit("C")}
    )
    assert (
        5 * 80_000
        <= count_shuffled_rows(
            connections.missed_connections(inbound_df.union(outbound_df))
        )
        < 401_000
    )


def test_connection_events_are_hash_aggregated_outside_scan_and_sort_stages(
    spark, small_dir, plan_of
):
    stages = plan_of(movements.missed_connections(spark, small_dir)).split(
        "ShuffleQueryStage"
    )
    _, window_stage, aggregate_stage, scan_stage, *_ = stages
    assert "FileScan" in scan_stage and "HashAggregate" not in scan_stage
    assert "REPARTITION_BY_NUM" in scan_stage and "HashAggregate" in aggregate_stage
    assert "HashAggregate" not in window_stage.partition("Window")[2]
    # The running-count columns are projected between each of the final sorts and its window.
    assert len(re.findall(r"Window .*\n.* Project .*\n.* Sort ", window_stage)) == 2


def test_only_missed_connection_candidates_are_sorted_again(spark):
    flights_df = sources(
        spark,
        flight(route="AAA-BBB", arrival_delay=45),
        flight(route="BBB-CCC", flight_number=2, scheduled_departure=1130),
        flight(
            route="BBB-CCC",
            flight_number=3,
            scheduled_departure=1130,
            departure_delay=45,
        ),
    ).flights
    events_df = connections._block_events(
        connections._prepare_legs(flights_df, 30), 30, 151, 13
    )
    assert (
        events_df.count(),
        connections._with_connection_counts(events_df).count(),
    ) == (14, 2)
    counts_df = connections.missed_connections(flights_df)
    assert_same_rows(counts_df.drop("event_date"), [("XA", "BBB", 2, 1)])


def test_unique_flights_are_not_shuffled_when_duplicates_exceed_broadcast_threshold(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    current_df = current_flights(make_skewed_flights(spark, flight_number="id % 39000"))
    assert 1_000 <= count_shuffled_rows(current_df) < 2_100
    assert current_df.count() == 39_000


def test_append_distinct_shuffles_new_rows_once_and_existing_rows_only_if_redelivered(
    spark, tmp_path, saved, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    table = Table(
        DELIVERED_FLIGHTS_SCHEMA, f"{tmp_path}/records", partition_by=BY_MONTH
    )
    table.append(make_skewed_flights(spark, flight_number="id"))
    merges.append_distinct(
        table, make_skewed_flights(spark, flight_number="id + 39000")
    )
    assert 39_000 <= count_shuffled_rows(saved[-1]) < 42_000
    assert_same_rows(table.read(spark).select("flight_number"), zip(range(79_000)))


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_busy_airport_hour_does_not_skew_partitions(spark, configure, broadcast_limit):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    time_fields = {
        "scheduled_departure": "1000 + id % 50",
        "departure_delay": "0",
        "taxi_out": "1",
    }
    by_partition = taxi_queues(
        make_skewed_flights(spark, flight_number="id", **time_fields)
    ).groupBy(F.spark_partition_id())
    partition_sizes = [
        row.n
        for row in by_partition.agg(
            F.expr("count_if(queue_length = 799) AS n")
        ).collect()
    ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 12_000


@pytest.mark.parametrize("check", [deliveries.repeated_keys, deliveries.correction_log])
def test_hot_flight_key_uses_skew_join_when_broadcast_is_disabled(
    spark, plan_of, configure, check
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    flights_df = make_skewed_flights(
        spark, flight_number="IF(id % 4 = 0, id, 1)", distance="id"
    )
    assert "skew=true" in plan_of(check(flights_df))


@pytest.mark.parametrize("name", ["shortest_route_miles", "earliest_arrival_from_hub"])
def test_iterative_result_survives_loss_of_shuffle_and_cached_data(
    spark, awkward_dir, name
):
    result_df = getattr(network, name)(spark, awkward_dir)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_matches_sql(
        result_df, awkward_dir, load_statement("skyledger.network", name)
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert materialized_df.inputFiles()
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
