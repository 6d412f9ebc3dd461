"""Tests for the CLI and settings file parsing."""

import json
from pathlib import Path

import pytest

from skyledger.cli import main, discover_queries
from skyledger.plans.settings import SettingsError, parse_settings
from skyledger.schemas import CURATED_SCHEMA
from skyledger.sources.delimited import QUOTED
from skyledger.sources.table import BY_DATE
from skyledger.streaming.jobs import JOBS
from tests.builders import flight, flights, write_source_files, write_flight_file


@pytest.fixture
def example():
    return json.loads(
        (Path(__file__).parent.parent / "examples" / "settings.json").read_text()
    )


def test_environments_inherit_defaults_and_read_secrets_from_env_vars(
    example, monkeypatch
):
    with pytest.raises(SettingsError, match="CONTROL_DB_PASSWORD"):
        parse_settings(example, "prod")
    # Dummy password used only in this test.
    monkeypatch.setenv("CONTROL_DB_PASSWORD", "made-up")
    prod = parse_settings(example, "prod")
    dev = parse_settings(example, "dev")
    assert prod.job == dev.job == "flights-daily"
    assert prod.ledger.runs.options["password"] == "made-up"
    assert prod.sources.dialect == QUOTED
    assert dev.target.partition_by == BY_DATE


def test_target_column_order_is_configurable(example):
    example["dev"]["target"]["columns"] = sorted(CURATED_SCHEMA.names)
    assert parse_settings(example, "dev").target.schema.names == sorted(
        CURATED_SCHEMA.names
    )


@pytest.mark.parametrize(
    ("environment", "change", "complaint"),
    [
        ("qa", {}, "Unknown environment"),
        ("defaults", {}, "Unknown environment"),
        ("dev", {"tagret": {}}, "tagret"),
        ("dev", {"target": {"pth": "out"}}, "pth"),
        ("dev", {"sources": {"flights": "in"}}, "airlines"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(
    example, environment, change, complaint
):
    example["dev"] |= change
    with pytest.raises(SettingsError, match=complaint):
        parse_settings(example, environment)


def test_job_runs_full_load_incremental_load_and_backfill(spark, tmp_path, capsys):
    files = write_source_files(tmp_path, flight("2015-01-10"))
    settings = {
        "job": "nightly",
        "sources": {
            name: getattr(files, name) for name in ("flights", "airlines", "airports")
        },
        "target": {"path": f"{tmp_path}/target", "format": "orc"},
        "ledger": {"path": f"{tmp_path}/ledger"},
        "failure_log": {"path": f"{tmp_path}/failures"},
    }
    (tmp_path / "settings.json").write_text(json.dumps({"qa": settings}, indent=2))

    def run_cli(command):
        main([command, "qa", f"{tmp_path}/settings.json"])
        return capsys.readouterr().out.replace(" ", "")

    run_cli("request-full-load")
    assert "action=fullwatermark=2015-01-10" in run_cli("load")
    write_flight_file(
        tmp_path / "flights" / "next.csv", flight("2015-01-09"), flight("2015-01-11")
    )
    assert "|nightly|2|delta|1|2015-01-11|" in run_cli("dry-run")
    assert "action=deltawatermark=2015-01-11" in run_cli("load")
    assert "|2015-01-09|0|1|" in run_cli("backfill")
    assert "|nightly|3|0|0|NULL|false|" in run_cli("failures")
    assert spark.read.orc(f"{tmp_path}/target").count() == 3


def test_query_writes_result_to_output_directory(spark, tmp_path, awkward_dir):
    main(["query", "load_failure_summary", awkward_dir, "--output", f"{tmp_path}/out"])
    assert (
        spark.read.parquet(f"{tmp_path}/out").filter("stuck").first().etl_name
        == "flights-daily"
    )


def test_streaming_job_resumes_from_job_directory(spark, tmp_path, capsys):
    for route in ("AAA-BBB", "AAA-CCC"):
        flights(spark, flight(route=route)).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        main(["stream", "positions", f"{tmp_path}/inbox", f"{tmp_path}/job"])
    assert "|N1|2015-01-0110:00:00|CCC|0|2|" in capsys.readouterr().out.replace(" ", "")
    with pytest.raises(ValueError, match="needs a data folder"):
        main(["stream", "monthly-counts", f"{tmp_path}/inbox", f"{tmp_path}/other"])


def test_every_query_and_streaming_job_is_documented():
    text = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text()
    assert [
        name for name in (*discover_queries(), *JOBS) if f"`{name}`" not in text
    ] == []
