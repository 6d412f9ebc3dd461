"""Read and validate the JSON settings for a load job.

The file has one object per environment, plus an optional ``defaults`` object with fallback values
for keys that an environment omits. See ``examples/settings.json`` for all keys. In table options,
``${NAME}`` expands to an environment variable, which keeps passwords out of the file. The optional
``file_index`` sets the directory where delta loads store their index of flight files; for a
file-based target, it defaults to a sibling directory.
"""

import json
import os
import re
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from skyledger.plans.ledger import Ledger
from skyledger.schemas import (
    CURATED_SCHEMA,
    CURATED_SORT_COLUMNS,
    EXCEPTION_LOG_SCHEMA,
    RUN_HISTORY_SCHEMA,
)
from skyledger.sources.delimited import Dialect, SourceFiles
from skyledger.sources.table import BY_DATE, Table

DEFAULTS_KEY = "defaults"
SETTINGS_KEYS = ("job", "sources", "target", "ledger", "failure_log")


class SettingsError(ValueError):
    """Raised when the settings are incomplete or contain unknown entries."""


@dataclass(frozen=True)
class Settings:
    """Load job configuration for one environment."""

    job: str
    sources: SourceFiles
    target: Table
    ledger: Ledger
    file_index: str | None = None


def read_settings(spark: SparkSession, path: str, environment: str) -> Settings:
    """Read one environment's settings from a file on any file system accessible to Spark."""
    row = spark.read.text(path, wholetext=True).first()
    if row is None:
        raise SettingsError(f"{path} is empty")
    return parse_settings(json.loads(row.value), environment)


def parse_settings(config: dict[str, Any], environment: str) -> Settings:
    """Build one environment's settings from the parsed content of a settings file."""
    environments = sorted(set(config) - {DEFAULTS_KEY})
    if environment not in environments:
        raise SettingsError(
            f"Unknown environment {environment!r}; the settings have {environments}"
        )
    env_config = {**config.get(DEFAULTS_KEY, {}), **config[environment]}
    if mismatched_keys := (set(env_config) - {"file_index"}) ^ set(SETTINGS_KEYS):
        raise SettingsError(
            f"Missing or unknown entries in {environment!r}: {sorted(mismatched_keys)}"
        )
    try:
        target_defaults = (
            {"partition_by": BY_DATE} if "path" in env_config["target"] else {}
        )
        target = _build_table(
            CURATED_SCHEMA,
            sort_by=CURATED_SORT_COLUMNS,
            **{**target_defaults, **env_config["target"]},
        )
        default_index_path = target.path and f"{target.path.rstrip('/')}.files"
        return Settings(
            job=env_config["job"],
            sources=_build_source_files(**env_config["sources"]),
            target=target,
            ledger=Ledger(
                _build_table(RUN_HISTORY_SCHEMA, **env_config["ledger"]),
                _build_table(EXCEPTION_LOG_SCHEMA, **env_config["failure_log"]),
            ),
            file_index=env_config.get("file_index", default_index_path),
        )
    except TypeError as error:
        raise SettingsError(f"Invalid settings for {environment!r}: {error}") from error


def _build_source_files(
    flights: str, airlines: str, airports: str, **dialect: str
) -> SourceFiles:
    return SourceFiles(flights, airlines, airports, Dialect(**dialect))


def _build_table(
    schema: StructType,
    columns: list[str] | None = None,
    options: dict[str, str] | None = None,
    partition_by: tuple[str, ...] = (),
    sort_by: tuple[str, ...] = (),
    **location: str,
) -> Table:
    if columns is not None:
        if sorted(columns) != sorted(schema.names):
            raise SettingsError(f"columns must list each of {schema.names} once")
        schema = StructType([schema[name] for name in columns])
    resolved_options = {
        key: _substitute_variables(str(value)) for key, value in (options or {}).items()
    }
    return Table(
        schema,
        options=resolved_options,
        partition_by=tuple(partition_by),
        sort_by=sort_by,
        **location,
    )


def _substitute_variables(text: str) -> str:
    def resolve_variable(match: re.Match[str]) -> str:
        if match[1] not in os.environ:
            raise SettingsError(f"The environment variable {match[1]} is not set")
        return os.environ[match[1]]

    return re.sub(r"\$\{(\w+)\}", resolve_variable, text)
