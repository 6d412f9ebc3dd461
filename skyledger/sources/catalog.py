"""Register directories as external tables for SQL access. The catalog never manages the files."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from skyledger.sources.locations import qualify_path


def create_external_table(
    spark: SparkSession,
    table_name: str,
    path: str,
    schema: StructType,
    file_format: str,
    options: Mapping[str, str],
    partition_by: Sequence[str],
) -> None:
    """Create an external table at ``path`` if it does not already exist.

    Raises ``ValueError`` if the name refers to anything other than a table at that location.
    """
    # Qualify the path, or the catalog would resolve a relative one against its warehouse directory.
    location = qualify_path(spark, path)
    if spark.catalog.tableExists(table_name):
        description = spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": table_name}
        )
        if json.loads(description.first()[0]).get("location") != location:
            raise ValueError(
                f"The name {table_name} is taken by something other than {location}"
            )
        return
    option_pairs = (
        f"{_quote_sql_string(k)} {_quote_sql_string(v)}"
        for k, v in {**options, "path": location}.items()
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({schema.toDDL()}) "
        f"USING {file_format} OPTIONS ({', '.join(option_pairs)}) {partition_clause}",
        {"name": table_name},
    )


def refresh(spark: SparkSession, table_name: str, has_partitions: bool) -> None:
    """Refresh metadata so the table and its dependent views reflect the current files."""
    if has_partitions:
        spark.sql(
            "REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", {"name": table_name}
        )
    spark.catalog.refreshTable(table_name)


def _quote_sql_string(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
