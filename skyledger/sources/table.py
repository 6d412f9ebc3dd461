"""Table abstraction: storage location, partition layout and write modes."""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.sources import catalog
from skyledger.sources.database import transaction
from skyledger.sources.locations import children, empty_dataframe, exists
from skyledger.sources.swaps import FolderVersions

# Partition layouts for flight tables. Use months when daily partitions would produce small files.
BY_DATE = ("event_date",)
BY_MONTH = ("year", "month")

# Spark's placeholder for null in a partition directory name.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@dataclass(frozen=True)
class Table:
    """A table in any format that Spark can read and write. Assumes a single writer at a time.

    Writes to a file-based table accept ``observe``, an aggregate over the written rows, and return
    its value. Pass ``arranged=True`` for the output of ``arrange`` to avoid a second shuffle.

    Attributes:
        schema: The table schema. Writes resolve columns by name, never by position.
        path: The table directory. None for connectors such as JDBC, configured via ``options``.
        format: The data source format.
        options: Data source options. Excluded from ``repr`` because they may contain passwords.
        partition_by: The partition columns.
        name: The catalog name under which a file-based table is registered for SQL access.
        sort_by: Sort columns within each partition. Clustering similar rows improves compression.
    """

    schema: StructType = field(repr=False)
    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    partition_by: tuple[str, ...] = ()
    name: str | None = None
    sort_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.path is None and (self.partition_by or self.name):
            raise ValueError("Only a table with a path can be partitioned or named")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows in schema column order. A missing path yields an empty DataFrame."""
        reader = spark.read.format(self.format).options(**self.options)
        if self.path is None:
            return reader.load().to(self.schema)
        path = FolderVersions(spark, self.path).current()
        if not exists(spark, path):
            return empty_dataframe(spark, self.schema)
        return reader.schema(self.schema).load(path).to(self.schema)

    def read_folders(
        self, spark: SparkSession, predicate: Callable[[str], bool]
    ) -> DataFrame:
        """Read the partitions whose first partition column satisfies ``predicate``.

        Values are passed as strings, with null as ``""``. Files in other partitions are not listed.
        """
        path = FolderVersions(spark, self.path).current()
        prefix = f"{self.partition_by[0]}="
        partition_paths = [
            f"{path}/{name}"
            for name in children(spark, path)
            if name.startswith(prefix)
            and predicate(
                unquote(name.removeprefix(prefix).replace(_NULL_PARTITION_VALUE, ""))
            )
        ]
        if not partition_paths:
            return empty_dataframe(spark, self.schema)
        reader = spark.read.format(self.format).options(**self.options, basePath=path)
        return reader.schema(self.schema).load(partition_paths).to(self.schema)

    def partitions_of(self, df: DataFrame) -> Column:
        """Return a filter that matches the partitions ``df`` would be written to.

        Only distinct partition values are collected to the driver, one row per partition.
        """
        if not self.partition_by:
            return F.lit(True)
        label, affected_partitions = self._labels(df)
        return label.isin(affected_partitions)

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the existing partitions that ``df`` would be written to."""
        if len(self.partition_by) == 1:
            affected_partitions = set(self._labels(df)[1])
            return self.read_folders(
                df.sparkSession, lambda value: value in affected_partitions
            )
        return self.read(df.sparkSession).filter(self.partitions_of(df))

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files. Skewed partitions are split.

        ``df`` only needs the partition columns, so other columns can be added after the shuffle.
        """
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def create(self, spark: SparkSession) -> None:
        """Create an empty table in schema column order if it does not exist."""
        self._write(empty_dataframe(spark, self.schema), "ignore")

    def append(
        self, df: DataFrame, observe: Column | None = None, arranged: bool = False
    ) -> Any:
        """Append rows without deduplicating or modifying existing data."""
        return self._write(df, "append", observe, arranged=arranged)

    def overwrite(
        self,
        df: DataFrame,
        observe: Column | None = None,
        keep_as: str | None = None,
        arranged: bool = False,
    ) -> Any:
        """Overwrite the entire table, including partitions absent from ``df``.

        File and JDBC writes are staged first, so a failure leaves the existing data intact.
        The previous files are retained as a version, optionally named by ``keep_as``.
        """
        if self.path is None and self.format == "jdbc":
            return self._overwrite_database(df)
        return self._write(df, "overwrite", observe, keep_as=keep_as, arranged=arranged)

    def restore(
        self, spark: SparkSession, version: str, keep_as: str | None = None
    ) -> None:
        """Restore a version saved by ``overwrite``, retaining the current files as a version."""
        FolderVersions(spark, self.path).restore(version, keep_as)
        self._refresh_catalog(spark)

    def replace_partitions(
        self, df: DataFrame, observe: Column | None = None, arranged: bool = False
    ) -> Any:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Spark commits the partitions after all tasks have succeeded, so ``df`` may be derived
        from the table itself.
        """
        if not self.partition_by:
            raise ValueError(f"{self} has no partitions to replace")
        return self._write(
            df, "overwrite", observe, partition_mode="dynamic", arranged=arranged
        )

    def clear_folders(self, spark: SparkSession, values: set[str]) -> None:
        """Truncate the partitions with the given values. Requires a single partition column."""
        [column] = self.partition_by
        empty_writer = (
            empty_dataframe(spark, self.schema).drop(column).write.format(self.format)
        )
        for name in {f"{column}={value}" for value in values} & set(
            children(spark, self.path)
        ):
            empty_writer.options(**self.options).mode("overwrite").save(
                f"{self.path}/{name}"
            )

    def _write(
        self,
        df: DataFrame,
        mode: str,
        observe: Column | None = None,
        partition_mode: str = "static",
        keep_as: str | None = None,
        arranged: bool = False,
    ) -> Any:
        spark = df.sparkSession
        df = self._in_declared_order(df)
        if self.name:
            layout = (self.schema, self.format, self.options, self.partition_by)
            catalog.create_external_table(spark, self.name, self.path, *layout)
        if not arranged:
            df = self.arrange(df)
        elif self.partition_by:
            df = _with_smaller_partitions(df)
        observation = Observation()
        if observe is not None:
            df = df.observe(observation, observe.alias("value"))
        if self.partition_by and self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        if self.path is None:
            self._save(df, None, mode, partition_mode)
        elif (mode, partition_mode) == ("overwrite", "static"):
            with FolderVersions(spark, self.path).replacing(keep_as) as staging_path:
                self._save(df, staging_path, "error", partition_mode)
        else:
            FolderVersions(spark, self.path).settle()
            self._save(df, self.path, mode, partition_mode)
        self._refresh_catalog(spark)
        return None if observe is None else observation.get["value"]

    def _save(
        self, df: DataFrame, path: str | None, mode: str, partition_mode: str
    ) -> None:
        writer = df.write.format(self.format).options(**self.options).mode(mode)
        if self.partition_by:
            writer.partitionBy(*self.partition_by).option(
                "partitionOverwriteMode", partition_mode
            )
        writer.save(path)

    def _overwrite_database(self, df: DataFrame) -> None:
        """Write to a staging table, then replace the target's rows in a single transaction."""
        spark = df.sparkSession
        name = self.options["dbtable"]
        staging_table = f"{name[: name.rfind('.') + 1]}draft_{uuid.uuid4().hex[:16]}"
        self.create(spark)
        replace(self, options={**self.options, "dbtable": staging_table}).append(df)
        with transaction(spark, self.options) as database:
            columns = database.quoted(*self.schema.names)
            database.run(f"DELETE FROM {name}")
            database.run(
                f"INSERT INTO {name} ({columns}) SELECT {columns} FROM {staging_table}"
            )
            database.run(f"DROP TABLE {staging_table}")

    def _refresh_catalog(self, spark: SparkSession) -> None:
        if self.name:
            catalog.refresh(spark, self.name, has_partitions=bool(self.partition_by))

    def _labels(self, df: DataFrame) -> tuple[Column, list[str]]:
        # Treat null as a regular partition value, as partition directory names do.
        parts = (
            F.expr(f"coalesce(STRING({column}), '')") for column in self.partition_by
        )
        label = F.concat_ws("/", *parts).alias("label")
        partition_rows = (
            df.select(*self.partition_by).distinct().select(label).collect()
        )
        return label, [row.label for row in partition_rows]

    def _in_declared_order(self, df: DataFrame) -> DataFrame:
        expected = {name.lower() for name in self.schema.names}
        unmatched = expected ^ {name.lower() for name in df.columns}
        if unmatched:
            raise ValueError(
                f"Columns {sorted(unmatched)} are not in both the rows and {self}"
            )
        return df.to(self.schema)


def _with_smaller_partitions(arranged: DataFrame) -> DataFrame:
    """Use half of Spark's default advisory partition size, unless the session already sets one.

    AQE sizes tasks by shuffle bytes, but each task also sorts the columns added after the shuffle.
    The size is a session-level setting, so the DataFrame is rebound to a cloned session.
    """
    spark = arranged.sparkSession
    view = f"arranged_{uuid.uuid4().hex}"
    if spark.conf.get(_ADVISORY_PARTITION_SIZE_KEY, None) is not None:
        return arranged
    arranged.createTempView(view)
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(_ADVISORY_PARTITION_SIZE_KEY, "32m")
    rebound_df = cloned_session.table(view)
    spark.catalog.dropTempView(view)
    return rebound_df
