"""Index the latest event date in each flight file so incremental loads can skip older files."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import date_literal, event_date
from skyledger.schemas import DATE, FLIGHTS_SCHEMA, LONG, TEXT, TIMESTAMP, schema
from skyledger.scratch import materialize
from skyledger.sources.dataset import Sources
from skyledger.sources.delimited import SourceFiles, open_text, parse_files
from skyledger.sources.locations import escape_glob
from skyledger.sources.table import Table

_FILE_KEY_SCHEMA = schema(path=TEXT, size=LONG, modified=TIMESTAMP, dialect=TEXT)
INDEX_SCHEMA = schema(*_FILE_KEY_SCHEMA, newest_date=DATE)


@dataclass(frozen=True)
class IndexedFiles:
    """Source files with a data-skipping index stored at ``index_path``.

    The index stores file statistics, not load state, so it remains valid when a load fails or a
    watermark is rewound. A file is treated as new when its size or modification time changes.
    """

    files: SourceFiles
    index_path: str

    def read_after(self, spark: SparkSession, watermark: date) -> Sources:
        """Update the index and read the sources, skipping flight files with no date after ``watermark``."""
        index = Table(INDEX_SCHEMA, self.index_path)
        current_files = self._list(spark)
        unindexed_files = materialize(
            current_files.join(index.read(spark), _FILE_KEY_SCHEMA.names, "anti"),
            "new-files",
        )
        if paths := _collect_paths(unindexed_files):
            flights = parse_files(
                open_text(spark, paths), FLIGHTS_SCHEMA, self.files.dialect
            )
            max_dates = flights.groupBy("file_path").agg(
                F.max(event_date()).alias("newest_date")
            )
            index.append(
                unindexed_files.join(max_dates, "file_path", "left").drop("file_path")
            )
        after_watermark = index.read(spark).filter(
            F.col("newest_date") > date_literal(watermark)
        )
        paths_to_read = _collect_paths(
            current_files.join(after_watermark, _FILE_KEY_SCHEMA.names, "semi")
        )
        return replace(self.files, flights=paths_to_read).read(spark)

    def _list(self, spark: SparkSession) -> DataFrame:
        """List the flight files. ``binaryFile`` does not open them unless ``content`` is selected."""
        listing = spark.read.load(
            self.files.flights, "binaryFile", recursiveFileLookup=True
        )
        return listing.selectExpr(
            "path",
            "length AS size",
            "modificationTime AS modified",
            "_metadata.file_path",
        ).withColumn("dialect", F.lit(repr(self.files.dialect)))


def _collect_paths(files: DataFrame) -> list[str]:
    """Collect glob-escaped paths to the driver.

    The result is no larger than the file listing Spark builds to plan a scan of the source.
    """
    return [escape_glob(row.path) for row in files.select("path").collect()]
