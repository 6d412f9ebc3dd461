"""Incrementally refresh the five stored standard reports without rereading earlier flights."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.curation import curate
from skyledger.reports.standard import REPORTS, SUMMARY_SCHEMA, summarize
from skyledger.schemas import TEXT, schema
from skyledger.sources.dataset import Sources
from skyledger.sources.table import Table


@dataclass(frozen=True)
class ReportStore:
    """A directory of per-batch summaries and the reports aggregated from them."""

    folder: str

    def refresh(self, batch_name: str, batch: Sources) -> None:
        """Ingest a batch of flights, including late or undated ones, and refresh the reports.

        Summaries are partitioned by batch name, so reprocessing a batch overwrites its summary
        without double counting. It also completes an interrupted refresh.
        """
        if not batch_name:
            raise ValueError("A batch needs a name")
        summary_table = Table(
            schema(*SUMMARY_SCHEMA, batch=TEXT),
            f"{self.folder}/summaries",
            partition_by=("batch",),
        )
        summary_df = summarize(curate(*batch)).withColumn("batch", F.lit(batch_name))
        summary_table.replace_partitions(summary_df)
        all_summaries_df = summary_table.read(summary_df.sparkSession)

        @inheritable_thread_target(summary_df.sparkSession)
        def write_report(name: str) -> None:
            report_df = REPORTS[name].build(all_summaries_df, weight="flights")
            Table(report_df.schema, self._report_path(name)).overwrite(report_df)

        # The reports are small and independent, so write them concurrently.
        with ThreadPoolExecutor(len(REPORTS)) as pool:
            list(pool.map(write_report, REPORTS))

    def read(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Return the stored reports, keyed by name."""
        return {name: spark.read.parquet(self._report_path(name)) for name in REPORTS}

    def _report_path(self, name: str) -> str:
        return f"{self.folder}/{name}"
