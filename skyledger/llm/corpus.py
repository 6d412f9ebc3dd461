"""Schemas and readers for corpus tables, each stored as ``<name>.parquet`` in one directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.toxicity import Examples, sample_examples

LABEL_FOLDS = 5
TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table. It may have columns beyond those listed in ``TABLES``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(n_folds: int) -> Column:
    """Check whether a document is in the holdout fold, one of ``n_folds`` deterministic folds.

    Models must not train on this fold. Documents with a null id are always held out.
    """
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(True)
    )


def training_examples(spark: SparkSession, data_dir: str) -> Examples:
    """Sample labelled documents to train the toxicity model, excluding the holdout fold."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out(LABEL_FOLDS))
    return sample_examples(read_table(spark, data_dir, "documents"), labels)
