"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the corpus directory. All but the last return the
``documents`` schema. Handling of nulls, empty or very long texts, duplicate rows and empty tables
is defined by each stage's underlying operator; extra columns pass through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import exact_dedup, mixing, near_dedup, packing, toxicity
from skyledger.llm.corpus import read_table, training_examples
from skyledger.llm.odd_sketches import SimilarityConfig
from skyledger.llm.queries import MIX_RECIPE
from skyledger.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null and empty texts are kept."""
    return toxicity.drop_toxic(docs, training_examples(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id. Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return near_dedup.drop_near_duplicates(
        docs, SimilarityConfig(threshold=0.8, shingle_words=5)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Copies keep their id."""
    return mixing.mix(docs, MIX_RECIPE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each document copy a position in a 2,048-token sequence."""
    return packing.packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
