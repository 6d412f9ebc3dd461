"""Queries that run each operator on a full table in a corpus directory, with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    exact_dedup,
    html_extraction,
    language_model,
    licenses,
    mixing,
    near_dedup,
    packing,
    sharding,
    toxicity,
    vector_search,
)
from skyledger.llm.corpus import LABEL_FOLDS, held_out, read_table, training_examples
from skyledger.llm.odd_sketches import SimilarityConfig

MIX_RECIPE = mixing.Recipe(weights=(1, 2, 3), budget=1.0, max_epochs=3)
SHARDS = 8


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for license phrases and notices."""
    matches = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return matches.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").cast("long").alias("first_word"),
        F.array_max("places.start").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
        F.size("matches").cast("long").alias("n_matches"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on 90% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = language_model.train(docs.filter(~held_out(10)), order=3)
    return language_model.score(docs, model).select(
        "doc_id",
        held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk when packed into 2,048-token sequences."""
    return packing.packing_manifest(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding among all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", vector_search.quantize(F.col("embedding"), 256).alias("vector")
    )
    return vector_search.top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a five-word shingle similarity threshold of 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return near_dedup.near_duplicate_groups(docs, SimilarityConfig(threshold=0.85))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text."""
    return exact_dedup.duplicate_groups(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its nearest labelled example."""
    docs = read_table(spark, data_dir, "documents")
    nearest = F.get("evidence", 0)
    return toxicity.score_toxicity(docs, training_examples(spark, data_dir)).select(
        "doc_id",
        held_out(LABEL_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        nearest["doc_id"].alias("nearest_id"),
        nearest["cosine"].alias("nearest_cosine"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on a sample labelled from its markup."""
    pages = read_table(spark, data_dir, "pages")
    labelled = html_extraction.label_by_markup(
        html_extraction.sample_pages(pages.select("html"))
    )
    return html_extraction.extract_text(pages, html_extraction.train(labelled))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard with nine."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    new_shard = sharding.shard_for_key(F.col("doc_id"), SHARDS + 1)
    return sharding.assign_shards(records, SHARDS).withColumn("grown_shard", new_shard)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix whose source weights cycle 1, 2, 3."""
    counts = mixing.mix_counts(read_table(spark, data_dir, "documents"), MIX_RECIPE)
    return counts.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )
