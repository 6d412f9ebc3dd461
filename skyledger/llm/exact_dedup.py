"""Two-pass exact deduplication that shuffles only candidate duplicates.

The first pass builds a Bloom filter of the text hashes that occur more than once. The second probes
it: a miss proves the text is unique, so the row skips the shuffle. Only hits are grouped, by their
full SHA-256, with map-side aggregation, so even a huge duplicate group shuffles one row per task.
The join of group results back to their rows is salted to handle skew.

Texts are compared after collapsing each run of ASCII whitespace to a single space. Null text is
treated as empty. Among duplicates, the row with the smallest ``doc_id`` is kept; null ids sort
last. Empty input produces an empty result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.bloom import MAX_FILTER_WORDS, filter_of_repeats
from skyledger.llm.salting import salted_join
from skyledger.scratch import materialize

# Matches any whitespace run except a single space, which needs no replacement.
_IRREGULAR_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the whitespace-normalised text."""
    normalised = F.regexp_replace(F.coalesce(text, F.lit("")), _IRREGULAR_SPACE, " ")
    return F.unhex(F.sha2(normalised, 256))


def duplicate_groups(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each input row.

    Identical rows each count towards ``group_size`` and get the same result. Other input columns
    are ignored.
    """
    digests = materialize(
        docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests"
    )
    key_hash = F.xxhash64("digest")
    duplicate_filter = filter_of_repeats(digests, key_hash, max_filter_words)
    candidates, unique = duplicate_filter.split(digests, key_hash)
    groups = materialize(
        candidates.groupBy("digest").agg(
            F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        ),
        "copy-groups",
    )
    singletons = unique.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    grouped = salted_join(
        candidates, groups, "digest", size="group_size", spread=F.col("doc_id")
    )
    return singletons.unionByName(grouped).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Keep one row per distinct text, with all columns unchanged. Identical rows collapse to one."""
    rows = docs.select(
        F.struct("*").alias("row"), text_digest(F.col("text")).alias("digest")
    )
    key_hash = F.xxhash64("digest")
    candidates, unique = filter_of_repeats(rows, key_hash, max_filter_words).split(
        rows, key_hash
    )
    sort_key = F.struct(F.isnull("row.doc_id"), "row.doc_id", F.xxhash64("row.text"))
    deduplicated = candidates.groupBy("digest").agg(
        F.min_by("row", sort_key).alias("row")
    )
    return unique.unionByName(deduplicated).select("row.*")
