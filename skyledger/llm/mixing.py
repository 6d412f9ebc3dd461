"""Mix sources to target weights using capped water-filling.

A word budget is allocated to sources by weight. Any source that would exceed ``max_epochs`` is
capped and its excess is redistributed, until no source exceeds its cap. Each document is then
included once per full epoch of its source. The remaining fractional epoch is filled by sampling
documents in seeded hash order, so a source misses its target by at most half a document.

Words are delimited by ASCII whitespace. Null text has no words, and a null source is treated as a
separate source. Sources with no words or zero weight are excluded. Documents are never truncated.
Duplicate rows are counted separately but sampled together. Empty input yields an empty result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.numbering import number_rows
from skyledger.llm.salting import salted_join
from skyledger.scratch import materialize, materialize_and_observe

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SAMPLE_HASH_BITS = 60
_RADIX_BITS = 10


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mix.

    ``weights`` maps sources to weights; unlisted sources get 0. A sequence is assigned round-robin
    to sources in code point order, nulls last. ``budget`` is a multiple of the input word count.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative"
            )


def mix_counts(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, copies`` per input row."""
    sizes = _materialize_sizes(docs, recipe)
    return _join_plan(sizes, _build_sampling_plan(sizes, recipe)).select(
        "doc_id",
        "key.source",
        "size",
        "source_size",
        "target",
        _copy_count().alias("copies"),
    )


def mix(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Return the mixed dataset, repeating each row by its copy count with all columns unchanged."""
    plan = _build_sampling_plan(_materialize_sizes(docs, recipe), recipe)
    joined = _join_plan(
        docs.select(F.struct("*").alias("row"), *_join_key_and_sample_hash(recipe)),
        plan,
    )
    return joined.select(
        "row", F.explode(F.array_repeat(F.lit(0), _copy_count()))
    ).select("row.*")


def allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` word count column computed from ``source_size`` and ``weight``.

    The water-filling level is the number of words per unit of weight. Capping a source can only
    raise it, so the loop ends once an iteration caps no new source. If the budget exceeds the sum
    of the caps, every source is allocated its cap.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = (budget * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _join_key_and_sample_hash(recipe: Recipe) -> list[Column]:
    """Return a null-safe source join key and the document's seeded sample hash (``draw``)."""
    seed = F.lit(recipe.seed).cast("long")
    doc_id = F.col("doc_id").cast("long")
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(seed, doc_id, "text"), 64 - _SAMPLE_HASH_BITS
    )
    return [F.struct("source").alias("key"), sample_hash.alias("draw")]


def _materialize_sizes(docs: DataFrame, recipe: Recipe) -> DataFrame:
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_WORD_PATTERN)).cast(
        "long"
    )
    return materialize(
        docs.select(
            "doc_id", n_words.alias("size"), *_join_key_and_sample_hash(recipe)
        ),
        "sizes",
    )


def _join_plan(df: DataFrame, plan: DataFrame) -> DataFrame:
    return salted_join(df, plan, "key", size="source_rows", spread=F.col("draw"))


def _copy_count() -> Column:
    is_sampled = (F.col("draw") < F.col("cut")) | (F.col("draw") == F.col("top_up"))
    return (F.col("epochs") + F.when(is_sampled, 1).otherwise(0)).cast("int")


def _build_sampling_plan(sizes: DataFrame, recipe: Recipe) -> DataFrame:
    """Compute each source's size, target, full epochs and the hashes that get an extra copy."""
    sources = sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    weighted = materialize(_with_weights(sources, recipe.weights), "sources")
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = allocate_budget(weighted, recipe.budget, recipe.max_epochs).withColumn(
        "epochs", epochs
    )
    remainders = targets.selectExpr("key", "target - epochs * source_size AS missing")
    cutoffs = _fill_shortfall(
        sizes, _find_cutoffs(sizes, remainders.filter("missing > 0"))
    )
    return materialize(targets.join(cutoffs, "key", "left"), "mix-plan")


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        source_weights = sources.sparkSession.createDataFrame(
            [((source,), float(weight)) for source, weight in weights.items()],
            "key struct<source: string>, weight double",
        )
        return sources.join(source_weights, "key", "left").fillna({"weight": 0.0})
    source = F.col("key.source")
    ranked = number_rows(sources, F.lit(0), [source.isNull(), source], "rank")
    weight = F.get(
        F.lit(list(map(float, weights))), (F.col("rank") % len(weights)).cast("int")
    )
    return ranked.withColumn("weight", weight).drop("rank")


def _find_cutoffs(sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find each source's first hash that overflows its fractional epoch, and the word shortfall.

    This is a weighted quantile computed by radix selection. Each iteration sums sizes by the next
    digit of the sample hash and descends into the bucket that overflows, so no source is ever
    sorted. Joining on both source and hash prefix spreads a large source across many tasks.
    """
    state, candidates = remainders, sizes
    preceding_words = F.sum("words").over(
        Window.partitionBy("key").orderBy("low")
    ) - F.col("words")
    for shift in range(_SAMPLE_HASH_BITS - _RADIX_BITS, -1, -_RADIX_BITS):
        hash_prefix = F.shiftright("draw", shift).alias("digits")
        buckets = candidates.groupBy("key", hash_prefix).agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        cutoff_buckets = (
            buckets.join(state.select("key", "missing"), "key")
            .withColumn("missing", F.col("missing") - preceding_words)
            .filter("missing >= 0 AND missing < words")
            .selectExpr(
                "key", "digits", "missing", "low AS cut", "low < high AS undecided"
            )
        )
        state, n_undecided = materialize_and_observe(
            cutoff_buckets, "cuts", F.count_if("undecided")
        )
        if not n_undecided:
            break
        candidates = sizes.select("*", hash_prefix).join(
            state, ["key", "digits"], "semi"
        )
    return state


def _fill_shortfall(sizes: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Select the hash at or above the cutoff that best fills the shortfall, if any reduces error.

    Each source is first reduced to the maximum hash per size. This is sufficient because if any
    hash of that size is at or above the cutoff, the maximum is too.
    """
    words_per_hash = sizes.groupBy("key", "draw").agg(F.sum("size").alias("words"))
    max_hashes = words_per_hash.groupBy("key", "words").agg(F.max("draw").alias("draw"))
    candidates = max_hashes.join(cutoffs, "key").withColumn(
        "error", F.expr("abs(words - missing)")
    )
    best_candidate = F.min(
        F.when(F.expr("draw >= cut AND error < missing"), F.struct("error", "draw"))
    )
    return candidates.groupBy("key", "cut").agg(best_candidate["draw"].alias("top_up"))
