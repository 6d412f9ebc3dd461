"""Score texts with an interpolated modified Kneser-Ney n-gram model.

Smoothing follows Chen and Goodman (1998). Training makes two passes over the texts. The first
counts words and assigns ids, with lower ids for frequent words. The second counts the highest-order
n-grams; each lower order is then derived from the one above with one more shuffle. No pruning is
applied. Each order is stored as sorted hash arrays that the workers memory-map, so scoring needs no
shuffle.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end token.
Null text is treated as empty. Duplicate rows are counted separately, null ids are passed through,
and other columns are ignored. Out-of-vocabulary words share one token. A model trained on an empty
corpus assigns probability 1 to every text, and empty input yields an empty result.
"""

import json
import math
from dataclasses import asdict, dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import ngram_counts
from skyledger.llm.arrays import list_sums, lengths_to_offsets, concat_ranges
from skyledger.llm.hash_arrays import (
    HashArrays,
    MappedArrays,
    extend_hashes,
    hash_columns,
    map_file,
    write_file,
)
from skyledger.llm.tasks import Batches, map_batches, shuffle_partitions, slice_batches
from skyledger.llm.words import hash_words, split_words
from skyledger.scratch import new_scratch_path
from skyledger.sources.locations import qualify_path, exists

# Reserved ids precede word ids. The end token is whitespace, so it cannot collide with a word.
_UNKNOWN, _START, _FIRST_WORD = 0, 1, 2
_END_TOKEN = "\n"
# Each n-gram has five statistics: its adjusted count and, as a context, the sum of its
# continuations' adjusted counts and how many of those counts are 1, 2 and 3+.
_NUM_STATISTICS = 5
# Number of aggregates from which the statistics are derived; see _store_ngrams.
_NUM_SUMS = 6
_MAX_BUFFERED_WORDS = 1 << 20
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
_MIN_SHARD_TOKENS = 30_000


@dataclass(frozen=True)
class LanguageModel:
    """A trained model's folder on shared storage and the metadata not stored in its arrays."""

    folder: str
    order: int
    vocabulary_shards: int
    shards: int = 1
    train_tokens: int = 0
    vocabulary_size: int = 0
    discounts: list[list[float]] = field(default_factory=list)
    empty_context: list[int] = field(default_factory=list)

    @classmethod
    def load(cls, folder: str) -> "LanguageModel":
        """Load a model saved by ``train`` from an absolute path or URI."""
        return cls(
            **json.loads(map_file(f"{folder}/model.json").to_pybytes())
            | {"folder": folder}
        )

    def vocabulary(self) -> HashArrays:
        """Return the arrays holding each word's count and id."""
        return HashArrays(
            f"{self.folder}/vocabulary", self.vocabulary_shards, 2, exact=True
        )

    def ngrams(self, order: int) -> HashArrays:
        """Return the n-gram statistics for one order. The highest has no context statistics."""
        width = 1 if order == self.order else _NUM_STATISTICS
        return HashArrays(f"{self.folder}/order-{order}", self.shards, width)


def train(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_tokens: int = 1_000_000,
) -> LanguageModel:
    """Train a model on all texts and save it to a new ``folder`` or the session's scratch space.

    Each order gets one shard per ``shard_tokens`` training tokens, which bounds per-task memory.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder or new_scratch_path(spark, "language-model"))
    if order < 1 or exists(spark, folder):
        raise ValueError(
            "A model needs an order of 1 or more and a folder that does not exist yet"
        )
    texts = docs.select("text")
    n_partitions = shuffle_partitions(spark)

    model = LanguageModel(folder, order, vocabulary_shards=n_partitions)
    word_counts = map_batches(
        texts, partial(_count_words, model=model), ngram_counts.MESSAGE_SCHEMA
    )
    word_summaries = ngram_counts.reduce_shards(
        word_counts, n_partitions, (1, 1), partial(_store_words, model)
    )
    n_tokens, vocabulary_size = ngram_counts.collect_summaries(word_summaries)[0]
    n_shards = max(
        1,
        math.ceil(n_tokens / shard_tokens),
        min(n_partitions, n_tokens // _MIN_SHARD_TOKENS),
    )
    model = replace(
        model, shards=n_shards, train_tokens=n_tokens, vocabulary_size=vocabulary_size
    )

    messages = map_batches(
        texts, partial(_count_ngrams, model=model), ngram_counts.MESSAGE_SCHEMA
    )
    for n in range(order, 0, -1):
        shape = (n, 1 if n == order else _NUM_SUMS)
        store_shard = partial(_store_ngrams, model, n)
        messages = ngram_counts.reduce_shards(messages, n_shards, shape, store_shard)
    summaries = ngram_counts.collect_summaries(messages)
    total, *counts_of_counts = summaries[1]
    model = replace(
        model,
        discounts=[estimate_discounts(*summaries[n][1:5]) for n in range(1, order + 1)],
        empty_context=[total, *counts_of_counts[:2], sum(counts_of_counts[2:])],
    )
    write_file(f"{folder}/model.json", json.dumps(asdict(model)).encode())
    return model


def score(
    docs: DataFrame, model: LanguageModel, unigram_smoothing: float = 0.1
) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, unigram_score, score, perplexity`` per input row.

    ``score`` is the model's log10 probability of the whole text. ``unigram_score`` is a baseline:
    the log10 probability under a unigram model with ``unigram_smoothing`` added to each count.
    """
    scored = map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"),
        partial(_score, model=model, smoothing=unigram_smoothing),
        "doc_id long, n_tokens long, n_known long, unigram_score double, score double",
    )
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def estimate_discounts(*counts_of_counts: int) -> list[float]:
    """Estimate discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1-4."""
    if all(counts_of_counts):
        ratio = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        discounts = [
            k - (k + 1) * ratio * counts_of_counts[k] / counts_of_counts[k - 1]
            for k in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return discounts
    return _FALLBACK_DISCOUNTS


class _Tokens:
    """A batch's tokens as a flat array of codes, with ``order - 1`` start tokens before each text.

    A code is an index into ``hashes``, or ``len(hashes)`` for the start token.
    """

    def __init__(self, texts: pa.Array, order: int) -> None:
        words = split_words(texts)
        hashes = np.append(
            hash_words(words.vocabulary), hash_words(pa.array([_END_TOKEN]))
        )
        self.hashes = (hashes >> np.uint64(1)).view(np.int64)
        n_words = np.diff(words.offsets)
        bounds = lengths_to_offsets(n_words + order)
        self.codes = np.full(bounds[-1], len(hashes), np.int32)
        self.codes[concat_ranges(bounds[:-1] + order - 1, n_words)] = words.codes
        self.codes[bounds[1:] - 1] = len(hashes) - 1
        self.predicted = concat_ranges(bounds[:-1] + order - 1, n_words + 1)
        self.offsets = lengths_to_offsets(n_words + 1)

    def look_up(self, vocabulary: MappedArrays) -> tuple[np.ndarray, np.ndarray]:
        """Return the training count and vocabulary id for each code."""
        counts, ids = vocabulary.lookup(hash_columns(self.hashes[None]))
        return np.append(counts, 0), np.append(
            np.where(counts > 0, ids, _UNKNOWN), _START
        )


def _count_words(batches: Batches, model: LanguageModel) -> Batches:
    buffer = empty = np.empty((2, 0), np.int64)
    for batch in slice_batches(batches, "text"):
        tokens = _Tokens(batch["text"], 1)
        buffer = np.concatenate(
            [buffer, [tokens.hashes, np.bincount(tokens.codes)]], axis=1
        )
        if buffer.shape[1] > _MAX_BUFFERED_WORDS:
            yield ngram_counts.partition_counts(buffer, 1, model.vocabulary())
            buffer = empty
    yield ngram_counts.partition_counts(buffer, 1, model.vocabulary())


def _store_words(
    model: LanguageModel, shard: int, keys: np.ndarray, words: np.ndarray
) -> Batches:
    """Write a vocabulary shard, assigning ids by frequency rank since small ids compress well."""
    counts = words[1]
    rank = np.argsort(np.argsort(-counts, kind="stable"))
    ids = _FIRST_WORD + rank * model.vocabulary_shards + shard
    model.vocabulary().write_shard(shard, keys, np.stack([counts, ids]))
    yield ngram_counts.build_summary_message(shard, 0, [counts.sum(), len(counts)])


def _count_ngrams(batches: Batches, model: LanguageModel) -> Batches:
    vocabulary = MappedArrays(model.vocabulary())
    for batch in slice_batches(batches, "text"):
        tokens = _Tokens(batch["text"], model.order)
        ids = tokens.look_up(vocabulary)[1][tokens.codes]
        counts = np.ones((model.order + 1, len(tokens.predicted)), np.int64)
        for row in range(model.order):
            counts[row] = ids[tokens.predicted - (model.order - 1 - row)]
        yield ngram_counts.partition_counts(
            counts, model.order, model.ngrams(model.order)
        )


def _store_ngrams(
    model: LanguageModel, n: int, shard: int, keys: np.ndarray, sums: np.ndarray
) -> Batches:
    """Write one shard of order ``n`` and emit its contributions to order ``n - 1``.

    Each n-gram adds its count to its suffix's count and 1 to the suffix's adjusted count, which
    therefore equals the number of distinct preceding words. An n-gram with two start tokens is just
    a padded lower-order n-gram, so it adds its full count to both.

    Each occurrence of a context is initially assumed to have a distinct continuation, so only the
    few repeated n-grams send corrections to their context: the amounts to subtract from its total
    and from its number of continuations with adjusted count 1, plus indicators for an adjusted
    count of 2 and of 3+.
    """
    ids, count = sums[:n], sums[n]
    statistics = [count]
    if n < model.order:
        adjusted, total_correction, n1_correction, n2, n3_plus = sums[n + 1 :]
        statistics = [
            adjusted,
            count - total_correction,
            count - n1_correction,
            n2,
            n3_plus,
        ]
    adjusted = statistics[0]
    is_unpadded = ids[1] != _START if n > 1 else np.ones(len(keys), bool)
    model.ngrams(n).write_shard(
        shard, keys[is_unpadded], np.stack([row[is_unpadded] for row in statistics])
    )
    counts_of_counts = np.bincount(np.minimum(adjusted[is_unpadded], 5), minlength=6)[
        1:
    ]
    yield ngram_counts.build_summary_message(
        shard, n, [adjusted[is_unpadded].sum(), *counts_of_counts]
    )
    if n == 1:
        return
    zeros = np.zeros(len(keys), bool)
    suffixes = [
        *ids[1:],
        count,
        np.where(is_unpadded, 1, count),
        zeros,
        zeros,
        zeros,
        zeros,
    ]
    # The start token never occurs as a suffix, so its count is derived from its continuations.
    start_count = np.where(ids[-2] == _START, count, 0)
    corrections = [
        count - adjusted,
        count - (adjusted == 1),
        adjusted == 2,
        adjusted > 2,
    ]
    contexts = [*ids[:-1], start_count, zeros, *corrections]
    for rows, mask in (
        (suffixes, ~zeros),
        (contexts, is_unpadded & (count + start_count > 1)),
    ):
        yield ngram_counts.partition_counts(
            np.stack([row[mask] for row in rows]), n - 1, model.ngrams(n - 1)
        )


def _score(batches: Batches, model: LanguageModel, smoothing: float) -> Batches:
    vocabulary = MappedArrays(model.vocabulary())
    ngram_tables = [MappedArrays(model.ngrams(n)) for n in range(1, model.order + 1)]
    unigram_total = model.train_tokens + smoothing * (model.vocabulary_size + 1)
    for batch in slice_batches(batches, "text"):
        tokens = _Tokens(batch["text"], model.order)
        counts, ids = tokens.look_up(vocabulary)
        target_codes = tokens.codes[tokens.predicted]
        unigram_log_probs = np.log10((counts + smoothing) / unigram_total)
        probabilities = _probabilities(model, ngram_tables, ids, tokens.codes)[
            tokens.predicted
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(tokens.offsets),
                "n_known": list_sums((counts > 0)[target_codes], tokens.offsets),
                "unigram_score": list_sums(
                    unigram_log_probs[target_codes], tokens.offsets
                ),
                "score": list_sums(np.log10(probabilities), tokens.offsets),
            }
        )


def _probabilities(
    model: LanguageModel,
    ngram_tables: list[MappedArrays],
    ids: np.ndarray,
    codes: np.ndarray,
) -> np.ndarray:
    """Compute each token's probability given its context, interpolating from unigrams upward."""
    keys = hash_columns(ids[None])
    statistics = ngram_tables[0].lookup(keys)
    uniform = 1 / (model.vocabulary_size + 1)
    empty_context = np.array(model.empty_context)[:, None]
    probabilities = _interpolate(
        statistics[0], empty_context, model.discounts[0], uniform
    )[codes]
    keys = keys[codes]
    contexts = statistics[1:, codes]
    ids = ids[codes]
    for table, discounts in zip(ngram_tables[1:], model.discounts[1:], strict=True):
        keys = extend_hashes(np.roll(keys, 1), ids)
        statistics = table.lookup(keys)
        backoff_probs = probabilities[1:]
        probabilities[1:] = _interpolate(
            statistics[0, 1:], contexts[:, :-1], discounts, backoff_probs
        )
        contexts = statistics[1:]
    return probabilities


def _interpolate(
    counts: np.ndarray,
    contexts: np.ndarray,
    discounts: list[float],
    backoff_probs: np.ndarray | float,
) -> np.ndarray:
    """Interpolate discounted counts with the lower order, backing off fully for unseen contexts."""
    total, *counts_of_counts = contexts
    discounted_counts = counts - np.array([0.0, *discounts])[np.minimum(counts, 3)]
    backoff_mass = sum(
        discount * count
        for discount, count in zip(discounts, counts_of_counts, strict=True)
    )
    return np.where(
        total > 0,
        (discounted_counts + backoff_mass * backoff_probs) / np.maximum(total, 1),
        backoff_probs,
    )
