"""Vocabulary selection and term counting for the toxicity classifier.

A word is a lowercased sequence of letters and digits. It becomes a term if a likelihood-ratio test
associates it with toxic examples. In highly inflected languages, each form of an insult may be too
rare to pass, so the remaining words are grouped by prefix and tested again. The resulting *stem* is
written with a trailing ``*`` and matches any word with that prefix that is not itself a term.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from skyledger.llm.block_max import SparseRows
from skyledger.llm.odd_sketches import shingle_sets
from skyledger.llm.tasks import SMALL_SLICE, Batches, map_batches, slice_batches
from skyledger.llm.words import Words, split_words
from skyledger.scratch import materialize_and_observe

_SEPARATOR = r"[^\pL\pM\pN]+"
_STEM_LENGTHS = [3, 4, 5, 6]
_WILDCARD = "*"
_MAX_SLICE_STOP = np.iinfo(np.int32).max


@dataclass(frozen=True)
class TermCriteria:
    """Thresholds for selecting vocabulary terms.

    A term's log-likelihood ratio statistic must be at least ``min_evidence``. Its precision (the
    fraction of examples containing it that are toxic) must be at least ``min_precision``, or
    ``min_stem_precision`` for a stem. The top ``max_terms`` by log-likelihood ratio are selected.
    """

    max_terms: int = 2_000
    min_precision: float = 0.85
    min_stem_precision: float = 0.7
    min_evidence: float = 15.0


def select_terms(
    examples: DataFrame, criteria: TermCriteria = TermCriteria()
) -> list[str]:
    """Select high-precision words and stems that are significantly associated with ``toxic`` texts.

    Near-duplicates count once; otherwise every rare word in a heavily duplicated text would qualify.
    """
    group_words = map_batches(
        examples, _extract_distinct_words, "family long, toxic int, term string"
    )
    sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    word_counts, (n_toxic, n_clean) = materialize_and_observe(
        group_words.distinct()
        .withColumn("clean", 1 - F.col("toxic"))
        .groupBy("term")
        .agg(*sums),
        "word-labels",
        F.struct(*sums),
    )
    if not n_toxic or not n_clean:
        return []

    def compute_llr_component(label: str, total: int) -> Column:
        expected = (F.col("toxic") + F.col("clean")) * (total / (n_toxic + n_clean))
        return F.coalesce(2 * F.col(label) * F.log(F.col(label) / expected), F.lit(0.0))

    llr = compute_llr_component("toxic", n_toxic) + compute_llr_component(
        "clean", n_clean
    )

    def meets_criteria(min_precision: float) -> Column:
        meets_precision = F.expr("toxic / (toxic + clean)") >= min_precision
        return meets_precision & (llr >= criteria.min_evidence)

    stems = (
        word_counts.filter(~meets_criteria(criteria.min_precision))
        .withColumn("letters", F.explode(F.lit(_STEM_LENGTHS)))
        .filter("letters <= length(term)")
        .groupBy(F.concat(F.left("term", "letters"), F.lit(_WILDCARD)).alias("term"))
        .agg(*sums)
        .filter(meets_criteria(criteria.min_stem_precision))
    )
    candidates = word_counts.filter(meets_criteria(criteria.min_precision)).unionByName(
        stems
    )
    top_terms = candidates.orderBy(llr.desc(), "term").limit(criteria.max_terms)
    return [row.term for row in top_terms.collect()]


def count_terms(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Replace ``text`` with its term ids (``terms``) and their ``counts``.

    ``n_matched`` is the number of distinct words that match a term. ``spacing`` measures match
    sparsity: the number of distinct words per matched word, or the span of the tightest cluster of
    matches if that is smaller. Neither repetition nor long surrounding text dilutes the signal.
    """
    return map_batches(
        docs,
        partial(_count_terms, vocabulary=vocabulary),
        f"{docs.drop('text').schema.toDDL()},"
        " terms array<int>, counts array<int>, n_matched long, spacing double",
    )


def _tokenize(texts: pa.Array) -> Words:
    """Tokenize texts, splitting on whitespace first so the slower regex sees only distinct tokens."""
    tokens = split_words(texts)
    parts = pc.split_pattern_regex(pc.utf8_lower(tokens.vocabulary), _SEPARATOR)
    is_nonempty = pc.binary_length(parts.flatten()).to_numpy() > 0
    words = parts.flatten().filter(is_nonempty).dictionary_encode()
    word_offsets = lengths_to_offsets(is_nonempty)[parts.offsets.to_numpy()]
    words_per_token = np.diff(word_offsets)[tokens.codes]
    codes = words.indices.to_numpy()[
        concat_ranges(word_offsets[tokens.codes], words_per_token)
    ]
    return Words(
        words.dictionary, codes, lengths_to_offsets(words_per_token)[tokens.offsets]
    )


def _count_occurrences(
    text_ids: np.ndarray, term_ids: np.ndarray, n_texts: int
) -> SparseRows:
    """Build a sparse count matrix from (text id, term id) pairs."""
    keys, counts = np.unique(text_ids << 32 | term_ids, return_counts=True)
    offsets = np.searchsorted(keys, np.arange(n_texts + 1) << 32)
    return SparseRows(keys.astype(np.int32), counts.astype(np.int32), offsets)


def _lookup_term_ids(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's vocabulary index, falling back to its shortest matching stem, then -1."""
    stems = (
        pc.utf8_replace_slice(words, length, _MAX_SLICE_STOP, _WILDCARD)
        for length in _STEM_LENGTHS
    )
    indices = (pc.index_in(form, vocabulary) for form in (words, *stems))
    return pc.coalesce(*indices).fill_null(-1).to_numpy()


def _min_match_spans(
    words: Words, positions: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return each text's minimum span of three consecutive matches on distinct words."""
    first, second, third = (
        words.codes[pos] for pos in (positions[:-2], positions[1:-1], positions[2:])
    )
    is_valid = (
        (text_ids[:-2] == text_ids[2:])
        & (first != second)
        & (second != third)
        & (first != third)
    )
    min_spans = np.full(len(words.offsets) - 1, np.inf)
    np.minimum.at(
        min_spans, text_ids[2:][is_valid], (positions[2:] - positions[:-2])[is_valid]
    )
    return min_spans


def _extract_distinct_words(batches: Batches) -> Batches:
    """Yield each example's distinct words, with its MinHash as the near-duplicate key ``family``."""
    for batch in slice_batches(batches, "text", SMALL_SLICE):
        words = _tokenize(batch["text"])
        counts = _count_occurrences(
            parent_indices(words.offsets), words.codes, len(batch)
        )
        shingles = shingle_sets(batch["text"], 3)
        text_ids = parent_indices(counts.offsets)
        yield pa.record_batch(
            {
                "family": shingles.hashes[shingles.offsets[text_ids]].view(np.int64),
                "toxic": batch["toxic"].take(text_ids),
                "term": words.vocabulary.take(counts.terms),
            }
        )


def _count_terms(batches: Batches, vocabulary: list[str]) -> Batches:
    vocab_array = pa.array(vocabulary, pa.string())
    for batch in slice_batches(batches, "text", SMALL_SLICE):
        words = _tokenize(batch["text"])
        text_ids = parent_indices(words.offsets)
        term_ids = _lookup_term_ids(words.vocabulary, vocab_array)
        positions = np.flatnonzero(term_ids[words.codes] >= 0)
        counts = _count_occurrences(
            text_ids[positions], term_ids[words.codes[positions]], len(batch)
        )
        word_counts = _count_occurrences(text_ids, words.codes, len(batch))
        n_matched = list_sums(term_ids[word_counts.terms] >= 0, word_counts.offsets)
        words_per_match = (np.diff(word_counts.offsets) + 1) / np.maximum(n_matched, 1)
        spacing = np.minimum(
            words_per_match, _min_match_spans(words, positions, text_ids[positions])
        )
        yield (
            batch.append_column(
                "terms", pa.ListArray.from_arrays(counts.offsets, counts.terms)
            )
            .append_column(
                "counts", pa.ListArray.from_arrays(counts.offsets, counts.weights)
            )
            .append_column("n_matched", pa.array(n_matched))
            .append_column("spacing", pa.array(spacing))
            .drop_columns(["text"])
        )
