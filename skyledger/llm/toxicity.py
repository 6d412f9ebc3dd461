"""Toxicity scoring with a k-nearest-neighbour classifier using exact TF-IDF cosine similarity.

A few words can make a long text toxic, yet barely affect its similarity over the full vocabulary.
The vocabulary is therefore restricted to terms associated with toxic examples (``toxic_terms``),
with document frequencies computed over the whole corpus. Each text is queried against a block-max
index of the labelled examples, and its nearest neighbours cast a similarity-weighted vote. A
logistic model, fitted on the examples' leave-one-out votes, calibrates votes into probabilities. It
accounts for texts with many distinct words being more likely to match a term by chance.

A text with no vocabulary terms, including a null or empty one, has no neighbours and gets the base
rate of such examples. Long texts are not truncated. Similarity ties are broken by index order. Null
ids and duplicate rows are scored normally, and other columns are ignored. If there are no toxic
examples, every score is 0. Empty input produces an empty result.
"""

from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import list_sums, lengths_to_offsets, parent_indices
from skyledger.llm.block_max import BlockMaxIndex, SparseRows
from skyledger.llm.bloom import bloom_anti_join
from skyledger.llm.sampling import stable_sample
from skyledger.llm.tasks import Batches, map_batches
from skyledger.llm.toxic_terms import TermCriteria, count_terms, select_terms
from skyledger.scratch import materialize

# Weight of a non-toxic pseudo-neighbour, so distant neighbours alone cannot produce a high vote.
_VOTE_SHRINKAGE = 0.25
# Ridge penalties for the ``calibration_features`` columns, favouring the vote when it is sufficient.
_PENALTIES = np.array([1e-6, 1e-3, 1e-3, 1e-6])


@dataclass(frozen=True)
class ClassifierConfig:
    """The number of nearest neighbours and the vocabulary selection criteria."""

    neighbours: int = 10
    terms: TermCriteria = TermCriteria()


class Examples(NamedTuple):
    """A bounded, materialized table of ``doc_id, toxic, text``, returned by ``sample_examples``."""

    rows: DataFrame


@dataclass(frozen=True)
class _Classifier:
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    curve: np.ndarray | None = None

    def vote(self, neighbours: np.ndarray, cosines: np.ndarray) -> float:
        """Return the similarity-weighted fraction of toxic neighbours, shrunk towards zero."""
        weights = cosines**2
        return weights @ self.toxic[neighbours] / (weights.sum() + _VOTE_SHRINKAGE)

    def probability(self, features: np.ndarray) -> np.ndarray:
        return (
            np.zeros(len(features))
            if self.curve is None
            else _logistic(features @ self.curve)
        )


def sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000, seed: int = 0
) -> Examples:
    """Return a seeded sample of up to ``max_examples`` labelled documents for training.

    ``max_examples`` and ``TermCriteria.max_terms`` bound the size of the broadcast index. ``labels``
    must have ``doc_id`` and ``toxic`` columns. Values other than 0 and 1 are ignored, as are labels
    with no matching document. An id with conflicting labels is treated as toxic, and an id with
    multiple texts uses the lexicographically smallest.
    """
    valid_labels = labels.filter("toxic IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    sample = stable_sample(materialize(doc_labels, "labels"), sample_hash, max_examples)
    sampled_docs = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    deduplicated = sampled_docs.groupBy("doc_id", "toxic").agg(
        F.min("text").alias("text")
    )
    return Examples(materialize(deduplicated, "examples"))


def score_toxicity(
    docs: DataFrame, examples: Examples, config: ClassifierConfig = ClassifierConfig()
) -> DataFrame:
    """Return ``doc_id, text_hash, score`` and ``evidence`` (the nearest examples) for each row.

    The examples may come from another corpus.
    """
    vocabulary = select_terms(examples.rows, config.terms)
    counts = materialize(_term_counts(docs, vocabulary), "term-counts")
    classifier = _fit_classifier(
        examples.rows, vocabulary, _idf(counts, len(vocabulary)), config
    )
    return map_batches(
        counts,
        partial(
            _classify, classifier=docs.sparkSession.sparkContext.broadcast(classifier)
        ),
        "doc_id long, text_hash long, score double,"
        " evidence array<struct<doc_id: long, toxic: int, cosine: double>>",
    )


def drop_toxic(
    docs: DataFrame,
    examples: Examples,
    threshold: float = 0.5,
    config: ClassifierConfig = ClassifierConfig(),
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    scores = score_toxicity(docs, examples, config)
    toxic_keys = scores.filter(F.col("score") >= threshold).select(
        F.struct("doc_id", "text_hash")
    )
    join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), _text_hash())
    return bloom_anti_join(docs, join_key, toxic_keys)


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalized TF-IDF vectors with log-scaled term frequencies."""
    weights = (1 + np.log(counts.weights)) * idf[counts.terms]
    norms = np.sqrt(list_sums(weights**2, counts.offsets))
    return counts._replace(weights=weights / norms[parent_indices(counts.offsets)])


def calibration_features(
    votes: np.ndarray, counts: pa.Table | pa.RecordBatch
) -> np.ndarray:
    """Build each text's features: vote, log match spacing, match indicator and intercept.

    Votes based on few distinct matched words are downweighted.
    """
    n_matched = counts["n_matched"].to_numpy()
    log_spacing = np.log(counts["spacing"].to_numpy()) * (n_matched > 0)
    weighted_votes = votes * n_matched / (n_matched + 1)
    return np.column_stack(
        [weighted_votes, log_spacing, n_matched > 0, np.ones(len(votes))]
    )


def fit_calibration(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling with smoothed targets and return the coefficients."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    coefficients = np.zeros(len(_PENALTIES))
    for _ in range(200):
        probs = _logistic(features @ coefficients)
        hessian = features.T * (probs * (1 - probs)) @ features + np.diag(_PENALTIES)
        step = np.linalg.solve(
            hessian, features.T @ (targets - probs) - _PENALTIES * coefficients
        )
        coefficients += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return coefficients


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _term_counts(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    return count_terms(
        docs.select(F.col("doc_id").cast("long"), _text_hash(), "text"), vocabulary
    )


def _idf(counts: DataFrame, n_terms: int) -> np.ndarray:
    doc_frequencies = np.zeros(n_terms)
    for term_id, frequency in (
        counts.select(F.explode("terms")).groupBy("col").count().collect()
    ):
        doc_frequencies[term_id] = frequency
    return 1 + np.log((1 + counts.count()) / (1 + doc_frequencies))


def _fit_classifier(
    examples: DataFrame,
    vocabulary: list[str],
    idf: np.ndarray,
    config: ClassifierConfig,
) -> _Classifier:
    labelled = _term_counts(examples, vocabulary).join(examples.drop("text"), "doc_id")
    # Sort by terms so that similar examples share a block, which tightens the block-max bounds.
    table = materialize(labelled, "example-terms").orderBy("terms", "doc_id").toArrow()
    vectors = tf_idf(_to_sparse_rows(table), idf)
    doc_ids, labels, hashes = (
        table[name].to_numpy() for name in ("doc_id", "toxic", "text_hash")
    )
    index = BlockMaxIndex(vectors, len(vocabulary))
    classifier = _Classifier(idf, index, doc_ids, labels, config.neighbours)
    if not labels.any():
        return classifier

    _, unique_rows, n_copies = np.unique(hashes, return_index=True, return_counts=True)
    votes = np.zeros(len(unique_rows))
    for i in np.flatnonzero(np.diff(vectors.offsets)[unique_rows]):
        row = unique_rows[i]
        neighbours, cosines = index.search(
            *vectors.row(row), config.neighbours + n_copies[i]
        )
        non_duplicates = np.flatnonzero(hashes[neighbours] != hashes[row])[
            : config.neighbours
        ]
        votes[i] = classifier.vote(neighbours[non_duplicates], cosines[non_duplicates])
    features = calibration_features(votes, table.take(unique_rows))
    return replace(classifier, curve=fit_calibration(features, labels[unique_rows]))


def _to_sparse_rows(counts: pa.Table | pa.RecordBatch) -> SparseRows:
    terms, freqs = (
        pc.list_flatten(counts[name]).to_numpy() for name in ("terms", "counts")
    )
    return SparseRows(
        terms,
        freqs,
        lengths_to_offsets(pc.list_value_length(counts["terms"]).to_numpy()),
    )


def _classify(batches: Batches, classifier: Broadcast) -> Batches:
    model: _Classifier = classifier.value
    for batch in batches:
        vectors = tf_idf(_to_sparse_rows(batch), model.idf)
        votes = np.zeros(len(batch))
        n_neighbours = np.zeros(len(batch), np.int64)
        results = [(np.empty(0, np.int64), np.empty(0))]
        for row in np.flatnonzero(np.diff(vectors.offsets)):
            neighbours, cosines = model.index.search(
                *vectors.row(row), model.neighbours
            )
            votes[row], n_neighbours[row] = model.vote(neighbours, cosines), len(
                neighbours
            )
            results.append((neighbours, cosines))
        indices, cosines = map(np.concatenate, zip(*results, strict=True))
        evidence = pa.StructArray.from_arrays(
            [model.doc_ids[indices], model.toxic[indices], cosines],
            ["doc_id", "toxic", "cosine"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "score": model.probability(calibration_features(votes, batch)),
                "evidence": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_neighbours), evidence
                ),
            }
        )
