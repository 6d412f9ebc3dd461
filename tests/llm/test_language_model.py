import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs

from skyledger.llm import hash_arrays, language_model, queries
from skyledger.llm.hash_arrays import HashArrays, MappedArrays
from skyledger.llm.language_model import LanguageModel
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows

START, END = " start", " end"


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney, following its definition."""

    def __init__(self, texts, order):
        self.order, raw_counts = order, Counter()
        for text in texts:
            tokens = [START, *split_words(text), END]
            for end in range(2, len(tokens) + 1):
                raw_counts.update(
                    tuple(tokens[start:end])
                    for start in range(max(0, end - order), end)
                )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        self.followers = defaultdict(dict)
        counts_of_counts = Counter()
        for ngram, count in raw_counts.items():
            adjusted_count = (
                count
                if len(ngram) == order or ngram[0] == START
                else continuation_counts[ngram]
            )
            self.followers[ngram[:-1]][ngram[-1]] = adjusted_count
            counts_of_counts[len(ngram), adjusted_count] += 1
        self.discounts = [
            [
                0,
                *language_model.estimate_discounts(
                    *(counts_of_counts[n, k] for k in (1, 2, 3, 4))
                ),
            ]
            for n in range(1, order + 1)
        ]

    def probability(self, context, word):
        uniform_prob = 1 / (len(self.followers[()]) + 1)
        lower_order_prob = (
            self.probability(context[1:], word) if context else uniform_prob
        )
        counts = self.followers.get(context)
        discounts = self.discounts[len(context)]
        if not counts:
            return lower_order_prob
        discounted_count = counts.get(word, 0) - discounts[min(counts.get(word, 0), 3)]
        backoff_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (discounted_count + backoff_mass * lower_order_prob) / sum(
            counts.values()
        )

    def score(self, text):
        tokens = [START, *split_words(text), END]
        contexts = (
            tuple(tokens[max(0, i - self.order + 1) : i]) for i in range(1, len(tokens))
        )
        return sum(map(math.log10, map(self.probability, contexts, tokens[1:])))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    generated = [generate_text(rng, rng.randint(1, 40), 200) for _ in range(150)]
    return [*generated, *generated[:20], *EDGE_CASE_TEXTS]


@pytest.mark.parametrize("order", [1, 2, 4])
def test_reloaded_sharded_model_matches_reference_model(spark, tmp_path, texts, order):
    train_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    )
    trained_model = language_model.train(
        train_df, order, f"{tmp_path}/a model", shard_tokens=1000
    )
    assert trained_model.shards > 1
    rows = [
        *enumerate([*texts[::7], "w1 w2 never w1 w1 w3", None]),
        (0, texts[0]),
        (None, "w2"),
    ]
    model = LanguageModel.load(f"{tmp_path}/a model")
    reference = ReferenceKneserNeyModel(texts, order)
    scored_df = language_model.score(
        with_conflicting_columns(documents(spark, rows)), model
    )
    assert_same_rows(
        scored_df.select("doc_id", "score"), [(n, reference.score(t)) for n, t in rows]
    )


def test_query_trains_on_nine_folds_and_scores_all_documents(spark, tmp_path, texts):
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in range(len(texts))
    ]
    train_texts = [
        text
        for text, is_held_out in zip(texts, held_out, strict=True)
        if not is_held_out
    ]
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), END]
    )
    model = ReferenceKneserNeyModel(train_texts, 3)
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in enumerate(texts):
        frequencies = [counts[token] for token in [*split_words(text), END]]
        unigram_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in frequencies
        )
        token_counts = (
            len(frequencies),
            len(frequencies) - frequencies.count(0),
            counts.total(),
        )
        expected.append(
            (doc_id, held_out[doc_id], *token_counts, unigram_score, model.score(text))
        )
    data_dir = write_corpus(spark, tmp_path, documents=enumerate(texts))
    assert_same_rows(
        queries.language_model_scores(spark, data_dir).drop("perplexity"), expected
    )


@pytest.mark.parametrize(
    "context", [(START,), ("w1", "w2"), ("never", "w1"), ("w1", "never")]
)
def test_conditional_probabilities_sum_to_one(texts, context):
    model = ReferenceKneserNeyModel(texts, 3)
    total = sum(
        model.probability(context, word) for word in [*model.followers[()], "unknown"]
    )
    assert total == pytest.approx(1)


def test_estimates_discounts_from_counts_of_counts():
    assert language_model.estimate_discounts(100, 50, 20, 10) == pytest.approx(
        [0.5, 1.4, 2.0]
    )
    assert language_model.estimate_discounts(9, 0, 1, 1) == [0.5, 1.0, 1.5]


def test_trains_on_and_scores_long_text_without_truncation(spark):
    docs_df = documents(spark, [(1, "a b c " * 800_000), (2, "c b a " * 10)])
    model = language_model.train(docs_df.filter("doc_id = 1"))
    train_doc, reversed_doc = (
        language_model.score(docs_df, model).orderBy("doc_id").collect()
    )
    assert model.train_tokens == train_doc.n_tokens == 2_400_001
    assert train_doc.perplexity < 1.01 < 5 < reversed_doc.perplexity


def test_model_trained_on_empty_corpus_assigns_probability_one(spark):
    model = language_model.train(documents(spark, []))
    assert language_model.score(documents(spark, []), model).collect() == []
    scored_df = language_model.score(documents(spark, [(1, "a b")]), model)
    assert_same_rows(scored_df, [(1, 3, 0, 0.0, 0.0, 1.0)])


@pytest.mark.parametrize("mounted", [True, False])
def test_hash_arrays_return_stored_values_and_zero_for_missing_keys(
    tmp_path, monkeypatch, mounted
):
    if not mounted:
        remote_fs = fs.SubTreeFileSystem("/", fs.LocalFileSystem())
        monkeypatch.setattr(
            hash_arrays, "_resolve", lambda path: (remote_fs, path.lstrip("/"))
        )
        monkeypatch.setattr(hash_arrays, "_FETCHED_SHARDS", 2)
    rng = np.random.default_rng(0)
    keys = np.sort(np.append(rng.integers(1 << 63, size=50_000), [0, (1 << 63) - 1]))
    values = rng.integers(1, 50, (2, len(keys)))
    arrays = HashArrays(str(tmp_path), 7, 2)
    for shard in range(7):
        shard_mask = arrays.locate(keys)[0] == shard
        arrays.write_shard(shard, keys[shard_mask], values[:, shard_mask])
    assert (MappedArrays(arrays).lookup(keys[::-1]) == values[:, ::-1]).all()
    assert not MappedArrays(arrays).lookup(rng.integers(1 << 63, size=50_000)).any()
