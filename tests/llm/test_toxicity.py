import math
import random
from collections import Counter

import numpy as np
import pytest

from skyledger.llm import queries, toxic_terms, toxicity
from skyledger.llm.arrays import lengths_to_offsets
from skyledger.llm.block_max import BlockMaxIndex, SparseRows
from skyledger.llm.corpus import read_table
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows

# These insults are made up for the test.
INSULTS = ["grobnik", "zänker", "flurp", "snarg", "quabble"]


def labelled_texts(count):
    rng = random.Random(8)
    for i in range(count):
        insults = rng.choices(INSULTS, k=rng.randint(2, 5)) if i % 4 == 0 else []
        yield " ".join([generate_text(rng, rng.randint(5, 200)), *insults]), int(
            bool(insults)
        )


TEXTS, TOXIC = zip(*labelled_texts(400), strict=True)


def examples(docs, labels, **options):
    labels_df = with_conflicting_columns(
        table(docs.sparkSession, "doc_id long, toxic int", labels)
    )
    return toxicity.sample_examples(docs, labels_df, **options)


@pytest.mark.parametrize(("k", "block_rows"), [(1, 4), (7, 16), (900, 32)])
def test_block_max_index_returns_exact_top_k(k, block_rows):
    rng = np.random.default_rng(k)
    dense = rng.integers(1, 5, (600, 30)) * (
        rng.random((600, 30)) < np.linspace(0, 0.3, 30)
    )
    rows = SparseRows(
        dense.nonzero()[1],
        dense[dense > 0] / 4,
        lengths_to_offsets((dense > 0).sum(axis=1)),
    )
    index = BlockMaxIndex(rows, 30, block_rows)
    for query_id in range(100):
        exact_scores = dense @ dense[query_id] / 16
        top_ids = np.argsort(-exact_scores, kind="stable")[
            : min(k, np.count_nonzero(exact_scores))
        ]
        ids, scores = index.search(*rows.row(query_id), k)
        assert (ids.tolist(), scores.tolist()) == (
            top_ids.tolist(),
            exact_scores[top_ids].tolist(),
        )


def test_evidence_has_top_cosine_similarities_using_corpus_wide_idf(spark):
    counts = [
        Counter(word for word in text.split() if word in INSULTS) for text in TEXTS
    ]
    idf = [
        1 + math.log(401 / (1 + sum(word in freqs for freqs in counts)))
        for word in INSULTS
    ]
    tf = [
        [1 + math.log(freqs[word]) if freqs[word] else 0 for word in INSULTS]
        for freqs in counts
    ]
    vectors = np.array(tf) * idf
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    train_set = examples(documents(spark, enumerate(TEXTS[:300])), enumerate(TOXIC))
    for row in toxicity.score_toxicity(
        documents(spark, enumerate(TEXTS)), train_set
    ).collect():
        cosines = vectors[:300] @ vectors[row.doc_id]
        top_cosines = sorted(cosines[cosines > 0], reverse=True)[:10]
        assert [example.cosine for example in row.evidence] == pytest.approx(
            top_cosines
        )
        assert [cosines[example.doc_id] for example in row.evidence] == pytest.approx(
            top_cosines
        )
        assert (row.score >= 0.5) == TOXIC[row.doc_id]


def test_count_terms_prefers_exact_match_then_shortest_stem(spark):
    texts = [(1, "Zänker, zänkerin ZÄNKE zänke; zä flurps a-b a"), (2, None), (3, "?!")]
    vocabulary = ["zänke*", "zänker", "zän*", "flurp"]
    counts = toxic_terms.count_terms(
        documents(spark, texts).select("doc_id", "text"), vocabulary
    )
    expected = [(1, [1, 2], [1, 3], 3, 2.0), (2, [], [], 0, 1.0), (3, [], [], 0, 1.0)]
    assert_same_rows(counts, expected)


def test_spacing_is_high_for_scattered_matches_and_low_for_clustered_matches(spark):
    filler = " ".join(f"w{i}" for i in range(2996))
    texts = [
        f" {filler} ".join(INSULTS[:3]),
        " ".join([filler, *INSULTS[:3]]),
        "flurp " * 9,
    ]
    counts = toxic_terms.count_terms(documents(spark, enumerate(texts)), INSULTS)
    assert_same_rows(
        counts.select("doc_id", "spacing"), [(0, 1000.0), (1, 2.0), (2, 2.0)]
    )


def test_unseen_insult_variants_match_by_stem(spark):
    rng = random.Random(3)
    texts = [
        f"{generate_text(rng, 40)} {'zänker' if n % 5 == 0 else 'freund'}{n}"
        for n in range(250)
    ]
    docs = documents(spark, enumerate(texts))
    train_set = examples(docs, [(n, int(n % 5 == 0)) for n in range(200)])
    filtered_df = toxicity.drop_toxic(docs, train_set).select("doc_id")
    assert_same_rows(filtered_df, [(n,) for n in range(250) if n % 5])


def test_isolated_match_has_lower_weight_in_long_text_than_in_short_text(spark):
    rng = random.Random(5)
    doc_specs = [(12, "snarg", 1)] * 9 + [(3000, "snarg", 0)] + [(150, "", 0)] * 10
    rows = [
        (f"{generate_text(rng, size)} {word}", toxic)
        for size, word, toxic in doc_specs * 15
    ]
    docs = documents(spark, enumerate(text for text, _ in rows))
    train_set = examples(docs, enumerate(toxic for _, toxic in rows[:200]))
    filtered_df = toxicity.drop_toxic(docs, train_set).select("doc_id")
    assert_same_rows(
        filtered_df, [(n,) for n, (_, toxic) in enumerate(rows) if not toxic]
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    def compute_scores(name, flipped_ids):
        rows = [(n, 1, toxic ^ (n in flipped_ids)) for n, toxic in enumerate(TOXIC)]
        data_dir = write_corpus(
            spark, tmp_path / name, documents=enumerate(TEXTS), labels=rows
        )
        return queries.toxicity_scores(spark, data_dir)

    baseline = compute_scores("true", set())
    assert_same_rows(
        compute_scores(
            "flipped", {r.doc_id for r in baseline.where("held_out").collect()}
        ),
        baseline,
    )


def test_held_out_sample_meets_accuracy_precision_and_calibration_thresholds(
    spark, medium_dir
):
    scores = queries.toxicity_scores(spark, medium_dir).where("held_out")
    pdf = scores.join(read_table(spark, medium_dir, "labels"), "doc_id").toPandas()
    assert (pdf.predicted == pdf.toxic).mean() >= 0.93
    assert pdf.toxic[pdf.predicted == 1].mean() >= 0.9
    assert pdf.score.mean() == pytest.approx(pdf.toxic.mean(), abs=0.05)


def test_drops_only_toxic_rows_regardless_of_id_or_length(spark):
    clean = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (None, "kind"),
        (2000, "kind"),
        (2000, "kind"),
    ]
    toxic = [
        (None, "You,GROBNIK! (Zänker)"),
        *[(2000, "w1 " * 300_000 + "FLURP ZÄNKER")] * 2,
    ]
    labels = [
        *enumerate(TOXIC),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (9999, 1),
        (1000, 0),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(TEXTS), *clean, *toxic])
    )
    train_set = examples(docs, labels, max_examples=300)
    assert train_set.rows.count() == 300
    filtered_df = toxicity.drop_toxic(docs, train_set)
    clean += [(n, text) for n, text in enumerate(TEXTS) if not TOXIC[n]]
    assert_same_rows(filtered_df, with_conflicting_columns(documents(spark, clean)))


def test_scores_are_zero_without_toxic_examples(spark):
    docs = documents(spark, [(1, "flurp"), (2, None)])
    empty_df = documents(spark, [])
    scores = toxicity.score_toxicity(docs, examples(docs, []))
    assert_same_rows(
        scores.select("doc_id", "score", "evidence"), [(1, 0.0, []), (2, 0.0, [])]
    )
    assert (
        toxicity.score_toxicity(empty_df, examples(empty_df, [(1, 1)])).collect() == []
    )
