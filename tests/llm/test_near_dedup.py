import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import near_dedup, odd_sketches, queries
from skyledger.llm.corpus import read_table
from skyledger.llm.odd_sketches import SimilarityConfig
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def brute_force_near_duplicates(rows, threshold_percent):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text)
        shingles[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }
    group_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = {
                doc_id: low if label == high else label
                for doc_id, label in group_ids.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in group_ids.items()
    ]


def numbered_words(start, end):
    return " ".join(f"n{number}" for number in range(start, end))


def test_groups_match_brute_force_on_sample(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    assert_same_rows(
        queries.near_duplicates(spark, small_dir), brute_force_near_duplicates(rows, 85)
    )


@pytest.mark.parametrize(("percent", "block_shingles"), [(85, 4000), (80, 1 << 19)])
def test_groups_match_brute_force_with_large_lsh_buckets(
    spark, percent, block_shingles
):
    rng = random.Random(percent)
    base_text = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 80)
    variants = [
        replace_random_words(rng, base_text, rng.randint(2, 6)) for _ in range(120)
    ]
    texts = variants + [
        replace_random_words(rng, text, rng.randint(1, 3)) for text in variants[:60]
    ]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(5, 30))}" for _ in range(80)
    ]
    texts += [numbered_words(start, start + 100) for start in range(0, 280, 7)]
    # These pairs share 85 and 84 of 100 shingles.
    texts += [numbered_words(1000, 1104), numbered_words(1000, 1089)]
    texts += [numbered_words(2000, 2104), numbered_words(2000, 2088)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c d e",
        "a b c d e " * 2,
        "a b c d e " * 9,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    config = SimilarityConfig(percent / 100)
    actual_df = near_dedup.near_duplicate_groups(
        documents(spark, rows), config, block_shingles
    )
    assert_same_rows(actual_df, brute_force_near_duplicates(rows, percent))


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = numbered_words(0, 200_000)
    rows = [
        (2, long_text),
        (1, long_text + " more"),
        (3, numbered_words(0, 100_000)),
        (4, None),
        (4, None),
    ]
    rows += [(5, "x y"), (5, "x y"), (None, "X  Y"), (None, "alone"), (5, "same id")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    expected_groups = [1, 1, 3, 4, 4, 5, 5, 5, None, 5]
    assert_same_rows(
        near_dedup.near_duplicate_groups(docs_df).drop("n_shingles"),
        [
            (row[0], group, row[0] == group)
            for row, group in zip(rows, expected_groups, strict=True)
        ],
    )
    expected_df = with_conflicting_columns(documents(spark, [*rows[1:6], *rows[8:]]))
    assert_same_rows(near_dedup.drop_near_duplicates(docs_df), expected_df)


def test_sketches_estimate_high_similarity_and_accept_pairs_at_threshold():
    config = SimilarityConfig(0.85)
    starts = range(0, 300_000, 1000)
    texts = [
        numbered_words(start, start + size)
        for start in starts
        for size in (404, 344, 204)
    ]
    signatures = odd_sketches.minhash_signatures(
        odd_sketches.shingle_sets(pa.array(texts), 5)
    )
    sketches = odd_sketches.build_odd_sketches(signatures)
    near_distances, far_distances = (
        odd_sketches.sketch_distances(sketches[::3], sketches[n::3]) for n in (1, 2)
    )
    estimates = odd_sketches.estimate_similarity(near_distances)
    assert estimates.mean() == pytest.approx(0.85, abs=0.005)
    assert estimates.std() < 0.025
    assert (
        near_distances.max() <= config.max_distance < np.quantile(far_distances, 0.01)
    )
    keys = odd_sketches.band_keys(signatures, *config.banding)
    assert (keys[::3] == keys[1::3]).any(axis=1).all()


def test_empty_input_returns_no_groups(spark):
    assert near_dedup.near_duplicate_groups(documents(spark, [])).collect() == []
