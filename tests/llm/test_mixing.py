import random
from collections import Counter, defaultdict

import pytest

from skyledger.llm import mixing, queries
from skyledger.llm.mixing import Recipe
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows


def make_corpus(**doc_counts):
    """Generate the given number of documents per source, each with 1 to 40 words."""
    rng = random.Random(4)
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return [
        (n, "w " * rng.randint(1, 40), "en", source) for n, source in enumerate(sources)
    ]


@pytest.mark.parametrize(
    ("budget", "targets"),
    [
        (0.03, [10, 10, 10, 0]),
        (1.0, [30, 450, 520, 0]),
        (9.0, [30, 450, 2400, 0]),
        (0, [0] * 4),
    ],
)
def test_redistributes_excess_budget_up_to_each_source_cap(spark, budget, targets):
    sizes = [10, 150, 800, 40]
    sources_df = table(
        spark, "source_size long, weight double", zip(sizes, [1, 1, 1, 0], strict=True)
    )
    allocation_df = mixing.allocate_budget(sources_df, budget, max_epochs=3).select(
        "source_size", "target"
    )
    assert_same_rows(allocation_df, zip(sizes, map(float, targets), strict=True))


def test_each_source_is_sampled_within_half_a_document_of_target(spark, tmp_path):
    rows = make_corpus(B=4000, a=2500, b=3, é=500)
    rows += [(9000 + n, text, "en", None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(9100, None, "en", "blank"), (None, "long " * 100_000, "en", "é")]
    actual = queries.source_mix(
        spark, write_corpus(spark, tmp_path, documents=rows)
    ).collect()
    assert {row.doc_id: row.size for row in actual} == {
        r[0]: len(split_words(r[1])) for r in rows
    }
    rows_by_source = defaultdict(list)
    for row in actual:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        error = abs(sum(row.taken for row in source_rows) - source_rows[0].target)
        assert error <= max(row.size for row in source_rows) / 2
        copies = [row.copies for row in source_rows]
        assert max(copies) <= min(3, min(copies) + 1)
    targets = {
        source: source_rows[0].target for source, source_rows in rows_by_source.items()
    }
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in actual))
    assert [targets["a"], targets["é"]] == pytest.approx([2 * targets["B"]] * 2)
    assert all(
        targets[capped] == 3 * rows_by_source[capped][0].source_size
        for capped in ("b", "blank", None)
    )


def test_mix_matches_copy_counts_and_is_deterministic_per_seed(spark):
    rows = make_corpus(a=60, b=10, unlisted=5) + [(None, "x y", None, None)] * 2
    docs_df = with_conflicting_columns(documents(spark, rows))
    recipe = Recipe({"a": 2, "b": 1, None: 1})
    copies = {
        row.doc_id: row.copies for row in mixing.mix_counts(docs_df, recipe).collect()
    }
    expected = [row for row in rows for _ in range(copies[row[0]])]
    mixed_df = mixing.mix(docs_df.repartition(5), recipe)
    assert_same_rows(mixed_df, with_conflicting_columns(documents(spark, expected)))
    assert copies[None] == 3
    assert "unlisted" not in {row[3] for row in expected}
    reseeded_df = mixing.mix_counts(docs_df, Recipe(recipe.weights, seed=1))
    assert {row.doc_id: row.copies for row in reseeded_df.collect()} != copies


def test_distributes_skewed_source_across_partitions_without_broadcast(
    spark, configure
):
    docs_df = documents(spark, make_corpus(large=4000, small=400))
    expected = mixing.mix_counts(docs_df, queries.MIX_RECIPE).collect()
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    counts_df = mixing.mix_counts(docs_df, queries.MIX_RECIPE)
    assert_same_rows(counts_df, expected)
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in counts_df.selectExpr("spark_partition_id()").collect()
    )
    assert max(partition_sizes.values()) < 1500


def test_empty_input_returns_empty_mix(spark):
    assert mixing.mix_counts(documents(spark, []), queries.MIX_RECIPE).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Recipe({"a": -1})
