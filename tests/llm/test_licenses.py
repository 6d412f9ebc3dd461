import random
import re
from fractions import Fraction
from itertools import pairwise

import pytest

from skyledger.llm import licenses, queries
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


@pytest.mark.parametrize("threshold", ["0.3", "0.7", "1"])
def test_filtered_join_matches_brute_force_join(spark, threshold):
    rng = random.Random(7)
    templates = {
        generate_text(rng, rng.randint(2, 12), 9): f"t{index}" for index in range(25)
    }
    texts = [
        [generate_text(rng, rng.randint(1, 25), 9) for _ in range(3)] for _ in range(60)
    ]
    expected = [
        (doc_id, index, label, float(containment))
        for doc_id, blocks in enumerate(texts)
        for index, block in enumerate(blocks)
        for template, label in templates.items()
        for template_bigrams in [set(pairwise(template.split()))]
        for containment in [
            Fraction(
                len(template_bigrams & set(pairwise(block.split()))),
                len(template_bigrams),
            )
        ]
        if containment >= Fraction(threshold)
    ]
    docs_df = documents(spark, enumerate(map("\n\n".join, texts)))
    actual_df = licenses.scan_licenses(docs_df, templates, {}, float(threshold))
    assert expected
    assert_same_rows(actual_df.selectExpr("doc_id", "inline(matches)"), expected)


def test_detects_license_phrases_and_notices_in_full_text(spark, tmp_path):
    no_match = (0, None, None, "", "", 0.0)
    cases = {
        "It is UNDER the\n\nMIT-License; cc_by_nc": (
            2,
            2,
            6,
            "cc-by-nc,mit",
            "cc-by-nc,mit",
            1.0,
        ),
        "cc cc by nc cc by nc cc by": (2, 1, 4, "cc-by-nc", "cc-by-nc", 1.0),
        "x " * 200_000
        + "Apache License, Version 2.0": (1, *[200_000] * 2, *["apache-2"] * 2, 1.0),
        "See the GNU General\n * Public License, version 3.": (
            0,
            None,
            None,
            "",
            "gpl-3",
            1.0,
        ),
        "This is free and unencumbered software released into the public": (
            (0, None, None, "", "unlicense", 0.9)
        ),
        "Released under the BSD License. Under the MİT license.": no_match,
        "It is all.\nRights reserved": no_match,
        **dict.fromkeys(EDGE_CASE_TEXTS, no_match),
    }
    actual_df = queries.license_scan(
        spark, write_corpus(spark, tmp_path, documents=enumerate(cases))
    )
    expected = [(n, len(words(text)), *cases[text]) for n, text in enumerate(cases)]
    assert_same_rows(actual_df.drop("n_matches"), expected)


def test_duplicate_rows_and_ids_are_scanned_separately(spark):
    rows = [
        (1, "All rights reserved."),
        (1, "All rights reserved."),
        (1, "no"),
        (None, "cc by nc"),
    ]
    actual_df = licenses.scan_licenses(with_conflicting_columns(documents(spark, rows)))
    assert_same_rows(
        actual_df.selectExpr("doc_id", "labels", "size(matches)"),
        [*[(1, ["all-rights-reserved"], 1)] * 2, (1, [], 0), (None, ["cc-by-nc"], 0)],
    )


def test_empty_input_returns_no_matches(spark):
    assert licenses.scan_licenses(documents(spark, [])).collect() == []
