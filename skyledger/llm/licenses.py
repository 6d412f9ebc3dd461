"""Detect license notices with an exact set-similarity join, using only built-in Spark functions.

Each text is split into blocks. The tokens of a block or template are its distinct word bigrams. A
block matches a template if it contains at least a ``threshold`` fraction of the template's tokens,
so notices are detected despite small edits and regardless of surrounding text.

Tokens are sorted by ascending corpus frequency. If a block shares ``needed`` tokens with a
template, then the first shared token is among the template's first ``size - needed + 1`` (prefix
filter), the block has at least ``needed`` tokens (length filter), and at least that many remain
from the first shared token onward (positional filter). Only candidate pairs that pass these filters
are compared, with no false negatives. The texts are read once and never shuffled.
"""

import math
import re
from collections.abc import Mapping
from fractions import Fraction
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.license_notices import PHRASES, TEMPLATES
from skyledger.llm.numbering import materialize_with_row_ids
from skyledger.scratch import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Split on a newline after a sentence or before a blank line, so wrapped sentences stay intact.
_BLOCK_END = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*\n)"


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.85,
) -> DataFrame:
    """Scan each document's full text for license notices, returning one row per input row.

    ``templates`` and ``phrases`` map notice text to a label. Words are runs of digits, letters and
    non-ASCII characters, with A-Z lowercased. The output columns are:

    - ``doc_id`` and ``n_words``;
    - ``places``: ``start`` word index and ``label`` of every exact phrase match;
    - ``matches``: ``block`` index, ``label`` and ``containment`` of every template match;
    - ``labels``: the distinct, sorted labels of both phrase and template matches;
    - ``score``: the highest matched containment, 1 if a phrase matches, or 0 if nothing matches.

    Null text is treated as empty. Null ids and duplicate rows are scanned normally, and other
    columns are ignored. Empty input yields an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    if not all(map(_word_bigrams, templates)) or not all(map(_words, phrases)):
        raise ValueError("A template needs two words and a phrase one")
    features = materialize_with_row_ids(
        _extract_text_features(docs, templates, phrases), "license-scan"
    )
    blocks = features.select("row_id", F.inline("blocks"))
    block_matches = containment_join(
        blocks, _build_template_table(docs.sparkSession, templates, threshold)
    )
    match = F.struct("block", "label", "containment")
    doc_matches = block_matches.groupBy("row_id").agg(
        F.array_sort(F.collect_list(match)).alias("matches")
    )
    max_containment = F.coalesce(F.array_max("matches.containment"), F.lit(0.0))
    return (
        features.join(doc_matches, "row_id", "left")
        .withColumn("matches", F.coalesce("matches", F.array()))
        .select(
            "doc_id",
            "n_words",
            "places",
            "matches",
            F.array_sort(F.array_union("places.label", "matches.label")).alias(
                "labels"
            ),
            F.when(F.size("places") > 0, 1.0).otherwise(max_containment).alias("score"),
        )
    )


def containment_join(blocks: DataFrame, templates: DataFrame) -> DataFrame:
    """Return block-template pairs sharing at least ``needed`` tokens, with template containment.

    ``blocks`` has ``row_id, block, tokens``; ``templates`` has ``template, label, needed, tokens``.
    """
    block_tokens = blocks.withColumn("token", F.explode("tokens"))
    frequencies = materialize(
        block_tokens.groupBy("token").count(), "token-frequencies"
    )
    tokens_by_frequency = F.array_sort(F.collect_list(F.struct("count", "token")))[
        "token"
    ]

    prefixes = materialize(
        templates.withColumn("token", F.explode("tokens"))
        .join(frequencies, "token", "left")
        .groupBy("template", "label", "needed")
        .agg(tokens_by_frequency.alias("wanted"))
        .selectExpr(
            "*", "explode(slice(wanted, 1, size(wanted) - needed + 1)) AS token"
        ),
        "template-prefixes",
    )
    min_overlap = prefixes.agg(F.min("needed")).scalar()
    probes = (
        block_tokens.filter(F.size("tokens") >= min_overlap)
        .join(frequencies, "token")
        .groupBy("row_id", "block")
        .agg(tokens_by_frequency.alias("tokens"))
        .select("*", F.posexplode("tokens").alias("position", "token"))
    )
    shared_tokens = F.array_intersect("tokens", "wanted")
    return (
        probes.join(prefixes, "token")
        .filter("size(tokens) - position >= needed")
        # Emit each pair only for its first shared token to avoid a deduplication shuffle.
        .filter(
            (F.get(shared_tokens, 0) == F.col("token"))
            & (F.size(shared_tokens) >= F.col("needed"))
        )
        .withColumn("containment", F.size(shared_tokens) / F.size("wanted"))
        .select("row_id", "block", "label", "containment")
    )


def _words(text: str) -> list[str]:
    return re.findall(
        _WORD_PATTERN, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _word_bigrams(text: str) -> list[str]:
    return sorted(set(map(" ".join, pairwise(_words(text)))))


def _build_template_table(
    spark: SparkSession, templates: Mapping[str, str], threshold: float
) -> DataFrame:
    """Build the template table from literals so that reading it starts no Python worker."""
    rows = []
    for template_id, (text, label) in enumerate(templates.items()):
        tokens = _word_bigrams(text)
        min_overlap = math.ceil(Fraction(str(threshold)) * len(tokens))
        rows.append(F.struct(*map(F.lit, (template_id, label, min_overlap, tokens))))
    schema = "array<struct<template: int, label: string, needed: int, tokens: array<string>>>"
    return spark.tvf.inline(F.array(*rows).cast(schema))


def _extract_text_features(
    docs: DataFrame, templates: Mapping[str, str], phrases: Mapping[str, str]
) -> DataFrame:
    """Extract each text's word count, phrase matches and blocks, keeping only template tokens."""
    template_bigrams = sorted(
        {bigram for text in templates for bigram in _word_bigrams(text)}
    )

    def build_block(words: Column, index: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        bigrams = F.zip_with(words, next_words, lambda a, b: F.concat(a, F.lit(" "), b))
        tokens = F.array_distinct(
            F.filter(bigrams, lambda bigram: bigram.isin(template_bigrams))
        )
        return F.struct(index.alias("block"), tokens.alias("tokens"))

    lowercased = F.translate(
        F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase
    )
    words_by_block = F.transform(
        F.split(lowercased, _BLOCK_END),
        lambda text: F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
    )
    empty_matches = F.array().cast("array<struct<start: int, label: string>>")
    phrase_matches = [
        _find_phrase_matches(F.col("words"), _words(phrase), label)
        for phrase, label in phrases.items()
    ]
    blocks = F.filter(
        F.transform("by_block", build_block), lambda block: F.size(block["tokens"]) > 0
    )
    return (
        docs.select("doc_id", words_by_block.alias("by_block"))
        .withColumn("words", F.flatten("by_block"))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.array_sort(F.concat(empty_matches, *phrase_matches)).alias("places"),
            blocks.alias("blocks"),
        )
    )


def _find_phrase_matches(words: Column, phrase: list[str], label: str) -> Column:
    def match_at(word: Column, start: Column) -> Column:
        is_match = (word == phrase[0]) & (
            F.slice(words, start + 1, len(phrase)) == F.lit(phrase)
        )
        return F.when(
            is_match, F.struct(start.alias("start"), F.lit(label).alias("label"))
        )

    is_candidate = F.array_contains(words, max(phrase, key=len))
    return F.when(
        is_candidate, F.array_compact(F.transform(words, match_at))
    ).otherwise(F.array())
