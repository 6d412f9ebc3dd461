import math
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from skyledger.llm import packing, packing_plan, queries
from skyledger.llm.corpus import read_table
from skyledger.llm.token_ids import Encoder
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def read_tokenizer_definition(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def count_gapless_sequences(placements, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(2)
    parts = [*"   \n\n\t\r\x0b\x1c\x85\u00a0\u2003\u3000.'s1é日😀\x00"]
    parts += ["'ll", "word", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)),
    ]
    encoder = Encoder(read_tokenizer_definition(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    for start in (0, 5):
        ids, offsets = encoder.encode(pa.array(texts)[start:])
        for text, actual in zip(
            texts[start:], np.split(ids, offsets[1:-1]), strict=True
        ):
            assert (
                actual.tolist()
                == tokenizer.encode(text or "", add_special_tokens=False).ids
            )


def test_fit_repeats_satisfies_nnls_optimality_conditions():
    patterns = packing_plan.enumerate_patterns(40)
    weights = np.sqrt(np.arange(41) / 40)
    counts = np.random.default_rng(3).integers(0, 900, 41).astype(float)
    repeats = packing_plan.fit_repeats(patterns, counts, weights)
    pattern_matrix = (
        np.array([np.bincount(pattern, minlength=41) for pattern in patterns]) * weights
    )
    gradient = pattern_matrix @ (counts * weights - repeats @ pattern_matrix)
    assert repeats.min() >= 0 and np.count_nonzero(repeats) <= 40
    assert gradient.max() < 1e-3
    assert np.abs(gradient[repeats > 0]).max() < 1e-3


@pytest.mark.parametrize(
    ("lengths", "capacity"), [((51, 27, 26, 23), 100), ((1043, 552, 532, 471), 2048)]
)
def test_pattern_packing_uses_fewer_sequences_than_best_fit(lengths, capacity):
    # Best-fit packing alone pairs the two longest lengths and needs 1,100 sequences.
    histogram = dict(zip(lengths, (600, 600, 600, 1200), strict=True))
    slots = packing_plan.plan_slots(histogram, capacity)
    ends = (
        s.first_sequence + (s.end_rank - s.first_rank) // s.per_sequence for s in slots
    )
    assert max(ends) < 1000


@pytest.mark.parametrize(
    ("capacity", "typical"), [(2048, 600), (2048, 30), (1001, 300), (1, 1)]
)
def test_plan_assigns_each_chunk_once_with_low_padding(capacity, typical):
    rng = random.Random(capacity)
    lengths = [
        int(typical * rng.lognormvariate(0, 0.8)) % capacity + 1 for _ in range(30_000)
    ]
    placements, ranks = [], []
    for slot in packing_plan.plan_slots(Counter(lengths), capacity):
        for rank in range(slot.first_rank, slot.end_rank):
            sequence_index, position = divmod(rank - slot.first_rank, slot.per_sequence)
            offset = slot.first_offset + position * slot.length
            placements.append(
                (slot.first_sequence + sequence_index, offset, slot.length)
            )
            ranks.append((slot.length, rank))
    counts = sorted(Counter(lengths).items())
    assert sorted(ranks) == [
        (length, rank) for length, count in counts for rank in range(count)
    ]
    assert count_gapless_sequences(placements, capacity) <= math.ceil(
        sum(lengths) / capacity * 1.005
    )


def test_packed_sequences_preserve_all_token_ids(spark):
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, generate_text(rng, 50_000)]
    rows = [
        *enumerate(texts + [generate_text(rng, rng.randint(1, 40)) for _ in range(200)])
    ]
    rows += [rows[20], (None, "no id")]
    chunks_df = packing.chunk_documents(
        with_conflicting_columns(documents(spark, rows)), capacity=64
    )
    packed_df = packing.pack_chunks(with_conflicting_columns(chunks_df), capacity=64)
    actual = packed_df.collect()
    assert Counter(row[:5] for row in actual) == Counter(expected_pieces(rows, 64))
    sequences = dict(
        packing.assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    placements = [(row.sequence_id, row.offset, row.length) for row in actual]
    assert count_gapless_sequences(placements, 64) == len(sequences)
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in actual
    )


def test_sample_manifest_is_within_one_sequence_of_lower_bound(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_pieces(rows, 2048)
    ]
    actual = queries.packed_pieces(spark, small_dir).collect()
    assert sorted(row[:5] for row in actual) == sorted(expected)
    num_sequences = count_gapless_sequences(
        [(r.sequence_id, r.offset, r.length) for r in actual], 2048
    )
    assert num_sequences <= math.ceil(sum(row.length for row in actual) / 2048) + 1


def test_empty_input_returns_empty_manifest(spark):
    assert packing.packing_manifest(documents(spark, [])).collect() == []
