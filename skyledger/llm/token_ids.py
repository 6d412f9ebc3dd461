"""Batch tokenization that encodes each distinct word only once.

A byte-level BPE tokenizer never merges across a boundary where whitespace follows a visible
character. Texts are split at these boundaries, and each segment's token ids are cached and
concatenated. All other tokenizers encode whole texts.
"""

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 32


class Encoder:
    """A tokenizer with a bounded cache, which frequent words tend to fill first."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_spaces(json.loads(definition))
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, without adding special tokens."""
        data, offsets = _buffers(texts.fill_null("").cast(pa.large_string()))
        splits = (
            np.sort(np.concatenate([offsets, _word_ends(data)]))
            if self._by_word
            else offsets
        )
        words = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        ).dictionary_encode()
        ids, id_offsets = _buffers(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return ids.view("<u4"), id_offsets[np.searchsorted(splits, offsets)] // ID_BYTES

    def _encode_words(self, words: pa.Array) -> pa.Array:
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        new_words = words.filter(indices < 0)
        new_ids = pa.array(
            self._tokenize(new_words), pa.large_binary(), size=len(new_words)
        )
        indices[indices < 0] = len(self._words) + np.arange(len(new_words))
        encoded = pa.concat_arrays([self._ids, new_ids]).take(indices)
        if len(self._words) < _MAX_CACHED_WORDS:
            is_cacheable = pc.less_equal(
                pc.binary_length(new_words), _MAX_CACHED_WORD_LENGTH
            )
            self._words = pa.concat_arrays(
                [self._words, new_words.filter(is_cacheable)]
            )
            self._ids = pa.concat_arrays([self._ids, new_ids.filter(is_cacheable)])
        return encoded

    def _tokenize(self, words: pa.Array) -> Iterator[bytes]:
        for start in range(0, len(words), 256):
            texts = words[start : start + 256].to_numpy(zero_copy_only=False).tolist()
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            ):
                yield array("I", encoding.ids).tobytes()


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return the worker process's cached encoder.

    Tokenizer parallelism is disabled by default because Spark already runs one worker per core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _splits_at_spaces(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config.get("added_tokens", [])
        )
    )


def _buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and zero-based offsets of a large string or large binary array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Find spaces and newlines that follow a visible character, judged by its UTF-8 lead byte."""
    spaces = np.flatnonzero((data[3:] == 0x20) | (data[3:] == 0x0A)) + 3
    prev1 = data[spaces - 1]
    prev2 = data[spaces - 2]
    prev3 = data[spaces - 3]
    is_visible = (prev1 > 0x20) & (prev1 < 0x7F)
    is_visible |= (prev2 >= 0xC3) & (prev2 <= 0xDF)
    is_visible |= (prev3 == 0xE0) | ((prev3 >= 0xE4) & (prev3 <= 0xEE))
    return spaces[is_visible]
