"""Filter rows against an arbitrarily large set of hashes without shuffling the rows."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.scratch import materialize

# At 64 bits per word, one million hashes give a false positive rate of about 1 in 70.
MAX_WORDS = 2**20


@dataclass(frozen=True)
class HashFilter:
    """A bitmap with one bit per hash, bounded in size so that it can always be broadcast.

    Hashes may collide on a bit. There are no false negatives, but the false positive rate rises as
    the bitmap fills. Callers must verify candidates with an exact comparison.
    """

    words: DataFrame
    max_words: int

    @classmethod
    def of(cls, df: DataFrame, key_hash: Column, max_words: int = MAX_WORDS) -> Self:
        """Build a filter from each row's 64-bit ``key_hash``. Only non-zero words are stored."""
        word, mask = _place(key_hash, max_words)
        words = df.groupBy(word.alias("key_hash_word")).agg(
            F.bit_or(mask).alias("key_hash_bits")
        )
        return cls(materialize(words, "hash-filter"), max_words)

    def candidates(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose hash may be in the filter."""
        return self._join(df, key_hash, "semi")

    def others(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return the non-candidate rows, whose hash is definitely not in the filter."""
        return self._join(df, key_hash, "anti")

    def _join(self, df: DataFrame, key_hash: Column, how: str) -> DataFrame:
        word, mask = _place(key_hash, self.max_words)
        is_set = (word == F.col("key_hash_word")) & (
            mask.bitwiseAND(F.col("key_hash_bits")) != 0
        )
        return df.join(F.broadcast(self.words), is_set, how)


def _place(key_hash: Column, max_words: int) -> tuple[Column, Column]:
    """Return the word index and single-bit mask for a hash."""
    bit_index = key_hash.bitwiseAND(63).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    return F.pmod(F.shiftright(key_hash, 6), F.lit(max_words)), mask
