"""Prefilter rows by join key to reduce shuffle size, in pure Spark SQL.

Keys are stored in a blocked Bloom filter that sets all bits of a key in one 64-bit word (Putze,
Sanders and Singler, 2007). It has one row per word, so a membership test is one broadcast join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.frames import unique_column_name

DEFAULT_NUM_WORDS = 1 << 20

_BITS_PER_KEY = 3
_BIT_NUMBER_WIDTH = 6


class KeyFilter:
    """A Bloom filter over ``keys``, which must be a deterministic, single-column DataFrame.

    At most ``words`` rows of two longs are broadcast, regardless of the number of keys. More keys
    only raise the false positive rate: by default about 1% at 5 million keys and 20% at 20 million,
    so an exact join must follow. Null is treated as a regular key. An empty filter matches nothing.
    """

    def __init__(self, keys: DataFrame, words: int = DEFAULT_NUM_WORDS) -> None:
        [field] = keys.schema
        self._type, self._words = field.dataType, words
        word_index, mask = self._place(keys[0])
        self._table = keys.groupBy(word_index.alias("word")).agg(F.bit_or(mask))

    def passing(self, df: DataFrame, key: Column) -> DataFrame:
        """Return all rows whose ``key`` is in the key set, plus any false positives."""
        return self._join(df, key, "left_semi")

    def failing(self, df: DataFrame, key: Column) -> DataFrame:
        """Return exactly the rows that :meth:`passing` excludes."""
        return self._join(df, key, "left_anti")

    def _join(self, df: DataFrame, key: Column, how: str) -> DataFrame:
        word_col = unique_column_name(df, "word")
        bits_col = unique_column_name(df, "bits")
        word_index, mask = self._place(key.cast(self._type))
        condition = (F.col(word_col) == word_index) & (
            F.col(bits_col).bitwiseAND(mask) == mask
        )
        return df.join(
            F.broadcast(self._table.toDF(word_col, bits_col)), condition, how
        )

    def _place(self, key: Column) -> tuple[Column, Column]:
        """Return the key's word index and bit mask, derived from disjoint bits of one hash."""
        shifts = range(0, _BIT_NUMBER_WIDTH * (_BITS_PER_KEY + 1), _BIT_NUMBER_WIDTH)
        *bit_hashes, word_hash = (
            F.shiftrightunsigned(F.xxhash64(key), shift) for shift in shifts
        )
        positions = (bit_hash.bitwiseAND(63).cast("int") for bit_hash in bit_hashes)
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in positions
        )
        return word_hash % self._words, reduce(
            lambda acc, bit: acc.bitwiseOR(bit), bits
        )
