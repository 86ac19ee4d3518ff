"""Track exactly which topic offsets were processed, using a bitmap with one bit per message.

Each ledger row covers 64 consecutive offsets of one partition. Unlike a per-partition
high-water mark, this stays correct when messages arrive out of order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ledger_entries(messages: DataFrame) -> DataFrame:
    """Build the ledger rows that mark the offsets of ``messages`` as processed."""
    offset_masks = messages.select(
        F.col("msg_partition").alias("partition"),
        _bitmap_word_index().alias("word"),
        _offset_bit_mask().alias("bits"),
    )
    return pool_entries(offset_masks)


def pool_entries(entries: DataFrame) -> DataFrame:
    """Merge ledger rows that cover the same offset range with a bitwise OR."""
    return entries.groupBy("partition", "word").agg(F.bit_or("bits").alias("bits"))


def not_in_ledger(messages: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the messages whose partition and offset are not recorded in the ledger."""
    is_same_word = (F.col("msg_partition") == F.col("partition")) & (
        _bitmap_word_index() == F.col("word")
    )
    is_bit_set = F.col("bits").bitwiseAND(_offset_bit_mask()) != 0
    return messages.join(entries, is_same_word & is_bit_set, "left_anti")


def _bitmap_word_index() -> Column:
    return F.shiftright("msg_offset", 6)


def _offset_bit_mask() -> Column:
    bit_index = F.pmod("msg_offset", 64).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
