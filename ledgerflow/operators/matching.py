"""Joins of a large table with the few keys that concern it, without moving all its rows.

A join by key shuffles both sides once the smaller one is too large to send to
every task.  When few of the large table's rows have a partner, most of that is
wasted.  Here every task gets a Bloom filter of the keys instead, two bytes for
each of them, and only rows that may have a partner are shuffled.  An ordinary
join then settles these, so results are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
_BITMAP = 4096 * 8  # bits in one of Spark's bitmaps


def may_match(rows: DataFrame, keys: DataFrame, key: str, mark: str = "_may") -> DataFrame:
    """``rows`` with a column that is false only where no row of ``keys`` has the same ``key``."""
    bits = _BITMAP * max(1, -(-keys.count() * BITS_PER_KEY // _BITMAP))
    slot = F.pmod(F.xxhash64(key), F.lit(bits))
    held = keys.select(slot.alias("_slot")).groupBy(F.bitmap_bucket_number("_slot").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("_bits")
    )
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("_bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(held), "_bucket", "left")
    is_set = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return found.select(*rows.columns, is_set.alias(mark))


def matching(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``keys``: a left semi join."""
    return may_match(rows, keys, key).where("_may").drop("_may").join(keys, key, "left_semi")
