"""Dense, ordered id assignment without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task,
and ``monotonically_increasing_id()`` alone leaves gaps that depend on the
partitioning.  :func:`assign_ids` combines the two safely:

1. range-partition the rows on the ordering key and sort each partition, so
   partition ``p`` holds a contiguous slice of the order;
2. checkpoint the result to the shared checkpoint folder, which fixes the
   partition contents (and survives executor loss);
3. the position inside a partition is ``monotonically_increasing_id()`` minus
   the partition's base, and the partition's offset is a running sum over the
   per-partition counts (one row per partition, broadcast by construction).

The ids are ``start + 1, start + 2, ...`` in key order and do not depend on
how the input was partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import session


def range_sorted(df: DataFrame, order_cols: list[str], partitions: int | None = None) -> DataFrame:
    """Range-partition and sort ``df`` on ``order_cols`` and checkpoint it."""
    n = partitions or session.shuffle_partitions(df.sparkSession)
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    return session.reliable_checkpoint(ranged)


def assign_ids(
    df: DataFrame,
    order_cols: list[str],
    start: int,
    id_col: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = start + rank of the row in ``order_cols`` order (1-based).

    ``order_cols`` must identify rows uniquely.
    """
    ranged = range_sorted(df, order_cols, partitions)
    part = F.spark_partition_id()
    placed = ranged.select(
        "*",
        part.alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias("_local"),
    )
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per range partition: the broadcast is bounded by the partition count.
    numbered = placed.join(F.broadcast(offsets), "_part")
    new_id = F.lit(start).cast("long") + F.col("_offset") + F.col("_local") + F.lit(1)
    return numbered.withColumn(id_col, new_id).drop("_part", "_local", "_offset")


def max_id(ledger: DataFrame) -> int:
    """Largest id of a ledger (0 when empty): the base new ids count from."""
    value = ledger.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


