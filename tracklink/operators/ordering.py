"""Order-sensitive operators: global dense positions and first positions.

A dense position over a global order is computed without an unpartitioned window: the rows are
range-partitioned and sorted, each row takes ``monotonically_increasing_id`` (partition id in the
high bits, row index within the partition in the low 33 bits), the result is checkpointed so every
later read sees the same partitioning, and per-partition row counts (one row per partition, a bounded
table) give each partition its starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklink.session import checkpoint_dir, materialize

_LOW_BITS = (1 << 33) - 1


def dense_position(df: DataFrame, order: Sequence[Column], name: str = "position", base: int = 0) -> DataFrame:
    """Add a dense, unique position (``base``, ``base`` + 1, ...) following the total order ``order``.

    ``order`` must be a total order (end it with a unique column) for the result to be repeatable.
    """
    checkpoint_dir(df.sparkSession)
    mid = "__mid"
    ranked = df.orderBy(*order).withColumn(mid, F.monotonically_increasing_id())
    ranked = ranked.checkpoint(eager=True)
    part = F.shiftright(F.col(mid), 33)
    counts = ranked.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"))
    # One row per partition of the sorted data: a size bounded by the partition count.
    offsets = F.broadcast(offsets.fillna(0, ["__off"]))
    out = ranked.join(offsets, part == F.col("__part"), "inner")
    pos = F.col("__off") + F.col(mid).bitwiseAND(F.lit(_LOW_BITS)) + F.lit(base)
    return out.withColumn(name, pos.cast("bigint")).drop(mid, "__part", "__off")


def running_total(df: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over this row and all before it in the total order ``order``.

    Each range of sorted rows is summed by its own task and starts from the sums of the ranges before it.
    """
    mid, part = "__mid", "__part"
    ranked = df.orderBy(*order).withColumn(mid, F.monotonically_increasing_id())
    ranked = materialize(ranked.withColumn(part, F.shiftright(F.col(mid), 33)))
    # One row per range.
    sums = ranked.groupBy(part).agg(F.sum(value).alias("__sum")).select(part, F.coalesce(
        F.sum("__sum").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"))
    within = F.sum(value).over(Window.partitionBy(part).orderBy(mid).rowsBetween(Window.unboundedPreceding, 0))
    return ranked.withColumn(name, within).join(F.broadcast(sums), part).withColumn(
        name, F.col(name) + F.col("__off")).drop(mid, part, "__off")


def first_position(df: DataFrame, key: str, position: str = "position") -> DataFrame:
    """Smallest position and row count of each key value (NULL is one value)."""
    return df.groupBy(key).agg(F.min(position).alias("first_pos"), F.count(F.lit(1)).alias("songs"))
