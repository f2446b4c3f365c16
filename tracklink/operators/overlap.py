"""Overlap of many sets at once: how many members every two sets share.

Two sets only meet through a member that both hold, so the work follows the members' lists of sets. Members with the same
list are counted once with their number. A list longer than ``BLOCK`` is cut into blocks, and every two of its blocks
are a row of their own: no row leads to more than ``BLOCK`` x ``BLOCK`` pairs, however many sets hold one member, and
pairs are summed within each task before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklink.session import materialize

BLOCK = 256


def shared_members(rows: DataFrame, part_of: str, member: str, block: int = BLOCK) -> DataFrame:
    """(a, b, shared) for every two values a < b of ``part_of`` that occur with a common ``member``.

    Repeated rows count once; rows with a NULL on either side are left out.
    """
    held = materialize(rows.select(F.col(member).alias("m"), F.col(part_of).alias("s")).dropna().distinct())
    counts = held.groupBy("m").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    dealt = held.join(counts, "m").withColumn("blocks", F.ceil(F.col("n") / block)).withColumn(
        "block", F.pmod(F.xxhash64("s"), F.col("blocks")))
    lists = materialize(dealt.groupBy("m", "blocks", "block").agg(F.array_sort(F.collect_list("s")).alias("a")))
    whole = lists.filter("blocks = 1").groupBy("a").agg(F.count(F.lit(1)).alias("times")).select(
        "a", F.col("a").alias("b"), F.lit(True).alias("same"), "times")
    cut = lists.filter("blocks > 1")
    others = cut.select("m", F.col("block").alias("other"), F.col("a").alias("b"))
    between = cut.join(others, "m").filter("block <= other").select(
        "a", "b", (F.col("block") == F.col("other")).alias("same"), F.lit(1).cast("bigint").alias("times"))
    # Dealt anew, as the blocks of one member lie together.
    pairs = whole.unionByName(between.repartition(F.xxhash64("a", "b"))).select(F.explode("a").alias("x"), "b", "same", "times").select(
        "x", F.explode("b").alias("y"), "same", "times").filter("not same or x < y")
    return pairs.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.sum("times").alias("shared"))


def overlap(rows: DataFrame, part_of: str, member: str, block: int = BLOCK) -> DataFrame:
    """:func:`shared_members` with the sizes of both sets and their Jaccard similarity."""
    held = materialize(rows.select(part_of, member).dropna().distinct())
    sizes = materialize(held.groupBy(F.col(part_of).alias("s")).agg(F.count(F.lit(1)).alias("n")))
    found = shared_members(held, part_of, member, block).join(sizes.toDF("a", "size_a"), "a").join(sizes.toDF("b", "size_b"), "b")
    union = F.col("size_a") + F.col("size_b") - F.col("shared")
    return found.select("a", "b", "size_a", "size_b", "shared", (F.col("shared") / union).alias("similarity"))
