"""Page walks over landed paged responses.

A walk reads pages 1, 2, ... of a key, stops before the first page that is missing (or unusable) and
stops after the first page marked as the last one. The last walked page is found with aggregates and an
anti-join of each page against its successor, so no key's pages ever have to meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklink.session import materialize


def walk_limits(meta: DataFrame, keys: Sequence[str], page: str, ends_walk: Column) -> DataFrame:
    """(keys, last_page) of each key's walk over its usable pages ``meta`` (one row per page).

    ``ends_walk`` marks a page after which the walk stops. Keys without a usable page 1 get NULL.
    """
    keys = list(keys)
    pages = meta.select(*keys, F.col(page).alias("__p"), F.coalesce(ends_walk, F.lit(False)).alias("__end"))
    successors = pages.select(*keys, (F.col("__p") - 1).alias("__p"))
    before_gap = pages.join(successors, keys + ["__p"], "left_anti")
    gap = before_gap.groupBy(*keys).agg(F.min("__p").alias("__gap"))
    bounds = pages.groupBy(*keys).agg(F.min("__p").alias("__first"),
                                      F.min(F.when(F.col("__end"), F.col("__p"))).alias("__stop"))
    return bounds.join(gap, keys, "left").select(
        *keys,
        F.when(F.col("__first") == 1, F.least(F.col("__gap"), F.coalesce(F.col("__stop"), F.col("__gap"))))
        .alias("last_page"))


def walked(pages: DataFrame, keys: Sequence[str], page: str, ends_walk: Column) -> DataFrame:
    """The rows of ``pages`` (usable pages, one per key and page) that the walk reads.

    ``pages`` should be narrow page metadata: it is checkpointed once, because the walk reads it three
    times (pages, their successors, and the final filter).
    """
    pages = materialize(pages)
    limits = walk_limits(pages, keys, page, ends_walk)
    return (pages.join(limits, list(keys)).filter(F.col(page) <= F.col("last_page")).drop("last_page"))
