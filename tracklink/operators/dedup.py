"""Merge deduplication: the first row of each key survives and gains all labels of the key.

Rows whose key is missing pass through alone (each is its own group). One aggregate per key keeps the
first row (``min_by`` on the order) and the labels sorted by order; both aggregates run partially on
every executor before the shuffle. A key's label list is as long as its output row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABEL_SEPARATOR = ", "


def merge_dedup(df: DataFrame, key: Column, missing: Column | None, order: Sequence[str],
                label: str = "tag_ranks") -> DataFrame:
    """Keep the first row per ``key`` in ``order``; its ``label`` becomes all labels joined in order.

    Rows where ``missing`` is true pass alone: they are grouped by their own (unique) order instead of
    the key, so one aggregation handles every row and the input is read once per stage. ``order`` must
    be unique per row.
    """
    others = [c for c in df.columns if c != label]
    ordering = F.struct(*[F.col(c) for c in order])
    group = key if missing is None else F.struct(F.when(~missing, key).alias("k"),
                                                  F.when(missing, ordering).alias("o"))
    return (df.withColumn("__key", group).groupBy("__key").agg(
        F.min_by(F.struct(*[F.col(c) for c in others]), ordering).alias("__first"),
        F.sort_array(F.collect_list(F.struct(ordering.alias("o"), F.col(label).alias("l")))).alias("__labels"))
        .select("__first.*",
                F.array_join(F.transform("__labels", lambda x: x["l"]), LABEL_SEPARATOR).alias(label))
        .select(*df.columns))


def blank(col: Column) -> Column:
    return F.coalesce(col == F.lit(""), F.lit(True))


def folded_pair_key(a: str, b: str) -> Column:
    """Case-insensitive two-field key with NULL equal to '' (a struct, so parts cannot collide)."""
    return F.struct(F.lower(F.coalesce(F.col(a), F.lit(""))), F.lower(F.coalesce(F.col(b), F.lit(""))))


def dedup_cascade_stages(labelled: DataFrame, order: Sequence[str] = ("seq", "pos"),
                         each: Callable[[DataFrame], DataFrame] = lambda df: df) -> dict[str, DataFrame]:
    """The three merge stages: by url, then mbid, then folded (name, artist_name) with id rows first.

    Stage 3 orders rows with a non-empty mbid first (order kept within each part), so they survive and
    their labels come first. Returns each stage's survivors; stage 3 carries ``__id_last``. ``each`` is applied
    to every stage before the next one reads it: a caller that reads several stages materializes them there.
    """
    order = list(order)
    by_url = each(merge_dedup(labelled, F.col("url"), blank(F.col("url")), order))
    by_mbid = each(merge_dedup(by_url, F.col("mbid"), blank(F.col("mbid")), order))
    reordered = by_mbid.withColumn("__id_last", blank(F.col("mbid")))
    by_name = each(merge_dedup(reordered, folded_pair_key("name", "artist_name"), None, ["__id_last"] + order))
    return {"url": by_url, "mbid": by_mbid, "name_artist": by_name}
