"""Exact deduplication by 128-bit content hash, with a byte comparison inside every group.

Texts are grouped by MD5 together with the text itself, so rows of one hash form a group only if their bytes are
equal; thousands of copies leave a task as one row. A colliding text would be a group of its own, told apart
afterwards by its SHA-256.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklink.llm.tables import stored


def content_hash(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                 digest: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row per input row: (id, keep_id, group_size, kept, text_sha256).

    ``keep`` ("smallest" or "largest") says which id of equal texts stays. A NULL text counts as the
    empty text. NULL ids never win over other ids; a group of only NULL ids has ``keep_id`` NULL and its
    rows are kept. Rows repeating both id and text are all marked like the first. An empty table gives
    an empty result; other columns are not read.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.select("id", "text", digest(F.col("text")).alias("hash"), F.sha2("text", 256).alias("text_sha256"))
    groups = rows.groupBy("hash", "text", "text_sha256").agg(F.count(F.lit(1)).alias("n"), best("id").alias("best"))
    # Stored without texts, so that the join below can split a hot hash over several tasks.
    groups = stored(groups.filter("n > 1").select("hash", "text_sha256", "n", "best"), "text-groups")
    marked = rows.drop("text").join(groups, ["hash", "text_sha256"], "left")
    keep_id = F.when(F.col("n") > 1, F.col("best")).otherwise(F.col("id"))
    return marked.select(F.col("id").alias(id_col), keep_id.alias("keep_id"),
                         F.coalesce("n", F.lit(1)).cast("bigint").alias("group_size"),
                         F.col("id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


EXACT_GROUPS_SQL = """
WITH t AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
g AS (SELECT text, max(doc_id) AS keep_id, count(*) AS group_size FROM t GROUP BY text)
SELECT t.doc_id, g.keep_id, g.group_size, t.doc_id IS NOT DISTINCT FROM g.keep_id AS kept,
       sha256(t.text) AS text_sha256
FROM t JOIN g ON t.text = g.text
"""
