"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target number of words, and every document of it the same fractional number of
copies: target / source size. The whole part is taken as it is. The fractions are rounded in pairs: of
two documents, words move from one to the other in a random direction until one of them holds none or
all of its extra copy. The direction's odds leave each document's expected share as it was, and a pair's
words stay the same, so a source misses its target by at most half of its last undecided document, which
is rounded to the nearer side.

Pairs are formed along blocks of bounded size; what is left of a block (one undecided document) meets
other blocks' remainders on the next level of a reduction tree. All steps are DataFrame functions, and the
random numbers are hashes of the ids, so a rerun decides alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklink.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Mean number of undecided documents that one block rounds.
BLOCK = 48


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(source, source_size, docs, target) from one row per document (source, size).

    Sources in code point order, NULL last, take ``weights`` in turn. They share ``share`` times all words
    by weight, but none exceeds ``most`` times its own; the excess goes to the others by weight. A source
    is full if and only if its ceiling per unit of weight is at most the common level, so after sorting by
    that ratio running sums give the level at once. The windows run over one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").cast("double").alias("source_size"),
                                             F.count(F.lit(1)).alias("docs"))
    per_source = stored(per_source, "source-sizes")
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    full = per_source.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = (order.rowsBetween(Window.unboundedPreceding, -1),
                      order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    full = full.withColumn("level", level)
    # The first source whose ceiling lies above the level sets it for itself and all after it.
    open_level = F.min(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.struct(F.col("cap") / F.col("weight"),
                                                                                        F.col("level")))).over(everything)
    target = F.least(F.col("cap"), F.coalesce(open_level["level"] * F.col("weight"), F.col("cap")))
    return full.select("source", "source_size", "docs", target.alias("target"))


def _uniform(key: Column, salt: int) -> Column:
    """A number in [0, 1) that depends on nothing but ``key`` and ``salt``."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(salt)), 11) / F.lit(float(1 << 53))


def _round_block(items: Column) -> Column:
    """Pairs the undecided documents of one block in order; returns (open, done).

    Items are (key, row, size, held, chance): ``held`` words of the document's extra copy, between 0 and
    ``size``, and a random number that decides the direction.
    """
    def decided(item: Column, taken: int) -> Column:
        return F.struct(item["row"].alias("row"), F.lit(taken).alias("extra"))

    def carry(item: Column, held: Column) -> Column:
        return F.struct(*[item[c].alias(c) for c in ("key", "row", "size")], held.alias("held"),
                        item["chance"].alias("chance"))

    def pair(state: Column, item: Column) -> Column:
        a, b = state["open"], item
        room_a, room_b = a["size"] - a["held"], b["size"] - b["held"]
        gain, loss = F.least(room_a, b["held"]), F.least(a["held"], room_b)

        def step(open_item: Column, done: Column) -> Column:
            return F.struct(open_item.alias("open"), F.concat(state["done"], F.array(done)).alias("done"))

        to_a = (F.when(room_a <= b["held"], step(carry(b, b["held"] - room_a), decided(a, 1)))
                .otherwise(step(carry(a, a["held"] + b["held"]), decided(b, 0))))
        to_b = (F.when(room_b <= a["held"], step(carry(a, a["held"] - room_b), decided(b, 1)))
                .otherwise(step(carry(b, a["held"] + b["held"]), decided(a, 0))))
        return F.when(b["chance"] * (gain + loss) < loss, to_a).otherwise(to_b)

    start = F.struct(items[0].alias("open"), F.expr("cast(array() as array<struct<row:bigint,extra:int>>)").alias("done"))
    return F.aggregate(F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0))), start, pair)


def copy_plan(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
              id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: (row, id, size, source_size, target, copies).

    ``row`` is ``docs.__row`` where that column exists, else a number given here. Sizes count runs of
    characters other than ASCII white space. NULL and empty texts have size 0 and keep the whole part of
    their copies; a source without words has target 0 and no copies. Rows with equal ids are separate
    documents; those with equal texts too may be rounded in either order. An empty table gives an empty plan.
    """
    row = F.col("__row") if "__row" in docs.columns else F.monotonically_increasing_id()
    sizes = docs.select(row.alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        F.xxhash64(text_col).alias("text_hash"), F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))
    sizes = stored(sizes, "document-sizes")
    targets = stored(source_targets(sizes, weights, share, most), "source-targets")
    plan = sizes.join(targets.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source")))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (plan.withColumn("whole", F.floor(ratio).cast("int"))
            .withColumn("held", (ratio - F.floor(ratio)) * F.col("size")))

    level, salt = plan.filter("held > 0").select(
        "row", "source", F.concat_ws(":", "id", "text_hash").alias("key"), F.col("size").cast("double").alias("size"), "held",
        F.ceil(F.col("docs") / BLOCK).alias("blocks")), 0
    extras = []
    depth = targets.agg(F.max("docs")).first()[0] or 0
    while depth:
        # A block holds about BLOCK rows whatever the size of its source.
        block = F.pmod(F.xxhash64("key", F.lit(salt)), F.col("blocks"))
        item = F.struct(_uniform(F.col("key"), salt + 1).alias("place"), "key", "row", "size", "held",
                        _uniform(F.col("key"), salt + 2).alias("chance"))
        blocks = (level.groupBy("source", "blocks", block.alias("block")).agg(F.sort_array(F.collect_list(item)).alias("items")))
        plain = F.transform("items", lambda x: F.struct(*[x[c].alias(c) for c in ("key", "row", "size", "held", "chance")]))
        rounded = stored(blocks.select("source", "blocks", _round_block(plain).alias("state")), f"rounded-{len(extras)}")
        extras.append(rounded.select(F.explode("state.done").alias("x")).select("x.*"))
        level, salt = rounded.select("source", *[F.col(f"state.open.{c}") for c in ("row", "key", "size", "held")],
                                     F.ceil(F.col("blocks") / BLOCK).alias("blocks")), salt + 3
        if depth <= BLOCK:
            break
        depth = -(-depth // BLOCK)
    if extras:
        extras.append(level.select("row", (F.col("held") * 2 >= F.col("size")).cast("int").alias("extra")))
        extra = extras[0]
        for more in extras[1:]:
            extra = extra.unionByName(more)
        plan = plan.join(extra, "row", "left")
    else:
        plan = plan.withColumn("extra", F.lit(0))
    return plan.select("row", "id", "size", F.col("source_size").cast("bigint").alias("source_size"), "target",
                       (F.col("whole") + F.coalesce("extra", F.lit(0))).alias("copies"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                    id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The mix itself: each row of ``docs`` as many times as its plan says, columns unchanged."""
    kept = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("__row")),
                  "numbered-documents")
    flat = kept.select("__row", *[F.col("doc")[c].alias(c) for c in (id_col, source_col, text_col)])
    plan = copy_plan(flat, weights, share, most, id_col, source_col, text_col).filter("copies > 0")
    rows = kept.join(plan.select(F.col("row").alias("__row"), "copies"), "__row")
    return rows.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
