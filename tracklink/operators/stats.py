"""Report operators: rows per stage and field coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklink.functions.text import is_present


def stage_counts(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Rows at each stage and rows removed since the previous one (NULL for the first stage).

    Each stage contributes one global count (partial counts on every executor); the report is a
    union of one-row aggregates, so no data moves beyond the counts.
    """
    counted = None
    for i, (name, df) in enumerate(stages, start=1):
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(i).alias("stage_no"), F.lit(name).alias("stage"), "rows")
        counted = one if counted is None else counted.unionByName(one)
    prev = counted.select((F.col("stage_no") + 1).alias("stage_no"), F.col("rows").alias("__prev"))
    # Both sides hold one row per stage.
    out = counted.join(F.broadcast(prev), "stage_no", "left")
    return out.select(F.col("stage_no").cast("int"), "stage", F.col("rows").cast("bigint"),
                      (F.col("__prev") - F.col("rows")).cast("bigint").alias("removed"))


def field_coverage(df: DataFrame, fields: Sequence[str], stage: str, approx_rsd: float | None = None) -> DataFrame:
    """Per field: total rows, rows with a value (neither NULL nor ''), distinct such values.

    With ``approx_rsd`` the distinct count is a HyperLogLog++ estimate with that relative standard
    deviation, capped at the present count.
    """
    aggs = [F.count(F.lit(1)).alias("__total")]
    for i, f in enumerate(fields):
        value = F.when(is_present(F.col(f)), F.col(f))
        aggs.append(F.count(value).alias(f"__p{i}"))
        if approx_rsd is None:
            aggs.append(F.count_distinct(value).alias(f"__d{i}"))
        else:
            aggs.append(F.approx_count_distinct(value, approx_rsd).alias(f"__d{i}"))
    stats = df.agg(*aggs)
    entries = [F.struct(F.lit(stage).alias("stage"), F.lit(f).alias("field"),
                        F.col("__total").cast("bigint").alias("total"),
                        F.col(f"__p{i}").cast("bigint").alias("present"),
                        F.least(F.col(f"__d{i}"), F.col(f"__p{i}")).cast("bigint").alias("distinct_present"))
               for i, f in enumerate(fields)]
    return stats.select(F.inline(F.array(*entries)))
