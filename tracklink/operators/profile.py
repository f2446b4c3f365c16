"""Column profiling and SQL column definitions derived from a profile.

The profile is one aggregation pass (partial aggregation on every executor, one tiny final merge),
reshaped to one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType, T.DecimalType)


def _text_length(df: DataFrame, field: T.StructField):
    col = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        return F.length(col)
    if isinstance(field.dataType, (T.DateType, T.BooleanType)):
        return F.length(col.cast("string"))
    return None


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: position from 1, non-NULL count, type name, longest text, row count.

    ``max_length`` counts code points and is NULL for non-string columns.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, field in enumerate(df.schema.fields):
        col = F.col(f"`{field.name}`")
        aggs.append(F.count(col).alias(f"__nn{i}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.max(F.length(col)).cast("bigint").alias(f"__ml{i}"))
    stats = df.agg(*aggs)
    entries = []
    for i, field in enumerate(df.schema.fields):
        max_len = F.col(f"__ml{i}") if isinstance(field.dataType, T.StringType) else F.lit(None).cast("bigint")
        entries.append(F.struct(
            F.lit(field.name).alias("column_name"), F.lit(i + 1).alias("position"),
            F.col(f"__nn{i}").cast("bigint").alias("non_null"),
            F.lit(field.dataType.simpleString()).alias("data_type"), max_len.alias("max_length"),
            F.col("__rows").cast("bigint").alias("row_count")))
    return stats.select(F.inline(F.array(*entries)))


def _kind(dt: T.DataType) -> str:
    if isinstance(dt, _INTEGRAL):
        return "integer"
    if isinstance(dt, _FLOATING):
        return "floating"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    return "text"


def infer_ddl(df: DataFrame) -> DataFrame:
    """SQL column definition per column, from its NULL count and longest text.

    Rules: all NULL gives ``text``; integers give ``int`` without NULLs and ``numeric`` with them;
    floating columns ``numeric``; text and dates (as yyyy-MM-dd) ``varchar(255)`` when the longest value
    is under 100 characters, else ``text``; booleans without NULLs get no type and with NULLs take the
    text rule. `` not null`` follows when the column has no NULL. Spaces in names become ``_``.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, field in enumerate(df.schema.fields):
        aggs.append(F.count(F.col(f"`{field.name}`")).alias(f"__nn{i}"))
        length = _text_length(df, field)
        if length is not None:
            aggs.append(F.max(length).alias(f"__ml{i}"))
    stats = df.agg(*aggs)
    entries = []
    for i, field in enumerate(df.schema.fields):
        name = field.name.replace(" ", "_")
        nn, rows = F.col(f"__nn{i}"), F.col("__rows")
        has_null = nn < rows
        all_null = nn == 0
        kind = _kind(field.dataType)
        text_type = (F.when(F.col(f"__ml{i}") < 100, F.lit("varchar(255)")).otherwise(F.lit("text"))
                     if f"__ml{i}" in stats.columns else F.lit("text"))
        if kind == "integer":
            sql_type = F.when(has_null, F.lit("numeric")).otherwise(F.lit("int"))
        elif kind == "floating":
            sql_type = F.lit("numeric")
        elif kind == "boolean":
            sql_type = F.when(has_null, text_type).otherwise(F.lit(None).cast("string"))
        else:
            sql_type = text_type
        sql_type = F.when(all_null, F.lit("text")).otherwise(sql_type)
        definition = F.concat_ws(" ", F.lit(name), sql_type,
                                 F.when(~has_null, F.lit("not null")))
        entries.append(F.struct(F.lit(name).alias("column_name"), F.lit(i + 1).alias("position"),
                                definition.alias("definition")))
    return stats.select(F.inline(F.array(*entries)))
