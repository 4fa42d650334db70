"""Table profiling: missing values, repeats, numeric summaries, cardinality, frequencies and outliers.

Every profile is one aggregate per table (all columns in one ``agg``), so the number of scans does
not grow with the number of columns. Per-column results are turned into long rows
``(table_name, column_name, ...)`` with ``unpivot`` or ``explode`` of a small array of structs.
Missing means null, and also NaN in double columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridescope.functions.quantiles import exact_quantiles
from ridescope.session import cut_lineage

NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)


def columns_of(df: DataFrame, kind: str) -> list[str]:
    """Column names by kind: 'text', 'numeric' (int, bigint, double) or 'double'."""
    out = []
    for f in df.schema.fields:
        t = f.dataType
        if kind == "text" and isinstance(t, T.StringType):
            out.append(f.name)
        elif kind == "numeric" and isinstance(t, NUMERIC):
            out.append(f.name)
        elif kind == "double" and isinstance(t, (T.DoubleType, T.FloatType)):
            out.append(f.name)
    return out


def _is_double(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def missing(df: DataFrame, c: str):
    """True where the value is missing: null, or NaN for floating columns."""
    col = F.col(c)
    return (col.isNull() | F.isnan(col)) if _is_double(df, c) else col.isNull()


def present_value(df: DataFrame, c: str):
    """The value with NaN turned into null."""
    col = F.col(c)
    return F.when(~F.isnan(col), col) if _is_double(df, c) else col


def union_all(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def health(df: DataFrame, table: str) -> DataFrame:
    """Per column: type, row count, missing and present counts, and the table's whole-row repeats."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows"),
            F.count_distinct(F.struct(*[F.col(c) for c in cols])).alias("_distinct")]
    aggs += [F.count_if(missing(df, c)).alias(f"_null_{i}") for i, c in enumerate(cols)]
    row = df.agg(*aggs)
    items = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                               F.col(f"_null_{i}").alias("null_count"))
                      for i, c in enumerate(cols)])
    return (row.select("_rows", "_distinct", F.inline(items))
            .select(F.lit(table).alias("table_name"), "column_name", "data_type",
                    F.col("_rows").alias("row_count"),
                    (F.col("_rows") - F.col("null_count")).alias("non_null_count"),
                    "null_count",
                    (F.col("_rows") - F.col("_distinct")).alias("duplicate_rows")))


def numeric_long(df: DataFrame, table: str, cols=None) -> DataFrame:
    """Numeric columns as long rows ``(table_name, column_name, value)`` with missing values dropped."""
    cols = list(cols) if cols is not None else columns_of(df, "numeric")
    if not cols:
        return None
    wide = df.select([present_value(df, c).cast("double").alias(c) for c in cols])
    return (wide.unpivot([], cols, "column_name", "value")
            .where(F.col("value").isNotNull())
            .select(F.lit(table).alias("table_name"), "column_name", "value"))


def numeric_summary(long: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per numeric column of long rows.

    The quartiles are exact linear-interpolation percentiles (position p * (n - 1)).
    """
    keys = ["table_name", "column_name"]
    sizes = long.groupBy(*keys).agg(F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
                                    F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles(long, keys, (0.25, 0.5, 0.75))
    return sizes.join(q, keys).select(*keys, "count", "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
                                      *[F.col("quantiles")[i].alias(name) for i, name in enumerate(("q25", "median", "q75"))], "max")


def cardinality(df: DataFrame, table: str, cols=None) -> DataFrame:
    """Exact distinct present values per column (NaN and null not counted; -0.0 equals 0.0)."""
    cols = list(cols) if cols is not None else df.columns
    row = df.agg(*[F.count_distinct(present_value(df, c)).alias(f"d{i}") for i, c in enumerate(cols)])
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").alias("distinct_count"))
                      for i, c in enumerate(cols)])
    return row.select(F.lit(table).alias("table_name"), F.inline(items))


def rank_cardinality(card: DataFrame) -> DataFrame:
    """Rank columns within each table by distinct count descending, ties by column name."""
    w = Window.partitionBy("table_name").orderBy(F.desc("distinct_count"), "column_name")
    return card.withColumn("rank", F.row_number().over(w))


def text_long(df: DataFrame, table: str, cols, drop_null: bool = False) -> DataFrame:
    """Text columns as long rows ``(table_name, column_name, value)``; nulls kept unless ``drop_null``."""
    long = df.select([F.col(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), "column_name", "value")
    if drop_null:
        long = long.where(F.col("value").isNotNull())
    return long.select(F.lit(table).alias("table_name"), "column_name", "value")


def value_counts(long: DataFrame) -> DataFrame:
    """Per (table, column, value): count, share of the column's rows and rank (ties by value, null last)."""
    counts = long.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    col_w = Window.partitionBy("table_name", "column_name")
    rank_w = col_w.orderBy(F.desc("n"), F.asc_nulls_last("value"))
    return (counts.withColumn("share", F.col("n") / F.sum("n").over(col_w))
            .withColumn("rank", F.row_number().over(rank_w)))


def top_values(long: DataFrame, k: int = 5) -> DataFrame:
    """The k commonest values per column, ties by value ascending with null last."""
    counts = long.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("table_name", "column_name").orderBy(F.desc("n"), F.asc_nulls_last("value"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("table_name", "column_name", "rank", "value", "n"))


def iqr_outliers(long: DataFrame, k: float = 1.5) -> DataFrame:
    """Per column: interpolated q1, q3, the k * IQR fences and the count of values strictly outside.

    The fences are one row per column, a size bounded by the schema, so they are broadcast back.
    """
    q = cut_lineage(exact_quantiles(long, ["table_name", "column_name"], (0.25, 0.75))
                    .select("table_name", "column_name", F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("q3")))
    iqr = F.col("q3") - F.col("q1")
    fences = (q.withColumn("lower_fence", F.col("q1") - k * iqr)
              .withColumn("upper_fence", F.col("q3") + k * iqr))
    out = (long.join(F.broadcast(fences), ["table_name", "column_name"])
           .groupBy("table_name", "column_name")
           .agg(F.count_if((F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence")))
                .alias("outliers")))
    return fences.join(out, ["table_name", "column_name"], "left")


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows when sorted by every column in schema order, ascending with nulls first."""
    order = [F.asc_nulls_first(c) for c in df.columns]
    top = df.orderBy(*order).limit(n)
    return top.withColumn("row_number", F.row_number().over(Window.orderBy(*order)))
