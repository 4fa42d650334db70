"""Load CSV exports of the ride tables into typed tables, and audit every loaded column.

An export is a folder ``<name>.csv`` of UTF-8 files, each with a header line. Columns are found by their name in
the header, in any order. Fields may hold commas, doubled quotes and line breaks between quotes; empty fields are
null. Text is kept as it is otherwise: case, white space and Unicode form included. Only in files whose lines end
in CR LF do those inside quotes become a plain LF. Values that do not fit their
column's type become null, which shows in the audit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridescope.sources.ingest import typed
from ridescope.sources.tables import SCHEMAS

EXPORTED_TABLES = ("riders", "drivers", "trips", "sessions", "promotions")


def read_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A CSV export of a ride table in its landed schema. A column missing from the header is an error.

    Quoted line breaks keep Spark from splitting a file, so a large export should come as many files.
    """
    text = (spark.read.option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
            .option("encoding", "UTF-8").option("inferSchema", False).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))
    columns = []
    for field in SCHEMAS[name].fields:
        value = F.nullif(F.col(f"`{field.name}`"), F.lit(""))
        columns.append((value if isinstance(field.dataType, T.StringType) else value.try_cast(field.dataType)).alias(field.name))
    return text.select(*columns)


def column_audit(df: DataFrame, name: str) -> DataFrame:
    """Per column: type, rows, non-null values, distinct ones, and characters in all (text columns only).

    Rows are counted by column and value first, so what leaves a task is one row per value that it has seen.
    """
    def text(field: T.StructField):
        value = F.col(f"`{field.name}`")
        return (value + 0.0 if isinstance(field.dataType, T.DoubleType) else value).cast("string")  # -0.0 equals 0.0

    columns = F.array(*[F.struct(F.lit(field.name).alias("column_name"), text(field).alias("value")) for field in df.schema.fields])
    values = df.select(F.inline(columns)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    present = F.col("value").isNotNull()
    found = values.groupBy("column_name").agg(F.sum(F.when(present, F.col("n"))).alias("present"), F.count("value").alias("distinct_values"),
                                              F.sum(F.char_length("value") * F.col("n")).alias("text_length"))
    types = df.sparkSession.createDataFrame([(field.name, field.dataType.simpleString()) for field in df.schema.fields], "column_name string, data_type string")
    return (types.join(found, "column_name", "left")
            .select(F.lit(name).alias("table_name"), "column_name", "data_type", df.agg(F.count(F.lit(1))).scalar().alias("row_count"), F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                    F.when(F.col("data_type") == "string", F.coalesce("text_length", F.lit(0))).cast("bigint").alias("text_length")))


def load_exports(spark: SparkSession, export_dir: str, out_dir: str, tables=EXPORTED_TABLES) -> DataFrame:
    """Write each export as a typed table under ``out_dir/<name>`` and audit what was written.

    Every row is kept, repeated ones too. Time texts become timestamps as when ride tables are ingested. A
    second run replaces the tables.
    """
    audits = []
    for name in tables:
        path = f"{out_dir.rstrip('/')}/{name}"
        typed(read_export(spark, f"{export_dir.rstrip('/')}/{name}.csv", name), name)[0].drop("_unparsed").write.mode("overwrite").parquet(path)
        audits.append(column_audit(spark.read.parquet(path), name))
    return reduce(DataFrame.unionByName, audits)
