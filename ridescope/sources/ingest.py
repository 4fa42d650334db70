"""Ingest: land the six raw ride tables as typed tables.

Each table is read as landed and cast to its declared schema; session start times become UTC
timestamps (``yyyy-MM-dd HH:mm:ss`` or with ``T``, optional fraction, optional ``Z`` or offset;
no zone means UTC); promotion dates become midnight UTC; NaN in double columns becomes null.
Text that does not parse becomes null and is counted, never failing the job. Output folders are
overwritten, so a rerun on the same input gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridescope.functions.exprs import parse_date_text, parse_utc_text
from ridescope.sources.tables import RIDE_TABLES, SCHEMAS, read_table

# Text columns that hold times, and how each is parsed.
TIME_TEXT = {
    "sessions": {"session_time": parse_utc_text},
    "promotions": {"start_date": parse_date_text, "end_date": parse_date_text},
}


def typed(df: DataFrame, name: str) -> tuple[DataFrame, list]:
    """Cast a landed table to its declared types; return it with per-row unparsed-time flags."""
    schema = SCHEMAS[name]
    parsers = TIME_TEXT.get(name, {})
    cols, flags = [], []
    for f in schema.fields:
        c = F.col(f.name)
        if f.name in parsers:
            parsed = parsers[f.name](c)
            cols.append(parsed.alias(f.name))
            flags.append((c.isNotNull() & parsed.isNull()).cast("int"))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(c.cast(f.dataType), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    unparsed = sum(flags) if flags else F.lit(0)
    return df.select(*cols, unparsed.alias("_unparsed")), flags


def ingest(spark: SparkSession, data_dir: str, out_dir: str, tables=RIDE_TABLES) -> DataFrame:
    """Write every table typed under ``out_dir/<name>`` and report rows, columns and unparsed times.

    ``rows`` counts the rows read; the written table holds exactly those rows (nothing is
    filtered), and ``unparsed_times`` counts non-null time texts that became null.
    """
    reports = []
    for name in tables:
        df, _ = typed(read_table(spark, data_dir, name), name)
        df.drop("_unparsed").write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")
        reports.append(df.agg(F.count(F.lit(1)).alias("rows"),
                              F.coalesce(F.sum("_unparsed"), F.lit(0)).cast("bigint").alias("unparsed_times"))
                       .select(F.lit(name).alias("table_name"), "rows",
                               F.lit(len(SCHEMAS[name].fields)).alias("columns"), "unparsed_times"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
