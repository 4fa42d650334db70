"""Demand by hour of day, city and conversion outcome, and landing delays.

Hours are UTC. Session start times arrive as text and are parsed with ``parse_utc_text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridescope.functions.exprs import CITY_NAMES, MICROS_PER_HOUR, column_slug, parse_utc_text


def with_session_hour(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("hour", F.hour(parse_utc_text("session_time")).cast("int"))


def city_hour_counts(sessions: DataFrame, converted: int) -> DataFrame:
    """Sessions per (hour, city) for one conversion outcome; only pairs that occur."""
    s = with_session_hour(sessions)
    return (s.where((F.col("converted") == converted) & F.col("city").isNotNull() & F.col("hour").isNotNull())
            .groupBy("hour", "city").agg(F.count(F.lit(1)).alias("n")))


def best_city_by_hour(counts: DataFrame, largest: bool) -> DataFrame:
    """Per hour, the city with the largest (or smallest) count; ties go to the first city by text."""
    order = F.desc("n") if largest else F.asc("n")
    w = Window.partitionBy("hour").orderBy(order, F.asc("city"))
    return counts.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select("hour", "city", "n")


def pivot_values(df: DataFrame, col: str, preferred=CITY_NAMES) -> list[str]:
    """Values of a category column for a pivot: the known names, whether they occur or not, then any others sorted."""
    vals = [r[0] for r in df.where(F.col(col).isNotNull()).select(col).distinct().collect()]
    return [*preferred, *sorted(v for v in vals if v not in preferred)]


def city_hour_pivot(sessions: DataFrame, converted: int = 1) -> DataFrame:
    """Sessions per hour with one count column per city (lower case, underscores, no accents), gaps 0."""
    counts = city_hour_counts(sessions, converted)
    cities = pivot_values(counts, "city")
    wide = counts.groupBy("hour").pivot("city", cities).agg(F.first("n"))
    return wide.select(F.col("hour"), *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("bigint").alias(column_slug(c))
                                        for c in cities])


def lateness_band(event, loaded) -> DataFrame:
    """Band of loaded - event time: unknown, early, <1h, 1h-24h, 1d-7d, >=7d."""
    late = F.unix_micros(loaded) - F.unix_micros(event)
    h = F.lit(MICROS_PER_HOUR)
    return (F.when(event.isNull(), "unknown").when(late < 0, "early").when(late < h, "<1h")
            .when(late < 24 * h, "1h-24h").when(late < 7 * 24 * h, "1d-7d").otherwise(">=7d"))


def late_arrivals(df: DataFrame, table: str, event) -> DataFrame:
    late_h = (F.unix_micros("loaded_at") - F.unix_micros(event)) / F.lit(float(MICROS_PER_HOUR))
    return (df.select(lateness_band(event, F.col("loaded_at")).alias("band"), late_h.alias("late_h"))
            .groupBy("band").agg(F.count(F.lit(1)).alias("rows"), F.max("late_h").alias("max_lateness_hours"))
            .select(F.lit(table).alias("table_name"), "band", "rows", "max_lateness_hours"))
