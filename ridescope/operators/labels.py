"""Churn labels and class balance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridescope.functions.exprs import elapsed_days


def probability_label(riders: DataFrame, col: str = "churn_prob", threshold: float = 0.5) -> DataFrame:
    """Label 1: ``col > threshold`` strictly; null and NaN give 0 (Spark orders NaN above numbers)."""
    c = F.col(col)
    churn = F.when(c.isNotNull() & ~F.isnan(c) & (c > threshold), 1).otherwise(0)
    return riders.select("user_id", c.alias(col), churn.alias("churn"))


def recency_label(riders: DataFrame, trips: DataFrame, days: int = 30) -> DataFrame:
    """Label 2: ``recency_days > days``; riders without trips get recency 0 and label 0."""
    ref = trips.agg(F.max("pickup_time")).scalar()
    last = (trips.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.max("pickup_time").alias("last_trip")))
    rec = F.coalesce(elapsed_days("last_trip", ref), F.lit(0).cast("bigint"))
    return (riders.select("user_id").join(last, "user_id", "left")
            .select("user_id", rec.alias("recency_days"), (rec > days).cast("int").alias("churn")))


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Count per class (null is a class) and its share of all rows, rounded half-to-even to 3 places."""
    counts = df.groupBy(F.col(label).cast("string").alias("class")).agg(F.count(F.lit(1)).alias("n"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.withColumn("share", F.bround(F.col("n") / total, 3))
