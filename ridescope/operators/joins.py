"""Joins between the ride tables.

All joins are left equi-joins on ids; a null id never matches. Trips are the large side. Riders,
drivers and per-rider reductions are joined on their key; Spark's adaptive execution picks a
broadcast join at run time only when the measured side is under the broadcast threshold, and
splits skewed partitions (a corporate account holds a large share of trips) otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flag_absent(df: DataFrame, other: DataFrame, key: str, other_key: str, flag: str) -> DataFrame:
    """Add ``flag`` = 1 where ``df[key]`` has no match in ``other[other_key]`` (a left anti-join kept as a flag)."""
    keys = (other.where(F.col(other_key).isNotNull())
            .select(F.col(other_key).alias("_k")).distinct().withColumn("_hit", F.lit(1)))
    return (df.join(keys, df[key] == keys["_k"], "left")
            .withColumn(flag, F.when(F.col("_hit").isNull(), 1).otherwise(0))
            .drop("_k", "_hit"))


def first_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per key: for every other column, its first non-null value in ``order``.

    ``min_by(c, order)`` over the rows where ``c`` is present is a partial aggregate, so a rider
    with many sessions is reduced inside each map task before the shuffle.
    """
    cols = [c for c in df.columns if c != key]
    aggs = [F.min(order).alias(order) if c == order
            else F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c)
            for c in cols]
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs).select(key, *cols)


def trip_wide_table(trips: DataFrame, riders: DataFrame, first_sessions: DataFrame, drivers: DataFrame) -> DataFrame:
    """Trips joined to riders and the rider's first session on user_id, then drivers on driver_id.

    Same-named columns are renamed by source: ``trip_``, ``rider_``, ``session_``, ``driver_``.
    """
    r = riders.select([F.col(c).alias(f"rider_{c}") if c in ("city", "loyalty_status", "signup_date") else F.col(c)
                       for c in riders.columns])
    s = first_sessions.select([F.col("rider_id").alias("_sid_user")] +
                              [F.col(c).alias(f"session_{c}") if c in ("city", "loyalty_status") else F.col(c)
                               for c in first_sessions.columns if c != "rider_id"])
    d = drivers.select([F.col(c).alias(f"driver_{c}") if c in ("city", "signup_date") else F.col(c)
                        for c in drivers.columns])
    t = trips.select([F.col(c).alias(f"trip_{c}") if c in ("city", "loyalty_status") else F.col(c)
                      for c in trips.columns])
    out = (t.join(r, "user_id", "left")
           .join(s, F.col("user_id") == F.col("_sid_user"), "left").drop("_sid_user")
           .join(d, "driver_id", "left"))
    return out


def totals_in_windows(events: DataFrame, windows: DataFrame, keys: list[str], time: str, value: str) -> DataFrame:
    """Per window the number of events of the same keys in it and the sum of their values.

    ``windows`` holds the keys, a ``window_id``, ``opens`` and ``closes`` (excluded); ``events`` the keys, a time
    and a value. Windows without events have no row. Whole days inside a window are taken from sums per key and
    day; only on its first and last day do single events meet it. So an account with very many events is
    combined by day before the join, and its edge days are dealt out by day.
    """
    events = events.select(*keys, F.col(time).alias("_at"), F.to_date(time).alias("_day"), F.col(value).alias("_value")).where("_at is not null")
    first, last = F.to_date("opens"), F.to_date("closes")
    daily = events.groupBy(*keys, "_day").agg(F.count(F.lit(1)).alias("_n"), F.sum("_value").alias("_total"))
    inside = (windows.join(daily, keys).where((F.col("_day") > first) & (F.col("_day") < last))
              .groupBy("window_id").agg(F.sum("_n").alias("_n"), F.sum("_total").alias("_total")))
    edges = windows.withColumn("_day", F.explode(F.array_distinct(F.array(first, last))))
    partly = (edges.join(events, [*keys, "_day"]).where((F.col("_at") >= F.col("opens")) & (F.col("_at") < F.col("closes")))
              .groupBy("window_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("_value").alias("_total")))
    return inside.unionByName(partly).groupBy("window_id").agg(F.sum("_n").alias("events"), F.coalesce(F.sum("_total"), F.lit(0.0)).alias("total"))
