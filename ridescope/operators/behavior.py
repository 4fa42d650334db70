"""Rider and driver behaviour over time: monthly activity, riding rhythm, retention and churn by period.

All of it is grouping on (entity, period) over current trips; no per-rider window touches raw
trips, so a very active account is reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridescope.functions.exprs import MICROS_PER_HOUR, elapsed_days

PEAK_HOURS = (7, 8, 9, 17, 18, 19)


def _valid(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("user_id").isNotNull() & F.col("pickup_time").isNotNull())


def monthly_behavior(trips: DataFrame) -> DataFrame:
    """Per rider and calendar month: trips, spend, mean surge, share of surged trips, tip ratio."""
    t = _valid(trips)
    surge = F.col("surge_multiplier")
    both = F.col("tip").isNotNull() & F.col("fare").isNotNull()
    fare_both = F.sum(F.when(both, F.col("fare")))
    return (t.groupBy("user_id", F.trunc(F.to_date("pickup_time"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum("fare"), F.lit(0.0)).alias("spend"),
                 F.avg(surge).alias("avg_surge"),
                 F.try_divide(F.count_if(surge > 1).cast("double"), F.count(surge)).alias("surge_share"),
                 F.when(fare_both > 0, F.sum(F.when(both, F.col("tip"))) / fare_both).alias("tip_ratio")))


def temporal_features(trips: DataFrame) -> DataFrame:
    """Per rider: weekend share, peak-hour share, mean hours between consecutive trips.

    The mean gap of sorted pickups telescopes to (last - first) / (trips - 1), so no ordering is needed.
    """
    t = _valid(trips)
    n = F.count(F.lit(1))
    span = (F.unix_micros(F.max("pickup_time")) - F.unix_micros(F.min("pickup_time"))) / F.lit(float(MICROS_PER_HOUR))
    return (t.groupBy("user_id")
            .agg(n.alias("trips"),
                 (F.count_if(F.dayofweek("pickup_time").isin(1, 7)) / n).alias("weekend_share"),
                 (F.count_if(F.hour("pickup_time").isin(*PEAK_HOURS)) / n).alias("peak_share"),
                 F.when(n > 1, span / (n - 1)).alias("mean_gap_hours")))


def quarterly_churn(trips: DataFrame, min_trips: int = 2) -> DataFrame:
    """Share of a quarter's regular riders (>= min_trips trips) with no trip in the next quarter.

    A quarter is reported once the following quarter has ended by the end of the last pickup's day.
    """
    t = _valid(trips)
    qstart = F.date_trunc("quarter", F.col("pickup_time")).cast("date")
    rq = t.groupBy("user_id", qstart.alias("q")).agg(F.count(F.lit(1)).alias("n"))
    last_day_end = F.date_add(F.to_date(t.agg(F.max("pickup_time")).scalar()), 1)
    nxt = rq.select("user_id", F.add_months("q", -3).alias("q"), F.lit(1).alias("rode_next"))
    reg = (rq.where(F.col("n") >= min_trips).join(nxt, ["user_id", "q"], "left")
           .groupBy("q").agg(F.count(F.lit(1)).alias("regular_riders"),
                             F.count_if(F.col("rode_next").isNull()).alias("churned_riders")))
    quarters = rq.select("q").distinct().where(F.add_months("q", 6) <= last_day_end)
    label = F.concat(F.year("q").cast("string"), F.lit("-Q"), F.quarter("q").cast("string"))
    return (quarters.join(reg, "q", "left")
            .select(label.alias("quarter"),
                    F.coalesce("regular_riders", F.lit(0)).cast("bigint").alias("regular_riders"),
                    F.coalesce("churned_riders", F.lit(0)).cast("bigint").alias("churned_riders"),
                    F.try_divide(F.col("churned_riders").cast("double"), F.col("regular_riders")).alias("churn_rate")))


def cohort_retention(trips: DataFrame) -> DataFrame:
    """Riders by month of first trip; share active in each later month up to the last month with data."""
    t = _valid(trips)
    rm = t.select("user_id", F.trunc(F.to_date("pickup_time"), "month").alias("m")).distinct()
    cohort = rm.groupBy("user_id").agg(F.min("m").alias("cohort_month"))
    last_m = t.agg(F.max("pickup_time")).scalar()
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (rm.join(cohort, "user_id")
              .withColumn("month_offset", F.months_between("m", "cohort_month").cast("int"))
              .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_riders")))
    last_offset = F.months_between(F.trunc(F.to_date(last_m), "month"), F.col("cohort_month")).cast("int")
    grid = sizes.withColumn("month_offset", F.explode(F.sequence(F.lit(0), last_offset)))
    return (grid.join(active, ["cohort_month", "month_offset"], "left")
            .select("cohort_month", F.col("month_offset").cast("int").alias("month_offset"), "cohort_size",
                    F.coalesce("active_riders", F.lit(0)).cast("bigint").alias("active_riders"))
            .withColumn("retention", F.col("active_riders") / F.col("cohort_size")))


def rolling_active(trips: DataFrame, window_days: int = 30) -> DataFrame:
    """Per day, riders with a trip in the trailing window, overall (city null) and per city.

    Trips are reduced to distinct (rider, day, city) first. A rider counts from a ride day that the window of no
    earlier one reaches, until the window of a ride day ends that no later one extends. So each spell of riding
    adds one on its first day and takes one off after its last, and the riders of a day are the sum so far.
    """
    t = _valid(trips).select("user_id", F.to_date("pickup_time").alias("d"), "city")
    rd = t.distinct()
    overall = rd.select("user_id", "d", F.lit(None).cast("string").alias("city")).distinct()
    both = overall.unionByName(rd.where(F.col("city").isNotNull()))
    first_day, last_day = t.agg(F.min("d")).scalar(), t.agg(F.max("d")).scalar()
    # The overall row has city null; joins use a null-safe key so it matches itself.
    both = both.withColumn("ck", F.coalesce("city", F.lit("\u0000")))
    rides = Window.partitionBy("ck", "user_id").orderBy("d")
    begins = F.coalesce(F.date_diff("d", F.lag("d").over(rides)) > window_days, F.lit(True))
    ends = F.coalesce(F.date_diff(F.lead("d").over(rides), "d") > window_days, F.lit(True))
    turns = (both.select("ck", "d", begins.alias("begins"), ends.alias("ends"))
             .select("ck", F.inline(F.array(F.struct(F.col("d").alias("day"), F.col("begins").cast("bigint").alias("change"), F.lit(1).alias("rode")),
                                            F.struct(F.date_add("d", window_days).alias("day"), (-F.col("ends").cast("bigint")).alias("change"), F.lit(0).alias("rode")))))
             .groupBy("day", "ck").agg(F.sum("change").alias("change"), F.sum("rode").alias("daily_riders")))
    starts = (both.groupBy("ck", "city").agg(F.min("d").alias("start"))
              .withColumn("start", F.when(F.col("city").isNull(), first_day).otherwise(F.col("start"))))
    grid = starts.select("ck", "city", F.explode(F.sequence(F.col("start"), last_day)).alias("day"))
    so_far = Window.partitionBy("ck").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(turns, ["day", "ck"], "left")
            .select("day", "city", F.coalesce("daily_riders", F.lit(0)).cast("bigint").alias("daily_riders"),
                    F.coalesce(F.sum("change").over(so_far), F.lit(0)).cast("bigint").alias("active_riders")))


def driver_activity(drivers: DataFrame, trips: DataFrame) -> DataFrame:
    """Per driver (drivers without trips included): trips, riders, revenue, active days, last trip, idle days."""
    ref = trips.agg(F.max("pickup_time")).scalar()
    agg = (trips.where(F.col("driver_id").isNotNull())
           .groupBy("driver_id")
           .agg(F.count(F.lit(1)).alias("trips"), F.count_distinct("user_id").alias("riders"),
                F.sum("fare").alias("revenue"), F.count_distinct(F.to_date("pickup_time")).alias("active_days"),
                F.max("pickup_time").alias("last_trip")))
    return (drivers.select("driver_id", "vehicle_type", "city", "rating").join(agg, "driver_id", "left")
            .select("driver_id", "vehicle_type", "city", "rating",
                    F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
                    F.coalesce("riders", F.lit(0)).cast("bigint").alias("riders"),
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                    F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
                    "last_trip", elapsed_days("last_trip", ref).alias("idle_days")))
