"""Promotion catalogue: durations, rankings, eligibility of trips and riders, and test-arm assignment.

Trips meet the catalogue on the day of the ride: each promotion counts once for every day it runs.
``promo_value`` mixes units across types (a waiver flag, points, a fraction off, a credit), so
values are only ever averaged within a type or reported as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridescope.functions.exprs import MICROS_PER_DAY, clean_city, elapsed_days, parse_date_text, shift_days
from ridescope.operators.current import one_per_key
from ridescope.operators.joins import totals_in_windows

ALL_CITIES = "All-Cities"


def with_dates(promotions: DataFrame) -> DataFrame:
    return (promotions.withColumn("start_ts", parse_date_text("start_date"))
            .withColumn("end_ts", parse_date_text("end_date")))


def promo_duration(promotions: DataFrame) -> DataFrame:
    """Whole days from start to end (end minus start), negative when backwards, null when a date is missing."""
    p = with_dates(promotions)
    return p.select("promo_id", "promo_name", "promo_type", "promo_value", "target_segment",
                    elapsed_days("start_ts", "end_ts").cast("int").alias("promo_days"))


def promo_ranking(promotions: DataFrame, metric: str = "value") -> DataFrame:
    """Per promotion name: rows, mean and max of the metric, ranked by max, then mean, then name."""
    src = promo_duration(promotions)
    m = F.col("promo_value") if metric == "value" else F.col("promo_days").cast("double")
    agg = src.groupBy("promo_name").agg(F.count(F.lit(1)).alias("n"), F.avg(m).alias("mean_metric"),
                                        F.max(m).cast("double").alias("max_metric"))
    w = Window.orderBy(F.desc_nulls_last("max_metric"), F.desc_nulls_last("mean_metric"), F.asc("promo_name"))
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def prior_trip_within(trips: DataFrame, days: int = 30) -> DataFrame:
    """Flag trips whose rider has another trip in the ``days`` x 24 h before (or at) its pickup.

    Per rider and UTC day the first pickup, its multiplicity and the last pickup are aggregated
    first; the per-rider window then runs over rider-days, never over one rider's raw trips, so a
    very active account is not funnelled through one task.
    """
    day = F.to_date("pickup_time")
    daily = (trips.groupBy("user_id", day.alias("d"))
             .agg(F.min("pickup_time").alias("first_p"), F.max("pickup_time").alias("last_p")))
    firsts = (trips.withColumn("d", day)
              .join(daily.select("user_id", "d", "first_p"), ["user_id", "d"])
              .where(F.col("pickup_time") == F.col("first_p"))
              .groupBy("user_id", "d").agg(F.count(F.lit(1)).alias("first_cnt")))
    w = Window.partitionBy("user_id").orderBy("d")
    daily = (daily.join(firsts, ["user_id", "d"])
             .withColumn("prev_day_last", F.lag("last_p").over(w)))
    t = trips.withColumn("d", day).join(daily, ["user_id", "d"])
    same_day = (F.col("pickup_time") > F.col("first_p")) | (F.col("first_cnt") > 1)
    earlier = F.unix_micros("prev_day_last") >= F.unix_micros("pickup_time") - F.lit(days * MICROS_PER_DAY)
    return t.withColumn("has_prior", same_day | F.coalesce(earlier, F.lit(False))).drop(
        "d", "first_p", "last_p", "first_cnt", "prev_day_last")


def eligible_trips(promotions: DataFrame, trips: DataFrame, riders: DataFrame, new_days: int = 30,
                   active_days: int = 30) -> DataFrame:
    """Trips that fall in a promotion's city, dates and target segment: one row per (promotion, trip)."""
    usable = F.col("user_id").isNotNull() & F.col("pickup_time").isNotNull() & F.col("city").isNotNull()
    t = prior_trip_within(trips.where(usable), active_days).withColumn("city", clean_city("city"))
    r = riders.select("user_id", F.col("loyalty_status").alias("rider_loyalty"), F.col("signup_date").alias("rider_signup"))
    t = t.join(r, "user_id", "left").withColumn("pickup_day", F.to_date("pickup_time"))
    p = (with_dates(promotions)
         .where(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull() & (F.col("end_ts") >= F.col("start_ts")))
         .select("promo_id", "city_scope", "target_segment",
                 F.explode(F.sequence(F.to_date("start_ts"), F.to_date("end_ts"))).alias("pickup_day")))
    new_rider = ((F.unix_micros("rider_signup") >= F.unix_micros("pickup_time") - F.lit(new_days * MICROS_PER_DAY))
                 & (F.col("rider_signup") <= F.col("pickup_time")))
    segment = (F.when(F.col("target_segment") == "All", True)
               .when(F.col("target_segment") == "Gold+", F.col("rider_loyalty").isin("Gold", "Platinum"))
               .when(F.col("target_segment") == "New", new_rider)
               .when(F.col("target_segment") == "Active", F.col("has_prior"))
               .otherwise(False))
    in_city = (F.col("city_scope") == ALL_CITIES) | (F.col("city_scope") == F.col("city"))
    return t.join(p, "pickup_day").where(in_city & F.coalesce(segment, F.lit(False)))


def eligibility_summary(promotions: DataFrame, matches: DataFrame) -> DataFrame:
    per = matches.groupBy("promo_id").agg(F.count(F.lit(1)).alias("eligible_trips"),
                                          F.count_distinct("user_id").alias("eligible_riders"),
                                          F.sum("fare").alias("eligible_revenue"))
    return (promotions.select("promo_id").join(per, "promo_id", "left")
            .select("promo_id", F.coalesce("eligible_trips", F.lit(0)).cast("bigint").alias("eligible_trips"),
                    F.coalesce("eligible_riders", F.lit(0)).cast("bigint").alias("eligible_riders"),
                    F.coalesce("eligible_revenue", F.lit(0.0)).alias("eligible_revenue")))


def parse_arms(promotions: DataFrame) -> DataFrame:
    """Parse the test arms and shares; a promotion is valid when lengths match and shares sum to 1 +/- 0.01."""
    arms = F.regexp_extract_all(F.col("ab_test_groups"), F.lit(r"'([^']*)'|\"([^\"]*)\""), 0)
    arms = F.transform(arms, lambda a: F.substring(a, 2, F.length(a) - 2))
    shares = F.from_json(F.col("test_allocation"), "array<double>")
    is_list = F.coalesce(F.col("ab_test_groups").rlike(r"^\s*\[.*\]\s*$"), F.lit(False))
    p = promotions.select("promo_id", F.when(is_list, arms).otherwise(F.array().cast("array<string>")).alias("arms"), shares.alias("shares"))
    total = F.aggregate(F.coalesce(F.col("shares"), F.array().cast("array<double>")), F.lit(0.0), lambda acc, x: acc + x)
    valid = (F.col("shares").isNotNull() & (F.size("arms") > 0) & (F.size("arms") == F.size("shares"))
             & (F.abs(total - 1.0) <= 0.01))
    return p.withColumn("valid", F.coalesce(valid, F.lit(False)))


def assign_arms(eligible_riders: DataFrame, arms: DataFrame, seed: int = 7) -> DataFrame:
    """Assign each (promo_id, user_id) to one arm by a hash-derived uniform draw against cumulative shares."""
    valid = arms.where("valid").select(
        "promo_id", "arms", "shares",
        F.transform("shares", lambda x, i: F.aggregate(F.slice("shares", 1, i + 1), F.lit(0.0),
                                                       lambda a, y: a + y)).alias("cum"))
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col("promo_id"), F.col("user_id")), F.lit(1 << 52)).cast("double")
         / float(1 << 52))
    j = eligible_riders.join(valid, "promo_id").withColumn("_u", u)
    total = F.element_at("cum", -1)
    idx = F.size(F.filter("cum", lambda c: c <= F.col("_u") * total))
    idx = F.least(idx, F.size("arms") - 1)
    return j.select("promo_id", "user_id", F.element_at("arms", idx + 1).alias("arm"),
                    F.element_at("shares", idx + 1).alias("allocation"))


def redemption_uplift(offers: DataFrame, redemptions: DataFrame, trips: DataFrame, days: int = 30) -> DataFrame:
    """Uptake, cost, revenue, uplift over the control arm and return on investment per promotion and arm.

    A rider counts once per promotion, in the arm of its earliest offer, for ``days`` x 24 h from that offer.
    Redemptions of the promotion and current trips in that time count for it. ``uplift`` is revenue per rider
    less that of the ``Control`` arm; it is null for that arm and where a promotion has none.
    """
    first = (offers.where("promo_id is not null and user_id is not null and offered_at is not null").groupBy("promo_id", "user_id")
             .agg(F.min(F.struct("offered_at", "offer_id", "arm")).alias("first")))
    windows = first.select("promo_id", "user_id", F.struct("promo_id", "user_id").alias("window_id"), F.col("first.arm").alias("arm"),
                           F.col("first.offered_at").alias("opens"), shift_days("first.offered_at", -days).alias("closes"))
    spans = windows.drop("arm")
    redeemed = totals_in_windows(one_per_key(redemptions, "redemption_id"), spans, ["promo_id", "user_id"], "redeemed_at", "cost")
    ridden = totals_in_windows(trips, spans.drop("promo_id"), ["user_id"], "pickup_time", "fare")
    arms = (windows.join(redeemed.select("window_id", "events", F.col("total").alias("cost")), "window_id", "left")
            .join(ridden.select("window_id", F.col("total").alias("revenue")), "window_id", "left")
            .groupBy("promo_id", "arm").agg(F.count(F.lit(1)).alias("riders"), F.count("events").alias("redeemers"),
                                            F.coalesce(F.sum("cost"), F.lit(0.0)).alias("cost"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")))
    each = F.col("revenue") / F.col("riders")
    # One row per promotion and arm by now, so all arms of a promotion fit one window.
    control = F.max(F.when(F.col("arm") == "Control", each)).over(Window.partitionBy("promo_id"))
    uplift = F.when(F.col("arm") != "Control", each - control)
    return (arms.withColumn("uptake", F.col("redeemers") / F.col("riders")).withColumn("uplift", uplift)
            .withColumn("roi", F.try_divide(F.col("uplift") * F.col("riders") - F.col("cost"), F.col("cost")))
            .select("promo_id", "arm", "riders", "redeemers", "uptake", "cost", "revenue", "uplift", "roi"))
