"""Per-rider trip, session and activity features and the churn datasets built from them.

Conventions shared by every feature:

* ``ref`` is the data's "today": the latest pickup over the trips considered;
* ``days(a, b)`` is floored elapsed 24-hour days (``elapsed_days``), also when negative;
* sums and means skip nulls; riders absent from trips or sessions are zero-filled at the end,
  while text and timestamp columns stay null.

The reference time is a scalar subquery (``DataFrame.scalar()``): Spark runs the one-row aggregate
once and feeds its value into the main plan, with no join. The rider-level aggregates are computed
in a single pass over trips with conditional aggregates.
Riders are joined only after trips have been reduced to one row per rider, so the heavy rider
(a corporate account holding a large share of trips) is pre-aggregated before any shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridescope.functions.exprs import elapsed_days, shift_days

CUTOFF_FEATURES = ("total_trips", "total_spent", "total_tip", "avg_surge",
                   "tenure_days", "trips_per_month", "recency_at_cutoff")


def reference_dates(trips: DataFrame, days: int = 30) -> DataFrame:
    """One row: ``ref`` = latest pickup, ``cutoff`` = ref - days, ``prior_cutoff`` = ref - 2 * days."""
    return (trips.agg(F.max("pickup_time").alias("ref"))
            .select("ref",
                    shift_days("ref", days).alias("cutoff"),
                    shift_days("ref", 2 * days).alias("prior_cutoff")))


def reference_time(trips: DataFrame):
    """The latest pickup of ``trips`` as a scalar-subquery column."""
    return trips.agg(F.max("pickup_time")).scalar()


def trip_aggregates(trips: DataFrame) -> DataFrame:
    """Per rider: trip count, spend, mean fare, tips, mean surge, first and last pickup."""
    return (trips.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count("trip_id").alias("total_trips"),
                 F.coalesce(F.sum("fare"), F.lit(0.0)).alias("total_spent"),
                 F.avg("fare").alias("avg_fare"),
                 F.coalesce(F.sum("tip"), F.lit(0.0)).alias("total_tip"),
                 F.avg("surge_multiplier").alias("avg_surge"),
                 F.min("pickup_time").alias("first_trip"),
                 F.max("pickup_time").alias("last_trip")))


def trips_per_month(total_trips, tenure_days):
    return F.col(total_trips).cast("double") / (F.col(tenure_days).cast("double") / 30.0 + 1.0)


def rfm_features(trips: DataFrame) -> DataFrame:
    """Trip aggregates plus recency to ``ref``, tenure and trips per active month."""
    ref = reference_time(trips)
    return (trip_aggregates(trips)
            .withColumn("recency_days", elapsed_days("last_trip", ref))
            .withColumn("tenure_days", elapsed_days("first_trip", "last_trip"))
            .withColumn("trips_per_month", trips_per_month("total_trips", "tenure_days")))


def session_features(sessions: DataFrame) -> DataFrame:
    """Per rider with sessions (sessions one row per session_id): counts, means, conversions and rate."""
    return (sessions.where(F.col("rider_id").isNotNull())
            .groupBy(F.col("rider_id").alias("user_id"))
            .agg(F.count("session_id").alias("total_sessions"),
                 F.avg("time_on_app").alias("avg_time_on_app"),
                 F.avg("pages_visited").alias("avg_pages_visited"),
                 F.coalesce(F.sum("converted"), F.lit(0)).cast("bigint").alias("total_conversions"))
            .withColumn("conversion_rate",
                        F.try_divide(F.col("total_conversions").cast("double"), F.col("total_sessions"))))


def _zero_fill(df: DataFrame, types: dict[str, str]) -> DataFrame:
    return df.select([F.coalesce(F.col(c), F.lit(0).cast(t)).alias(c) if t in ("bigint", "double", "int")
                      else F.col(c) for c, t in types.items()])


def rider_master(riders: DataFrame, trips: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per rider: RFM trip features, app engagement and account age, zero-filled.

    ``riders`` one row per user_id, ``trips`` current versions, ``sessions`` one per session_id.
    """
    ref = reference_time(trips)
    t = trip_aggregates(trips)
    s = session_features(sessions)
    m = (riders.select("user_id", "city", "loyalty_status", "age", "signup_date")
         .join(t, "user_id", "left").join(s, "user_id", "left"))
    m = (m.withColumn("recency_days", elapsed_days("last_trip", ref))
         .withColumn("tenure_days", elapsed_days("first_trip", "last_trip"))
         .withColumn("trips_per_month", trips_per_month("total_trips", "tenure_days"))
         .withColumn("account_age_days", elapsed_days("signup_date", ref)))
    return _zero_fill(m, MASTER_TYPES)


MASTER_TYPES = {
    "user_id": "bigint", "city": "string", "loyalty_status": "string", "age": "double",
    "total_trips": "bigint", "total_spent": "double", "avg_fare": "double", "total_tip": "double",
    "avg_surge": "double", "recency_days": "bigint", "tenure_days": "bigint", "trips_per_month": "double",
    "total_sessions": "bigint", "avg_time_on_app": "double", "avg_pages_visited": "double",
    "total_conversions": "bigint", "conversion_rate": "double", "account_age_days": "bigint",
}


def activity_windows(trips: DataFrame, days: int = 30) -> DataFrame:
    """Per rider: trips in (cutoff, ref] and in (prior_cutoff, cutoff], one conditional aggregate."""
    ref = reference_time(trips)
    cutoff, prior_cutoff = shift_days(ref, days), shift_days(ref, 2 * days)
    t = trips.where(F.col("user_id").isNotNull())
    recent = (F.col("pickup_time") > cutoff) & (F.col("pickup_time") <= ref)
    prior = (F.col("pickup_time") > prior_cutoff) & (F.col("pickup_time") <= cutoff)
    return (t.groupBy("user_id")
            .agg(F.count_if(recent).alias("recent_trips"), F.count_if(prior).alias("prior_trips")))


def trip_trend(windows: DataFrame) -> DataFrame:
    """Zero-filled recent and prior counts with their difference and smoothed ratio."""
    r = F.coalesce(F.col("recent_trips"), F.lit(0)).cast("bigint")
    p = F.coalesce(F.col("prior_trips"), F.lit(0)).cast("bigint")
    return (windows.withColumn("recent_trips", r).withColumn("prior_trips", p)
            .withColumn("trip_trend", F.col("recent_trips") - F.col("prior_trips"))
            .withColumn("trip_trend_ratio",
                        (F.col("recent_trips") + 1).cast("double") / (F.col("prior_trips") + 1).cast("double")))


def full_history_dataset(riders: DataFrame, trips: DataFrame, sessions: DataFrame, days: int = 30) -> DataFrame:
    """The deliberately leaky rider dataset: whole-history features, trend counts and the recency label."""
    master = rider_master(riders, trips, sessions).drop("avg_fare", "city", "loyalty_status", "age")
    windows = trip_trend(riders.select("user_id").join(activity_windows(trips, days), "user_id", "left"))
    out = master.join(windows, "user_id", "left")
    out = out.withColumn("churn", (F.col("recency_days") > days).cast("int"))
    return out.select("user_id", "total_trips", "total_spent", "total_tip", "avg_surge", "recency_days",
                      "tenure_days", "trips_per_month", "total_sessions", "avg_time_on_app",
                      "avg_pages_visited", "total_conversions", "conversion_rate", "account_age_days",
                      "recent_trips", "prior_trips", "trip_trend", "trip_trend_ratio", "churn")


def cutoff_features(trips: DataFrame, cutoff, horizon=None, group_cols=("user_id",)) -> DataFrame:
    """Per rider, features from trips at or before ``cutoff`` and the forward label, in one pass.

    ``cutoff`` (and the optional label horizon end) are columns: a scalar or a per-row value. The
    label is 1 when the rider has a past trip and none in (cutoff, horizon]; with no horizon, none after.
    """
    past = F.col("pickup_time") <= cutoff
    future = F.col("pickup_time") > cutoff
    if horizon is not None:
        future = future & (F.col("pickup_time") <= horizon)
    agg = (trips.groupBy(*group_cols)
           .agg(F.count(F.when(past, F.col("trip_id"))).alias("total_trips"),
                F.coalesce(F.sum(F.when(past, F.col("fare"))), F.lit(0.0)).alias("total_spent"),
                F.coalesce(F.sum(F.when(past, F.col("tip"))), F.lit(0.0)).alias("total_tip"),
                F.avg(F.when(past, F.col("surge_multiplier"))).alias("avg_surge"),
                F.min(F.when(past, F.col("pickup_time"))).alias("first_trip"),
                F.max(F.when(past, F.col("pickup_time"))).alias("last_trip"),
                F.count_if(future).alias("future_trips")))
    return (agg.withColumn("tenure_days", elapsed_days("first_trip", "last_trip"))
            .withColumn("trips_per_month", trips_per_month("total_trips", "tenure_days"))
            .withColumn("recency_at_cutoff", elapsed_days("last_trip", cutoff))
            .withColumn("has_history", F.col("last_trip").isNotNull().cast("int"))
            .withColumn("churn", (F.col("has_history") == 1) & (F.col("future_trips") == 0)))


DATASET_TYPES = {
    "total_trips": "bigint", "total_spent": "double", "total_tip": "double", "avg_surge": "double",
    "tenure_days": "bigint", "trips_per_month": "double", "recency_at_cutoff": "bigint",
    "has_history": "int", "churn": "int",
}


def churn_dataset(riders: DataFrame, trips: DataFrame, days: int = 30) -> DataFrame:
    """Leak-free churn dataset: every rider, features up to ``ref - days``, label from after it.

    ``riders`` one row per user_id; ``trips`` current versions. No feature reads a trip after the
    cutoff: every feature aggregate is masked by ``pickup_time <= cutoff``.
    """
    cutoff = shift_days(reference_time(trips), days)
    t = trips.where(F.col("user_id").isNotNull() & F.col("pickup_time").isNotNull())
    feats = cutoff_features(t, cutoff).drop("first_trip", "last_trip", "future_trips")
    out = riders.select("user_id", "city", "loyalty_status", "age").join(feats, "user_id", "left")
    cols = [F.col("user_id"), F.col("city"), F.col("loyalty_status"),
            F.coalesce(F.col("age"), F.lit(0.0)).alias("age")]
    cols += [F.coalesce(F.col(c).cast(t), F.lit(0).cast(t)).alias(c) for c, t in DATASET_TYPES.items()]
    return out.select(cols)


def multi_cutoff_datasets(riders: DataFrame, trips: DataFrame, offsets=(30, 60, 90), horizon: int = 30) -> DataFrame:
    """The leak-free dataset at several cutoffs in one pass; each label looks ``horizon`` days ahead.

    Each trip is exploded into the offsets whose label horizon it can affect (at most one copy
    per offset), so the aggregation runs once for all cutoffs.
    """
    ref = reference_time(trips)
    day = F.lit(86_400_000_000)
    offs = F.array(*[F.lit(int(o)) for o in offsets])
    cutoff = F.timestamp_micros(F.unix_micros(ref) - F.col("offset_days").cast("bigint") * day)
    t = (trips.where(F.col("user_id").isNotNull() & F.col("pickup_time").isNotNull())
         .withColumn("offset_days", F.explode(offs))
         .withColumn("cutoff", cutoff)
         .withColumn("horizon", F.timestamp_micros(F.unix_micros("cutoff") + F.lit(int(horizon)) * day))
         .where(F.col("pickup_time") <= F.col("horizon")))
    feats = cutoff_features(t, F.col("cutoff"), F.col("horizon"), group_cols=("user_id", "offset_days", "cutoff"))
    grid = riders.select("user_id").withColumn("offset_days", F.explode(offs))
    out = grid.join(feats, ["user_id", "offset_days"], "left")
    cols = [F.col("offset_days").cast("int").alias("offset_days"), F.col("user_id")]
    cols += [F.coalesce(F.col(c).cast(t), F.lit(0).cast(t)).alias(c) for c, t in DATASET_TYPES.items()]
    return out.select(cols)


def model_table(dataset: DataFrame) -> DataFrame:
    """The model-ready table: identifiers, dates, upstream score, referral, rating and trend columns removed."""
    drop = {"user_id", "signup_date", "churn_prob", "referred_by", "avg_rating_given",
            "first_trip", "last_trip", "recent_trips", "prior_trips", "trip_trend", "trip_trend_ratio"}
    return dataset.select([c for c in dataset.columns if c not in drop])
