"""Trip-grain wide table, feature correlation and mutual-information rankings against churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.operators import joins as jn
from ridescope.operators import relevance as rel
from ridescope.operators.labels import probability_label
from ridescope.plans.churn import churn_frame, full_history_frame, rider_master_frame
from ridescope.plans.common import Tables


def first_sessions(t: Tables) -> DataFrame:
    return jn.first_per_key(t.raw("sessions").drop("loaded_at"), "rider_id", "session_id")


def first_session_per_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per rider: each session column's first non-missing value in session_id order."""
    return first_sessions(Tables(spark, data_dir))


FIRST_SESSION_PER_RIDER_SQL = """
SELECT rider_id, min(session_id) AS session_id,
  arg_min(session_time, session_id) FILTER (WHERE session_time IS NOT NULL) AS session_time,
  arg_min(time_on_app, session_id) FILTER (WHERE time_on_app IS NOT NULL) AS time_on_app,
  arg_min(pages_visited, session_id) FILTER (WHERE pages_visited IS NOT NULL) AS pages_visited,
  arg_min(converted, session_id) FILTER (WHERE converted IS NOT NULL) AS converted,
  arg_min(city, session_id) FILTER (WHERE city IS NOT NULL) AS city,
  arg_min(loyalty_status, session_id) FILTER (WHERE loyalty_status IS NOT NULL) AS loyalty_status
FROM sessions WHERE rider_id IS NOT NULL GROUP BY rider_id"""


def wide_frame(t: Tables) -> DataFrame:
    return jn.trip_wide_table(t.trips, t.riders, first_sessions(t), t.drivers)


WIDE_SHOWN = ["trip_id", "user_id", "driver_id", "fare", "trip_city", "rider_city", "session_city", "driver_city",
              "age", "churn_prob", "time_on_app", "rating", "rider_signup_date", "driver_signup_date"]


def trip_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current trip with its rider, the rider's first session row and its driver, columns renamed by source."""
    w = wide_frame(Tables(spark, data_dir))
    return w.select(*WIDE_SHOWN, *[c for c in w.columns if c not in WIDE_SHOWN])


CORRELATION_FEATURES = ["fare", "surge_multiplier", "tip", "pickup_lat", "pickup_lng", "dropoff_lat", "dropoff_lng",
                        "age", "avg_rating_given", "churn_prob", "time_on_app", "rating", "acceptance_rate"]


def trip_churn_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of each numeric trip, rider, session and driver attribute with the upstream churn score."""
    return rel.target_correlation(wide_frame(Tables(spark, data_dir)), CORRELATION_FEATURES, "churn_prob")


TRIP_CHURN_CORRELATION_SQL = """
WITH ct AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) AS rn FROM trips) WHERE rn = 1),
r AS (SELECT DISTINCT ON (user_id) * FROM riders),
fs AS (SELECT rider_id, arg_min(time_on_app, session_id) FILTER (WHERE time_on_app IS NOT NULL) AS time_on_app
       FROM sessions WHERE rider_id IS NOT NULL GROUP BY rider_id),
w AS (
  SELECT ct.fare, ct.surge_multiplier, ct.tip, ct.pickup_lat, ct.pickup_lng, ct.dropoff_lat, ct.dropoff_lng,
    r.age, r.avg_rating_given, r.churn_prob, fs.time_on_app, d.rating, d.acceptance_rate
  FROM ct LEFT JOIN r ON ct.user_id = r.user_id LEFT JOIN fs ON fs.rider_id = ct.user_id
  LEFT JOIN drivers d ON d.driver_id = ct.driver_id),
l AS (UNPIVOT w ON COLUMNS(* EXCLUDE (churn_prob)) INTO NAME feature VALUE x),
l2 AS (SELECT feature, x, churn_prob AS y FROM l WHERE NOT isnan(x) AND churn_prob IS NOT NULL AND NOT isnan(churn_prob)
       UNION ALL SELECT 'churn_prob', churn_prob, churn_prob FROM w WHERE churn_prob IS NOT NULL AND NOT isnan(churn_prob)),
f AS (SELECT unnest(['fare', 'surge_multiplier', 'tip', 'pickup_lat', 'pickup_lng', 'dropoff_lat', 'dropoff_lng',
  'age', 'avg_rating_given', 'churn_prob', 'time_on_app', 'rating', 'acceptance_rate']) AS feature),
s AS (SELECT feature, count(*) AS n_pairs, regr_sxy(y, x) AS sxy, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy FROM l2 GROUP BY feature),
res AS (SELECT f.feature, CASE WHEN coalesce(n_pairs, 0) >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r,
               coalesce(n_pairs, 0) AS n_pairs FROM f LEFT JOIN s USING (feature))
SELECT feature, r, n_pairs, CAST(row_number() OVER (ORDER BY r ASC NULLS LAST, feature) AS INT) AS rank FROM res"""


def mutual_information(spark: SparkSession, data_dir: str, table: str = "riders",
                       features=("age", "avg_rating_given"), label: str | None = None) -> DataFrame:
    """Nearest-neighbour MI of chosen numeric features with a class label, ranked.

    By default: riders (one per user_id), features age and avg_rating_given, label churn_prob > 0.5.
    """
    t = Tables(spark, data_dir)
    if label is None:
        df = t.riders.join(probability_label(t.riders, "churn_prob").select("user_id", F.col("churn").alias("_label")),
                           "user_id")
        label = "_label"
    else:
        df = t.raw(table)
    return rel.mutual_information(rel.value_counts_long(df, list(features), label))


RECENCY_MI_FEATURES = ["total_trips", "total_spent", "avg_fare", "total_tip", "avg_surge", "tenure_days",
                       "trips_per_month", "account_age_days", "total_sessions", "avg_time_on_app",
                       "avg_pages_visited", "conversion_rate", "age"]


def recency_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """MI of thirteen rider-master features with the recency churn label (recency_days > 30)."""
    m = rider_master_frame(Tables(spark, data_dir)).withColumn("churn", (F.col("recency_days") > 30).cast("int"))
    return rel.mutual_information(rel.value_counts_long(m, RECENCY_MI_FEATURES, "churn"))


FULL_HISTORY_MI_FEATURES = ["total_trips", "total_spent", "total_tip", "avg_surge", "tenure_days", "trips_per_month",
                            "account_age_days", "avg_time_on_app", "conversion_rate", "recent_trips", "prior_trips",
                            "trip_trend", "trip_trend_ratio"]


def full_history_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """MI of thirteen whole-history features, trend columns included, with the recency label (shows leakage)."""
    d = full_history_frame(Tables(spark, data_dir))
    return rel.mutual_information(rel.value_counts_long(d, FULL_HISTORY_MI_FEATURES, "churn"))


LEAK_FREE_MI_FEATURES = ["total_trips", "total_spent", "total_tip", "avg_surge", "tenure_days", "trips_per_month",
                         "recency_at_cutoff"]


def leak_free_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """MI of the seven cutoff features with the forward churn label, ranked."""
    d = churn_frame(Tables(spark, data_dir))
    return rel.mutual_information(rel.value_counts_long(d, LEAK_FREE_MI_FEATURES, "churn"))


# Identifier, time and leaking columns left out of the trip-grain screen.
TRIP_GRAIN_DROP = ["trip_id", "session_id", "referred_by", "user_id", "driver_id", "pickup_time", "dropoff_time",
                   "session_time", "rider_signup_date", "driver_signup_date", "last_active", "churn_prob", "loaded_at"]


def trip_grain_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """MI of every trip-grain attribute (numbers zero-filled, text one-hot encoded) with churn_prob > 0.5."""
    from pyspark.sql import types as T
    w = wide_frame(Tables(spark, data_dir))
    w = w.withColumn("_label", F.when(F.col("churn_prob").isNotNull() & ~F.isnan("churn_prob") & (F.col("churn_prob") > 0.5), 1)
                     .otherwise(0))
    kept = [f for f in w.schema.fields if f.name not in TRIP_GRAIN_DROP and f.name != "_label"]
    numeric = [f.name for f in kept if isinstance(f.dataType, (T.DoubleType, T.LongType, T.IntegerType))]
    text = [f.name for f in kept if isinstance(f.dataType, T.StringType)]
    counts = rel.value_counts_long(w, numeric, "_label").unionByName(rel.one_hot_counts(w, text, "_label"))
    return rel.mutual_information(counts)
