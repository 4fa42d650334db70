"""Rider features, the three churn labels and the churn datasets.

Label 1 (probability): the upstream score ``churn_prob`` strictly above 0.5.
Label 2 (recency): at least 31 whole days between the rider's last trip and the data's end.
Label 3 (forward, the flagship): features from trips up to a cutoff 30 days before the end, and
churn when the rider rode before the cutoff and never after it. Only label 3 is free of leakage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.operators import features as fx
from ridescope.operators.labels import class_balance, probability_label, recency_label
from ridescope.plans.common import Tables, write_table

# Trips at their latest version, riders and sessions one row per key; used by the SQL below.
CURRENT_TRIPS_SQL = """
current_trips AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) AS rn FROM trips) WHERE rn = 1),
riders1 AS (SELECT DISTINCT ON (user_id) * FROM riders),
sessions1 AS (SELECT DISTINCT ON (session_id) * FROM sessions)"""


def reference_dates(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """The data's 'today' (latest pickup over all trip rows) and the cutoffs 30 and 60 days before."""
    return fx.reference_dates(Tables(spark, data_dir).raw("trips"), days)


REFERENCE_DATES_SQL = """
SELECT max(pickup_time) AS ref,
       max(pickup_time) - INTERVAL 30 DAY AS cutoff,
       max(pickup_time) - INTERVAL 60 DAY AS prior_cutoff
FROM trips"""


def rider_trip_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rider with trips: count, spend, mean fare, tips, mean surge, first and last pickup."""
    return fx.trip_aggregates(Tables(spark, data_dir).trips)


RIDER_TRIP_AGGREGATES_SQL = "WITH" + CURRENT_TRIPS_SQL + """
SELECT user_id, count(trip_id) AS total_trips, coalesce(sum(fare), 0) AS total_spent, avg(fare) AS avg_fare,
       coalesce(sum(tip), 0) AS total_tip, avg(surge_multiplier) AS avg_surge,
       min(pickup_time) AS first_trip, max(pickup_time) AS last_trip
FROM current_trips WHERE user_id IS NOT NULL GROUP BY user_id"""


def rider_rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip aggregates plus recency, tenure and trips per active month."""
    return fx.rfm_features(Tables(spark, data_dir).trips)


RIDER_RFM_FEATURES_SQL = "WITH" + CURRENT_TRIPS_SQL + """,
agg AS (
  SELECT user_id, count(trip_id) AS total_trips, coalesce(sum(fare), 0) AS total_spent, avg(fare) AS avg_fare,
         coalesce(sum(tip), 0) AS total_tip, avg(surge_multiplier) AS avg_surge,
         min(pickup_time) AS first_trip, max(pickup_time) AS last_trip
  FROM current_trips WHERE user_id IS NOT NULL GROUP BY user_id),
ref AS (SELECT max(pickup_time) AS ref FROM current_trips)
SELECT agg.*,
  CAST(floor((epoch_us(ref) - epoch_us(last_trip)) / 86400000000) AS BIGINT) AS recency_days,
  CAST(floor((epoch_us(last_trip) - epoch_us(first_trip)) / 86400000000) AS BIGINT) AS tenure_days,
  total_trips / (floor((epoch_us(last_trip) - epoch_us(first_trip)) / 86400000000) / 30.0 + 1) AS trips_per_month
FROM agg, ref"""


def rider_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rider with sessions: count, mean time on app and pages, conversions and conversion rate."""
    return fx.session_features(Tables(spark, data_dir).sessions)


RIDER_SESSION_FEATURES_SQL = "WITH" + CURRENT_TRIPS_SQL + """
SELECT rider_id AS user_id, count(session_id) AS total_sessions, avg(time_on_app) AS avg_time_on_app,
       avg(pages_visited) AS avg_pages_visited, CAST(coalesce(sum(converted), 0) AS BIGINT) AS total_conversions,
       coalesce(sum(converted), 0) / count(session_id) AS conversion_rate
FROM sessions1 WHERE rider_id IS NOT NULL GROUP BY rider_id"""


def rider_master_frame(t: Tables) -> DataFrame:
    return fx.rider_master(t.riders, t.trips, t.sessions)


def rider_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One zero-filled row per rider with trip RFM, app engagement and account age; written as a table."""
    return write_table(rider_master_frame(Tables(spark, data_dir)), "rider_master", data_dir)


RIDER_MASTER_CTE = """,
tagg AS (
  SELECT user_id, count(trip_id) AS total_trips, sum(fare) AS total_spent, avg(fare) AS avg_fare,
         sum(tip) AS total_tip, avg(surge_multiplier) AS avg_surge,
         min(pickup_time) AS first_trip, max(pickup_time) AS last_trip
  FROM current_trips WHERE user_id IS NOT NULL GROUP BY user_id),
sagg AS (
  SELECT rider_id AS user_id, count(session_id) AS total_sessions, avg(time_on_app) AS avg_time_on_app,
         avg(pages_visited) AS avg_pages_visited, coalesce(sum(converted), 0) AS total_conversions,
         coalesce(sum(converted), 0) / count(session_id) AS conversion_rate
  FROM sessions1 WHERE rider_id IS NOT NULL GROUP BY rider_id),
ref AS (SELECT max(pickup_time) AS ref FROM current_trips),
master AS (
  SELECT r.user_id, r.city, r.loyalty_status, coalesce(r.age, 0) AS age,
    coalesce(total_trips, 0) AS total_trips, coalesce(total_spent, 0) AS total_spent,
    coalesce(avg_fare, 0) AS avg_fare, coalesce(total_tip, 0) AS total_tip, coalesce(avg_surge, 0) AS avg_surge,
    CAST(coalesce(floor((epoch_us(ref) - epoch_us(last_trip)) / 86400000000), 0) AS BIGINT) AS recency_days,
    CAST(coalesce(floor((epoch_us(last_trip) - epoch_us(first_trip)) / 86400000000), 0) AS BIGINT) AS tenure_days,
    coalesce(total_trips / (floor((epoch_us(last_trip) - epoch_us(first_trip)) / 86400000000) / 30.0 + 1), 0)
      AS trips_per_month,
    coalesce(total_sessions, 0) AS total_sessions, coalesce(avg_time_on_app, 0) AS avg_time_on_app,
    coalesce(avg_pages_visited, 0) AS avg_pages_visited, CAST(coalesce(total_conversions, 0) AS BIGINT) AS total_conversions,
    coalesce(conversion_rate, 0) AS conversion_rate,
    CAST(coalesce(floor((epoch_us(ref) - epoch_us(r.signup_date)) / 86400000000), 0) AS BIGINT) AS account_age_days
  FROM riders1 r CROSS JOIN ref LEFT JOIN tagg USING (user_id) LEFT JOIN sagg USING (user_id))"""

RIDER_MASTER_TABLE_SQL = "WITH" + CURRENT_TRIPS_SQL + RIDER_MASTER_CTE + "\nSELECT * FROM master"


def recency_churn_label(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Label 2 per rider: churned when more than ``days`` whole days passed since the last trip."""
    t = Tables(spark, data_dir)
    return recency_label(t.riders, t.trips, days)


RECENCY_CHURN_LABEL_SQL = "WITH" + CURRENT_TRIPS_SQL + """,
ref AS (SELECT max(pickup_time) AS ref FROM current_trips),
last AS (SELECT user_id, max(pickup_time) AS last_trip FROM current_trips WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT r.user_id,
  CAST(coalesce(floor((epoch_us(ref) - epoch_us(last_trip)) / 86400000000), 0) AS BIGINT) AS recency_days,
  CAST(coalesce(floor((epoch_us(ref) - epoch_us(last_trip)) / 86400000000), 0) > 30 AS INT) AS churn
FROM riders1 r CROSS JOIN ref LEFT JOIN last USING (user_id)"""


def probability_churn_label(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Label 1 per rider: churned when the upstream churn score is strictly above the threshold."""
    return probability_label(Tables(spark, data_dir).riders, "churn_prob", threshold)


PROBABILITY_CHURN_LABEL_SQL = """
SELECT user_id, churn_prob, CAST(coalesce(churn_prob > 0.5 AND NOT isnan(churn_prob), false) AS INT) AS churn
FROM (SELECT DISTINCT ON (user_id) * FROM riders)"""


def trip_activity_trend(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Per rider: trips in the last 30 days and the 30 before, difference and smoothed ratio."""
    t = Tables(spark, data_dir)
    windows = t.riders.select("user_id").join(fx.activity_windows(t.trips, days), "user_id", "left")
    return fx.trip_trend(windows).select("user_id", "recent_trips", "prior_trips", "trip_trend", "trip_trend_ratio")


TRIP_ACTIVITY_TREND_SQL = "WITH" + CURRENT_TRIPS_SQL + """,
ref AS (SELECT max(pickup_time) AS ref FROM current_trips),
w AS (
  SELECT user_id,
    count(*) FILTER (WHERE pickup_time > ref - INTERVAL 30 DAY AND pickup_time <= ref) AS recent_trips,
    count(*) FILTER (WHERE pickup_time > ref - INTERVAL 60 DAY AND pickup_time <= ref - INTERVAL 30 DAY) AS prior_trips
  FROM current_trips, ref WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, coalesce(recent_trips, 0) AS recent_trips, coalesce(prior_trips, 0) AS prior_trips,
  coalesce(recent_trips, 0) - coalesce(prior_trips, 0) AS trip_trend,
  (coalesce(recent_trips, 0) + 1) / (coalesce(prior_trips, 0) + 1) AS trip_trend_ratio
FROM riders1 LEFT JOIN w USING (user_id)"""


def full_history_frame(t: Tables, days: int = 30) -> DataFrame:
    return fx.full_history_dataset(t.riders, t.trips, t.sessions, days)


def full_history_churn_dataset(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """The deliberately leaky dataset: whole-history features and trends, labelled by recency."""
    return full_history_frame(Tables(spark, data_dir), days)


FULL_HISTORY_CHURN_DATASET_SQL = "WITH" + CURRENT_TRIPS_SQL + RIDER_MASTER_CTE + """,
w AS (
  SELECT user_id,
    count(*) FILTER (WHERE pickup_time > ref - INTERVAL 30 DAY AND pickup_time <= ref) AS recent_trips,
    count(*) FILTER (WHERE pickup_time > ref - INTERVAL 60 DAY AND pickup_time <= ref - INTERVAL 30 DAY) AS prior_trips
  FROM current_trips, ref WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT m.user_id, total_trips, total_spent, total_tip, avg_surge, recency_days, tenure_days, trips_per_month,
  total_sessions, avg_time_on_app, avg_pages_visited, total_conversions, conversion_rate, account_age_days,
  coalesce(recent_trips, 0) AS recent_trips, coalesce(prior_trips, 0) AS prior_trips,
  coalesce(recent_trips, 0) - coalesce(prior_trips, 0) AS trip_trend,
  (coalesce(recent_trips, 0) + 1) / (coalesce(prior_trips, 0) + 1) AS trip_trend_ratio,
  CAST(recency_days > 30 AS INT) AS churn
FROM master m LEFT JOIN w USING (user_id)"""


def churn_frame(t: Tables, days: int = 30) -> DataFrame:
    return fx.churn_dataset(t.riders, t.trips, days)


def leak_free_churn_dataset(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Flagship: every rider, features from trips up to ref - 30 days, forward churn label; written as a table."""
    return write_table(churn_frame(Tables(spark, data_dir), days), "churn_dataset", data_dir)


LEAK_FREE_CTE = """,
cut AS (SELECT max(pickup_time) - INTERVAL 30 DAY AS cutoff FROM current_trips),
f AS (
  SELECT user_id,
    count(trip_id) FILTER (WHERE pickup_time <= cutoff) AS total_trips,
    sum(fare) FILTER (WHERE pickup_time <= cutoff) AS total_spent,
    sum(tip) FILTER (WHERE pickup_time <= cutoff) AS total_tip,
    avg(surge_multiplier) FILTER (WHERE pickup_time <= cutoff) AS avg_surge,
    min(pickup_time) FILTER (WHERE pickup_time <= cutoff) AS first_trip,
    max(pickup_time) FILTER (WHERE pickup_time <= cutoff) AS last_trip,
    count(*) FILTER (WHERE pickup_time > cutoff) AS future_trips,
    any_value(cutoff) AS cutoff
  FROM current_trips, cut WHERE user_id IS NOT NULL AND pickup_time IS NOT NULL GROUP BY user_id),
dataset AS (
  SELECT r.user_id, r.city, r.loyalty_status, coalesce(r.age, 0) AS age,
    coalesce(total_trips, 0) AS total_trips, coalesce(total_spent, 0) AS total_spent,
    coalesce(total_tip, 0) AS total_tip, coalesce(avg_surge, 0) AS avg_surge,
    CAST(coalesce(floor((epoch_us(last_trip) - epoch_us(first_trip)) / 86400000000), 0) AS BIGINT) AS tenure_days,
    coalesce(total_trips / (floor((epoch_us(last_trip) - epoch_us(first_trip)) / 86400000000) / 30.0 + 1), 0)
      AS trips_per_month,
    CAST(coalesce(floor((epoch_us(cutoff) - epoch_us(last_trip)) / 86400000000), 0) AS BIGINT) AS recency_at_cutoff,
    CAST(last_trip IS NOT NULL AS INT) AS has_history,
    CAST(last_trip IS NOT NULL AND future_trips = 0 AS INT) AS churn
  FROM riders1 r LEFT JOIN f USING (user_id))"""

LEAK_FREE_CHURN_DATASET_SQL = "WITH" + CURRENT_TRIPS_SQL + LEAK_FREE_CTE + "\nSELECT * FROM dataset"


def churn_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship dataset without identifiers, dates, upstream score, referral, rating or trend columns."""
    return fx.model_table(churn_frame(Tables(spark, data_dir)))


CHURN_MODEL_TABLE_SQL = "WITH" + CURRENT_TRIPS_SQL + LEAK_FREE_CTE + "\nSELECT * EXCLUDE (user_id) FROM dataset"


def multi_cutoff_training_sets(spark: SparkSession, data_dir: str, offsets=(30, 60, 90)) -> DataFrame:
    """The leak-free dataset at cutoffs 30, 60 and 90 days before the end, each labelled by the next 30 days."""
    t = Tables(spark, data_dir)
    return fx.multi_cutoff_datasets(t.riders, t.trips, offsets)


MULTI_CUTOFF_TRAINING_SETS_SQL = "WITH" + CURRENT_TRIPS_SQL + """,
cut AS (SELECT o AS offset_days, max(pickup_time) - o * INTERVAL 1 DAY AS cutoff,
               max(pickup_time) - o * INTERVAL 1 DAY + INTERVAL 30 DAY AS horizon
        FROM current_trips, (VALUES (30), (60), (90)) v(o) GROUP BY o),
f AS (
  SELECT user_id, offset_days,
    count(trip_id) FILTER (WHERE pickup_time <= cutoff) AS total_trips,
    sum(fare) FILTER (WHERE pickup_time <= cutoff) AS total_spent,
    sum(tip) FILTER (WHERE pickup_time <= cutoff) AS total_tip,
    avg(surge_multiplier) FILTER (WHERE pickup_time <= cutoff) AS avg_surge,
    min(pickup_time) FILTER (WHERE pickup_time <= cutoff) AS first_trip,
    max(pickup_time) FILTER (WHERE pickup_time <= cutoff) AS last_trip,
    count(*) FILTER (WHERE pickup_time > cutoff AND pickup_time <= horizon) AS future_trips,
    any_value(cutoff) AS cutoff
  FROM current_trips, cut WHERE user_id IS NOT NULL AND pickup_time IS NOT NULL GROUP BY user_id, offset_days)
SELECT CAST(c.offset_days AS INT) AS offset_days, r.user_id,
  coalesce(total_trips, 0) AS total_trips, coalesce(total_spent, 0) AS total_spent,
  coalesce(total_tip, 0) AS total_tip, coalesce(avg_surge, 0) AS avg_surge,
  CAST(coalesce(floor((epoch_us(last_trip) - epoch_us(first_trip)) / 86400000000), 0) AS BIGINT) AS tenure_days,
  coalesce(total_trips / (floor((epoch_us(last_trip) - epoch_us(first_trip)) / 86400000000) / 30.0 + 1), 0)
    AS trips_per_month,
  CAST(coalesce(floor((epoch_us(f.cutoff) - epoch_us(last_trip)) / 86400000000), 0) AS BIGINT) AS recency_at_cutoff,
  CAST(last_trip IS NOT NULL AS INT) AS has_history,
  CAST(last_trip IS NOT NULL AND future_trips = 0 AS INT) AS churn
FROM riders1 r CROSS JOIN (SELECT offset_days FROM cut) c
LEFT JOIN f ON f.user_id = r.user_id AND f.offset_days = c.offset_days"""


def class_weighted_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free rows of riders with history, weighted so each churn class carries half the total weight."""
    from ridescope.operators.models import class_weights
    ds = churn_frame(Tables(spark, data_dir)).where(F.col("has_history") == 1)
    return class_weights(ds, "churn").select("user_id", "churn", "weight")


CLASS_WEIGHTED_TRAINING_SET_SQL = "WITH" + CURRENT_TRIPS_SQL + LEAK_FREE_CTE + """,
h AS (SELECT * FROM dataset WHERE has_history = 1)
SELECT user_id, churn, (SELECT count(*) FROM h) / (2.0 * count(*) OVER (PARTITION BY churn)) AS weight FROM h"""


def riders_without_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rider flagged 1 when no trip row (any version) carries its id."""
    from ridescope.operators.joins import flag_absent
    t = Tables(spark, data_dir)
    return flag_absent(t.riders.select("user_id"), t.raw("trips"), "user_id", "user_id", "no_trips")


RIDERS_WITHOUT_TRIPS_SQL = """
SELECT r.user_id, CAST(NOT EXISTS (SELECT 1 FROM trips t WHERE t.user_id = r.user_id) AS INT) AS no_trips
FROM (SELECT DISTINCT user_id FROM riders) r"""


def label_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each class of the three churn labels and of session conversion."""
    t = Tables(spark, data_dir)
    labels = [
        ("probability_label", probability_label(t.riders, "churn_prob", 0.5), "churn"),
        ("recency_label", full_history_frame(t), "churn"),
        ("forward_label", churn_frame(t), "churn"),
        ("converted", t.sessions, "converted"),
    ]
    out = None
    for name, df, col in labels:
        part = class_balance(df, col).select(F.lit(name).alias("label"), "class", "n", "share")
        out = part if out is None else out.unionByName(part)
    return out


LABEL_CLASS_BALANCE_SQL = "WITH" + CURRENT_TRIPS_SQL + RIDER_MASTER_CTE + LEAK_FREE_CTE.replace(
    "dataset AS", "dataset AS", 1) + """,
lab AS (
  SELECT 'probability_label' AS label, CAST(CAST(coalesce(churn_prob > 0.5 AND NOT isnan(churn_prob), false) AS INT) AS VARCHAR) AS class FROM riders1
  UNION ALL SELECT 'recency_label', CAST(CAST(recency_days > 30 AS INT) AS VARCHAR) FROM master
  UNION ALL SELECT 'forward_label', CAST(churn AS VARCHAR) FROM dataset
  UNION ALL SELECT 'converted', CAST(converted AS VARCHAR) FROM sessions1)
SELECT label, class, count(*) AS n,
  round_even(count(*) / sum(count(*)) OVER (PARTITION BY label), 3) AS share
FROM lab GROUP BY label, class"""
