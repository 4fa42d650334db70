"""Promotion jobs: durations, rankings, value means and intervals, eligibility and test arms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.operators import distributions as ds
from ridescope.operators import promotions as pr
from ridescope.plans.common import Tables, write_table

PROMO_DATES_SQL = r"""CASE WHEN regexp_matches({c}, '^\d{{4}}-\d{{2}}-\d{{2}}$') THEN try_cast({c} AS DATE) END"""


def promo_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each promotion's whole days from start to end beside its value, type and target segment."""
    return pr.promo_duration(Tables(spark, data_dir).promotions)


PROMO_DURATION_SQL = f"""
SELECT promo_id, promo_name, promo_type, promo_value, target_segment,
  CAST(date_diff('day', {PROMO_DATES_SQL.format(c='start_date')}, {PROMO_DATES_SQL.format(c='end_date')}) AS INT) AS promo_days
FROM promotions"""


def promo_ranking(spark: SparkSession, data_dir: str, metric: str = "value") -> DataFrame:
    """Promotion names ranked by their largest value (or longest run), with mean and max."""
    return pr.promo_ranking(Tables(spark, data_dir).promotions, metric)


PROMO_RANKING_SQL = """
SELECT promo_name, count(*) AS n, avg(promo_value) AS mean_metric, max(promo_value) AS max_metric,
  CAST(row_number() OVER (ORDER BY max(promo_value) DESC NULLS LAST, avg(promo_value) DESC NULLS LAST, promo_name) AS INT) AS rank
FROM promotions GROUP BY promo_name"""


def _two_groupings(promotions: DataFrame) -> DataFrame:
    a = promotions.select(F.lit("segment_type").alias("grouping"), "target_segment",
                          F.col("promo_type").alias("group_value"), "promo_value")
    b = promotions.select(F.lit("segment_metric").alias("grouping"), "target_segment",
                          F.col("success_metric").alias("group_value"), "promo_value")
    return a.unionByName(b)


def promo_value_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean promotion value by segment and type, and by segment and success metric."""
    keys = ["grouping", "target_segment", "group_value"]
    return ds.grouped_mean(_two_groupings(Tables(spark, data_dir).promotions), keys, "promo_value")


PROMO_VALUE_MEANS_SQL = """
SELECT 'segment_type' AS grouping, target_segment, promo_type AS group_value, count(*) AS n, avg(promo_value) AS mean_value
FROM promotions GROUP BY ALL
UNION ALL
SELECT 'segment_metric', target_segment, success_metric, count(*), avg(promo_value) FROM promotions GROUP BY ALL"""


def promo_value_bootstrap_ci(spark: SparkSession, data_dir: str, n_boot: int = 1000) -> DataFrame:
    """95% percentile-bootstrap interval of mean promotion value per segment-and-type and segment-and-metric."""
    keys = ["grouping", "target_segment", "group_value"]
    return ds.bootstrap_mean_ci(_two_groupings(Tables(spark, data_dir).promotions), keys, "promo_value", n_boot)


def promo_matches(t: Tables) -> DataFrame:
    return pr.eligible_trips(t.promotions, t.trips, t.riders)


def promo_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per promotion: trips, distinct riders and revenue in its city, dates and target segment."""
    t = Tables(spark, data_dir)
    return pr.eligibility_summary(t.promotions, promo_matches(t))


PROMO_ELIGIBILITY_SQL = """
WITH ct AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) AS rn FROM trips) WHERE rn = 1),
t0 AS (SELECT * FROM ct WHERE user_id IS NOT NULL AND pickup_time IS NOT NULL AND city IS NOT NULL),
t AS (
  SELECT t0.*, CASE lower(strip_accents(nfc_normalize(trim(city))))
      WHEN 'amberport' THEN 'Amberport' WHEN 'norvale' THEN 'Norvale' WHEN 'quintara' THEN 'Quíntara'
      WHEN 'kestrel bay' THEN 'Kestrel Bay' WHEN 'sunmere' THEN 'Sunmere' WHEN 'tallowick' THEN 'Tallowick'
      ELSE trim(city) END AS ccity,
    EXISTS (SELECT 1 FROM t0 o WHERE o.user_id = t0.user_id AND o.trip_id <> t0.trip_id
            AND o.pickup_time BETWEEN t0.pickup_time - INTERVAL 30 DAY AND t0.pickup_time) AS has_prior
  FROM t0),
r AS (SELECT DISTINCT ON (user_id) user_id, loyalty_status AS rl, signup_date AS rs FROM riders),
p AS (
  SELECT promo_id, city_scope, target_segment,
    CASE WHEN regexp_matches(start_date, '^\\d{4}-\\d{2}-\\d{2}$') THEN try_cast(start_date AS DATE) END AS ps,
    CASE WHEN regexp_matches(end_date, '^\\d{4}-\\d{2}-\\d{2}$') THEN try_cast(end_date AS DATE) END AS pe
  FROM promotions),
m AS (
  SELECT p.promo_id, t.user_id, t.fare FROM t LEFT JOIN r USING (user_id) JOIN p
    ON (p.city_scope = 'All-Cities' OR p.city_scope = t.ccity)
   AND CAST(t.pickup_time AS DATE) BETWEEN p.ps AND p.pe AND p.pe >= p.ps
  WHERE CASE p.target_segment WHEN 'All' THEN true WHEN 'Gold+' THEN coalesce(rl IN ('Gold', 'Platinum'), false)
    WHEN 'New' THEN coalesce(rs >= t.pickup_time - INTERVAL 30 DAY AND rs <= t.pickup_time, false)
    WHEN 'Active' THEN has_prior ELSE false END)
SELECT promotions.promo_id, count(m.promo_id) AS eligible_trips, count(DISTINCT m.user_id) AS eligible_riders,
  coalesce(sum(m.fare), 0) AS eligible_revenue
FROM promotions LEFT JOIN m USING (promo_id) GROUP BY promotions.promo_id"""


def promo_arm_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders per test arm of each valid promotion, assigned repeatably from (promo_id, user_id).

    Promotions whose arms and shares disagree in length or do not sum to 1 are written to the
    ``promo_invalid_allocations`` table and assign nobody.
    """
    t = Tables(spark, data_dir)
    arms = pr.parse_arms(t.promotions)
    write_table(t.promotions.join(arms.where(~F.col("valid")).select("promo_id"), "promo_id", "left_semi")
                .select("promo_id", "ab_test_groups", "test_allocation"), "promo_invalid_allocations", data_dir)
    riders = promo_matches(t).select("promo_id", "user_id").distinct()
    assigned = pr.assign_arms(riders, arms)
    counts = assigned.groupBy("promo_id", "arm").agg(F.count(F.lit(1)).alias("riders"))
    grid = (arms.where("valid")
            .select("promo_id", F.inline(F.arrays_zip(F.col("arms").alias("arm"), F.col("shares").alias("allocation")))))
    return (grid.join(counts, ["promo_id", "arm"], "left")
            .select("promo_id", "arm", "allocation", F.coalesce("riders", F.lit(0)).cast("bigint").alias("riders")))


def promo_redemption_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uptake, cost, revenue uplift over the control arm and return on investment for each arm of each promotion."""
    t = Tables(spark, data_dir)
    return pr.redemption_uplift(t.raw("promo_offers"), t.raw("promo_redemptions"), t.trips)


PROMO_REDEMPTION_UPLIFT_SQL = """
WITH ct AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) AS rn FROM trips) WHERE rn = 1),
o AS (SELECT promo_id, user_id, arm, offered_at AS opens, offered_at + INTERVAL 720 HOUR AS closes FROM (
    SELECT *, row_number() OVER (PARTITION BY promo_id, user_id ORDER BY offered_at, offer_id) AS rn FROM promo_offers) WHERE rn = 1),
r AS (SELECT o.promo_id, o.user_id, coalesce(sum(d.cost), 0) AS cost FROM o JOIN (SELECT DISTINCT * FROM promo_redemptions) d
    ON d.promo_id = o.promo_id AND d.user_id = o.user_id AND d.redeemed_at >= opens AND d.redeemed_at < closes GROUP BY ALL),
t AS (SELECT o.promo_id, o.user_id, sum(fare) AS revenue FROM o JOIN ct
    ON ct.user_id = o.user_id AND pickup_time >= opens AND pickup_time < closes GROUP BY ALL),
a AS (SELECT promo_id, arm, count(*) AS riders, count(r.cost) AS redeemers, coalesce(sum(r.cost), 0) AS cost, coalesce(sum(revenue), 0) AS revenue
    FROM o LEFT JOIN r USING (promo_id, user_id) LEFT JOIN t USING (promo_id, user_id) GROUP BY ALL),
c AS (SELECT promo_id, revenue / riders AS control FROM a WHERE arm = 'Control'),
u AS (SELECT a.*, CASE WHEN arm <> 'Control' THEN revenue / riders - control END AS uplift FROM a LEFT JOIN c USING (promo_id))
SELECT promo_id, arm, riders, redeemers, redeemers / riders AS uptake, cost, revenue, uplift,
  CASE WHEN cost <> 0 THEN (uplift * riders - cost) / cost END AS roi FROM u"""
