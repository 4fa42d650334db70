"""Behaviour over time, drivers, external factors, registry cleaning, referrals and dashboard sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.functions.exprs import clean_city
from ridescope.operators import behavior as bh
from ridescope.operators import riders as rd
from ridescope.plans.common import Tables
from ridescope.plans.demand import CLEAN_CITY_SQL

CT = """WITH ct AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) AS rn FROM trips) WHERE rn = 1),
vt AS (SELECT * FROM ct WHERE user_id IS NOT NULL AND pickup_time IS NOT NULL)"""


def monthly_rider_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rider and month: trips, spend, mean surge, share of surged trips and tip ratio."""
    return bh.monthly_behavior(Tables(spark, data_dir).trips)


MONTHLY_RIDER_BEHAVIOR_SQL = CT + """
SELECT user_id, CAST(date_trunc('month', pickup_time) AS DATE) AS month, count(*) AS trips,
  coalesce(sum(fare), 0) AS spend, avg(surge_multiplier) AS avg_surge,
  CASE WHEN count(surge_multiplier) > 0 THEN count(*) FILTER (WHERE surge_multiplier > 1) / count(surge_multiplier) END AS surge_share,
  CASE WHEN sum(fare) FILTER (WHERE tip IS NOT NULL AND fare IS NOT NULL) > 0
    THEN sum(tip) FILTER (WHERE tip IS NOT NULL AND fare IS NOT NULL) / sum(fare) FILTER (WHERE tip IS NOT NULL AND fare IS NOT NULL) END AS tip_ratio
FROM vt GROUP BY ALL"""


def temporal_riding_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rider: weekend share, peak-hour share and mean hours between consecutive trips."""
    return bh.temporal_features(Tables(spark, data_dir).trips)


TEMPORAL_RIDING_FEATURES_SQL = CT + """
SELECT user_id, count(*) AS trips, count(*) FILTER (WHERE dayofweek(pickup_time) IN (0, 6)) / count(*) AS weekend_share,
  count(*) FILTER (WHERE hour(pickup_time) IN (7, 8, 9, 17, 18, 19)) / count(*) AS peak_share,
  CASE WHEN count(*) > 1 THEN (epoch_us(max(pickup_time)) - epoch_us(min(pickup_time))) / 3600000000.0 / (count(*) - 1) END AS mean_gap_hours
FROM vt GROUP BY user_id"""


def quarterly_churn_rate(spark: SparkSession, data_dir: str, min_trips: int = 2) -> DataFrame:
    """Share of each quarter's regular riders who take no trip in the following complete quarter."""
    return bh.quarterly_churn(Tables(spark, data_dir).trips, min_trips)


QUARTERLY_CHURN_RATE_SQL = CT + """,
rq AS (SELECT user_id, CAST(date_trunc('quarter', pickup_time) AS DATE) AS q, count(*) AS n FROM vt GROUP BY ALL),
lim AS (SELECT CAST(max(pickup_time) AS DATE) + 1 AS e FROM vt),
qs AS (SELECT DISTINCT q FROM rq, lim WHERE q + INTERVAL 6 MONTH <= e),
reg AS (SELECT a.q, count(*) AS regular_riders, count(*) FILTER (WHERE b.user_id IS NULL) AS churned_riders
        FROM rq a LEFT JOIN rq b ON a.user_id = b.user_id AND b.q = a.q + INTERVAL 3 MONTH WHERE a.n >= 2 GROUP BY a.q)
SELECT year(qs.q) || '-Q' || quarter(qs.q) AS quarter, coalesce(regular_riders, 0) AS regular_riders,
  coalesce(churned_riders, 0) AS churned_riders,
  CASE WHEN coalesce(regular_riders, 0) > 0 THEN churned_riders / regular_riders END AS churn_rate
FROM qs LEFT JOIN reg USING (q)"""


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders grouped by month of first trip; share still riding in each later month."""
    return bh.cohort_retention(Tables(spark, data_dir).trips)


MONTHLY_COHORT_RETENTION_SQL = CT + """,
rm AS (SELECT DISTINCT user_id, CAST(date_trunc('month', pickup_time) AS DATE) AS m FROM vt),
co AS (SELECT user_id, min(m) AS cohort_month FROM rm GROUP BY user_id),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM co GROUP BY ALL),
lm AS (SELECT CAST(date_trunc('month', max(pickup_time)) AS DATE) AS lm FROM vt),
act AS (SELECT cohort_month, date_diff('month', cohort_month, m) AS off, count(*) AS a FROM rm JOIN co USING (user_id) GROUP BY ALL)
SELECT sz.cohort_month, CAST(o AS INT) AS month_offset, cohort_size, coalesce(a, 0) AS active_riders,
  coalesce(a, 0) / cohort_size AS retention
FROM sz, lm, range(0, date_diff('month', sz.cohort_month, lm.lm) + 1) r(o)
LEFT JOIN act ON act.cohort_month = sz.cohort_month AND act.off = r.o"""


def rolling_active_riders(spark: SparkSession, data_dir: str, window_days: int = 30) -> DataFrame:
    """Per day, riders with a trip in the trailing 30 days, overall (city null) and per clean city."""
    t = Tables(spark, data_dir).trips.withColumn("city", clean_city("city"))
    return bh.rolling_active(t, window_days)


ROLLING_ACTIVE_RIDERS_SQL = CT + """,
rd AS (SELECT DISTINCT user_id, CAST(pickup_time AS DATE) AS d, """ + CLEAN_CITY_SQL.format(c="city") + """ AS city FROM vt),
b AS (SELECT DISTINCT user_id, d, NULL::VARCHAR AS city FROM rd UNION ALL SELECT * FROM rd WHERE city IS NOT NULL),
lim AS (SELECT min(d) AS f, max(d) AS l FROM rd),
st AS (SELECT city, CASE WHEN city IS NULL THEN any_value(f) ELSE min(d) END AS s FROM b, lim GROUP BY city),
g AS (SELECT city, CAST(unnest(generate_series(s, l, INTERVAL 1 DAY)) AS DATE) AS day FROM st, lim)
SELECT g.day, g.city,
  (SELECT count(DISTINCT user_id) FROM b WHERE b.d = g.day AND b.city IS NOT DISTINCT FROM g.city) AS daily_riders,
  (SELECT count(DISTINCT user_id) FROM b WHERE b.d BETWEEN g.day - 29 AND g.day AND b.city IS NOT DISTINCT FROM g.city) AS active_riders
FROM g"""


def driver_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver, including drivers without trips: trips, riders, revenue, active days, idle days."""
    t = Tables(spark, data_dir)
    return bh.driver_activity(t.drivers, t.trips)


DRIVER_ACTIVITY_SUMMARY_SQL = """WITH ct AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) AS rn FROM trips) WHERE rn = 1),
ref AS (SELECT max(pickup_time) AS ref FROM ct),
a AS (SELECT driver_id, count(*) AS trips, count(DISTINCT user_id) AS riders, sum(fare) AS revenue,
             count(DISTINCT CAST(pickup_time AS DATE)) AS active_days, max(pickup_time) AS last_trip
      FROM ct WHERE driver_id IS NOT NULL GROUP BY driver_id)
SELECT d.driver_id, vehicle_type, city, rating, coalesce(trips, 0) AS trips, coalesce(riders, 0) AS riders,
  coalesce(revenue, 0) AS revenue, coalesce(active_days, 0) AS active_days, last_trip,
  CAST(floor((epoch_us(ref) - epoch_us(last_trip)) / 86400000000) AS BIGINT) AS idle_days
FROM drivers d CROSS JOIN ref LEFT JOIN a USING (driver_id)"""


def trips_with_external_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current trip with its city's weather, temperature, holiday, event and price index that day."""
    t = Tables(spark, data_dir)
    trips = t.trips.select("trip_id", "user_id", clean_city("city").alias("city"), "pickup_time", "fare",
                           F.to_date("pickup_time").alias("day"))
    f = t.factors.select("city", "day", F.col("weather").alias("factor_weather"), "temperature_c", "is_holiday",
                         "event_name", "competitor_price_index")
    return trips.join(f, ["city", "day"], "left").select(
        "trip_id", "user_id", "city", "pickup_time", "fare", "day", "factor_weather", "temperature_c", "is_holiday",
        "event_name", "competitor_price_index")


TRIPS_WITH_EXTERNAL_FACTORS_SQL = """WITH ct AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) AS rn FROM trips) WHERE rn = 1),
f AS (SELECT DISTINCT ON (city, day) * FROM external_factors),
t AS (SELECT trip_id, user_id, """ + CLEAN_CITY_SQL.format(c="city") + """ AS city, pickup_time, fare, CAST(pickup_time AS DATE) AS day FROM ct)
SELECT t.trip_id, t.user_id, t.city, t.pickup_time, t.fare, t.day, f.weather AS factor_weather, f.temperature_c,
  f.is_holiday, f.event_name, f.competitor_price_index
FROM t LEFT JOIN f ON f.city = t.city AND f.day = t.day"""


def daily_city_demand_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and riders per city and day beside that day's external factors, days without trips included."""
    t = Tables(spark, data_dir)
    trips = t.trips.where(F.col("pickup_time").isNotNull() & F.col("city").isNotNull())
    daily = (trips.groupBy(clean_city("city").alias("city"), F.to_date("pickup_time").alias("day"))
             .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare").alias("revenue"),
                  F.count_distinct("user_id").alias("riders")))
    f = t.factors.select("city", "day", "is_holiday", F.col("weather").alias("factor_weather"), "temperature_c",
                         "competitor_price_index")
    return (daily.join(f, ["city", "day"], "full")
            .select("city", "day", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                    F.coalesce("riders", F.lit(0)).cast("bigint").alias("riders"),
                    "is_holiday", "factor_weather", "temperature_c", "competitor_price_index"))


DAILY_CITY_DEMAND_FACTORS_SQL = """WITH ct AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) AS rn FROM trips) WHERE rn = 1),
f AS (SELECT DISTINCT ON (city, day) * FROM external_factors),
d AS (SELECT """ + CLEAN_CITY_SQL.format(c="city") + """ AS city, CAST(pickup_time AS DATE) AS day, count(*) AS trips,
        sum(fare) AS revenue, count(DISTINCT user_id) AS riders
      FROM ct WHERE pickup_time IS NOT NULL AND city IS NOT NULL GROUP BY ALL)
SELECT coalesce(d.city, f.city) AS city, coalesce(d.day, f.day) AS day, coalesce(trips, 0) AS trips,
  coalesce(revenue, 0) AS revenue, coalesce(riders, 0) AS riders, f.is_holiday, f.weather AS factor_weather,
  f.temperature_c, f.competitor_price_index
FROM d FULL JOIN f ON d.city = f.city AND d.day = f.day"""


def clean_and_impute_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rider registry deduplicated, impossible values nulled and gaps filled by median or mode."""
    return rd.clean_and_impute(Tables(spark, data_dir).riders)


CLEAN_AND_IMPUTE_RIDERS_SQL = """WITH r AS (SELECT DISTINCT ON (user_id) * FROM riders),
c AS (SELECT user_id, signup_date, loyalty_status, city,
        CASE WHEN NOT isnan(age) AND age BETWEEN 16 AND 100 THEN age END AS age,
        CASE WHEN NOT isnan(avg_rating_given) AND avg_rating_given BETWEEN 1 AND 5 THEN avg_rating_given END AS avg_rating_given,
        CASE WHEN NOT isnan(churn_prob) AND churn_prob BETWEEN 0 AND 1 THEN churn_prob END AS churn_prob, referred_by FROM r),
m AS (SELECT quantile_cont(age, 0.5) AS ma, quantile_cont(avg_rating_given, 0.5) AS mr, quantile_cont(churn_prob, 0.5) AS mc,
        (SELECT city FROM c WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city LIMIT 1) AS mcity,
        (SELECT loyalty_status FROM c WHERE loyalty_status IS NOT NULL GROUP BY loyalty_status ORDER BY count(*) DESC, loyalty_status LIMIT 1) AS ml
      FROM c)
SELECT user_id, signup_date, coalesce(loyalty_status, ml) AS loyalty_status, coalesce(city, mcity) AS city,
  coalesce(age, ma) AS age, coalesce(avg_rating_given, mr) AS avg_rating_given, coalesce(churn_prob, mc) AS churn_prob,
  referred_by,
  CAST((loyalty_status IS NULL)::INT + (city IS NULL)::INT + (age IS NULL)::INT + (avg_rating_given IS NULL)::INT
       + (churn_prob IS NULL)::INT AS INT) AS was_imputed
FROM c, m"""


def converted_rider_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders with a converted session, and whether each appears in trips and in the rider registry."""
    from ridescope.operators.joins import flag_absent
    t = Tables(spark, data_dir)
    conv = t.raw("sessions").where((F.col("converted") == 1) & F.col("rider_id").isNotNull()).select("rider_id").distinct()
    out = flag_absent(conv, t.raw("trips"), "rider_id", "user_id", "_no_trip")
    out = flag_absent(out, t.raw("riders"), "rider_id", "user_id", "_no_rider")
    return out.select("rider_id", (1 - F.col("_no_trip")).cast("int").alias("in_trips"),
                      (1 - F.col("_no_rider")).cast("int").alias("in_riders"))


CONVERTED_RIDER_COVERAGE_SQL = """
SELECT rider_id, CAST(rider_id IN (SELECT user_id FROM trips WHERE user_id IS NOT NULL) AS INT) AS in_trips,
  CAST(rider_id IN (SELECT user_id FROM riders) AS INT) AS in_riders
FROM (SELECT DISTINCT rider_id FROM sessions WHERE converted = 1 AND rider_id IS NOT NULL)"""


def referral_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rider: root of its referral chain, depth below it, direct referrals and whole downline."""
    return rd.referral_depth(Tables(spark, data_dir).riders)


def rider_referral_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referral networks with their cycles: network, place on its cycle and full downline of each rider, after all changes of referrer."""
    t = Tables(spark, data_dir)
    return rd.referral_components(rd.current_referrers(t.riders, t.raw("referral_changes")))


def approx_fare_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile fare per clean trip city (mergeable sketches)."""
    t = Tables(spark, data_dir).trips.where(F.col("fare").isNotNull() & F.col("city").isNotNull())
    q = F.percentile_approx("fare", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    return (t.groupBy(clean_city("city").alias("city")).agg(F.count("fare").alias("n"), q.alias("q"))
            .select("city", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_distinct_riders(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct riders taking trips per clean city and calendar month (HyperLogLog++)."""
    t = Tables(spark, data_dir).raw("trips").where(
        F.col("user_id").isNotNull() & F.col("pickup_time").isNotNull() & F.col("city").isNotNull())
    return (t.groupBy(clean_city("city").alias("city"), F.trunc(F.to_date("pickup_time"), "month").alias("month"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("riders")))
