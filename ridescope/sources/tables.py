"""Declared schemas and readers for the six ride-hailing tables.

Tables are read from one folder holding ``<name>.parquet``; ``csv_exports`` loads their CSV exports. The
schemas below are the landed layout: ids are bigint, times are UTC timestamps, session start times
and promotion dates arrive as text and are parsed by the jobs that need them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RIDERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("signup_date", T.TimestampType()),
    T.StructField("loyalty_status", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("avg_rating_given", T.DoubleType()),
    T.StructField("churn_prob", T.DoubleType()),
    T.StructField("referred_by", T.LongType()),
])

DRIVERS = T.StructType([
    T.StructField("driver_id", T.LongType()),
    T.StructField("signup_date", T.TimestampType()),
    T.StructField("last_active", T.TimestampType()),
    T.StructField("vehicle_type", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("acceptance_rate", T.DoubleType()),
])

TRIPS = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("pickup_time", T.TimestampType()),
    T.StructField("dropoff_time", T.TimestampType()),
    T.StructField("fare", T.DoubleType()),
    T.StructField("surge_multiplier", T.DoubleType()),
    T.StructField("tip", T.DoubleType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("weather", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("pickup_lat", T.DoubleType()),
    T.StructField("pickup_lng", T.DoubleType()),
    T.StructField("dropoff_lat", T.DoubleType()),
    T.StructField("dropoff_lng", T.DoubleType()),
    T.StructField("loyalty_status", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

SESSIONS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("rider_id", T.LongType()),
    T.StructField("session_time", T.StringType()),
    T.StructField("time_on_app", T.DoubleType()),
    T.StructField("pages_visited", T.LongType()),
    T.StructField("converted", T.IntegerType()),
    T.StructField("city", T.StringType()),
    T.StructField("loyalty_status", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

PROMOTIONS = T.StructType([
    T.StructField("promo_id", T.StringType()),
    T.StructField("promo_name", T.StringType()),
    T.StructField("promo_type", T.StringType()),
    T.StructField("promo_value", T.DoubleType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("target_segment", T.StringType()),
    T.StructField("city_scope", T.StringType()),
    T.StructField("ab_test_groups", T.StringType()),
    T.StructField("test_allocation", T.StringType()),
    T.StructField("success_metric", T.StringType()),
])

EXTERNAL_FACTORS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("weather", T.StringType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("is_holiday", T.BooleanType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("competitor_price_index", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "riders": RIDERS,
    "drivers": DRIVERS,
    "trips": TRIPS,
    "sessions": SESSIONS,
    "promotions": PROMOTIONS,
    "external_factors": EXTERNAL_FACTORS,
}

RIDE_TABLES = tuple(SCHEMAS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<data_dir>/<name>.parquet`` as stored."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
