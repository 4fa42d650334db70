"""Named streaming and ingest jobs over landing folders.

The stream jobs read a landing folder of Parquet files (as the trip and session services drop
them) and keep checkpoints and state under a work folder; both are arguments. Where a delivery
lands as several files, `files_per_batch` keeps it in one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.plans.common import Tables
from ridescope.plans.modeling import load_logistic
from ridescope.session import table_path
from ridescope.sources.ingest import ingest
from ridescope.streaming import scoring, sessions, trips

TRIP_COLUMNS_SHOWN = ["trip_id", "user_id", "pickup_time", "fare", "tip", "loaded_at"]


def ingest_ride_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the six raw ride tables with declared schemas, parse text times to UTC, write typed tables, report counts."""
    Tables(spark, data_dir)
    return ingest(spark, data_dir, out_dir or table_path(spark, "typed", data_dir))


INGEST_RIDE_TABLES_SQL = r"""
SELECT 'riders' AS table_name, count(*) AS rows, 8 AS columns, CAST(0 AS BIGINT) AS unparsed_times FROM riders
UNION ALL SELECT 'drivers', count(*), 7, 0 FROM drivers
UNION ALL SELECT 'trips', count(*), 17, 0 FROM trips
UNION ALL SELECT 'sessions', count(*), 9,
  count(*) FILTER (WHERE session_time IS NOT NULL AND (NOT regexp_matches(session_time, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
    OR try_cast(CASE WHEN regexp_matches(session_time, '(Z|[+-]\d{2}:\d{2})$') THEN session_time ELSE session_time || 'Z' END AS TIMESTAMPTZ) IS NULL))
FROM sessions
UNION ALL SELECT 'promotions', count(*), 11,
  count(*) FILTER (WHERE start_date IS NOT NULL AND (NOT regexp_matches(start_date, '^\d{4}-\d{2}-\d{2}$') OR try_cast(start_date AS DATE) IS NULL))
  + count(*) FILTER (WHERE end_date IS NOT NULL AND (NOT regexp_matches(end_date, '^\d{4}-\d{2}-\d{2}$') OR try_cast(end_date AS DATE) IS NULL))
FROM promotions
UNION ALL SELECT 'external_factors', count(*), 7, 0 FROM external_factors"""


def current_trip_table(spark: SparkSession, landing: str, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The trips table kept at one current row per trip as batches land (all trip columns)."""
    cur = trips.maintain_current_trips(spark, landing, work_dir, files_per_batch=files_per_batch)
    return cur.select(*TRIP_COLUMNS_SHOWN, *[c for c in cur.columns if c not in TRIP_COLUMNS_SHOWN])


def incremental_rider_table(spark: SparkSession, landing: str, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Per-rider trip aggregates kept current day by day as trips and corrections land."""
    return trips.incremental_rider_aggregates(spark, landing, work_dir, files_per_batch=files_per_batch)


def city_hour_trip_stream(spark: SparkSession, landing: str, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Streaming trips and revenue per city and pickup hour, rows landing over 72 h late set aside."""
    return trips.city_hour_trips(spark, landing, work_dir, files_per_batch=files_per_batch)


def session_conversion_stream(spark: SparkSession, landing: str, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Streaming daily sessions and conversions per city, deduplicated, unparseable times quarantined."""
    return sessions.session_conversion_stream(spark, landing, work_dir, files_per_batch=files_per_batch)


def idle_alert_stream(spark: SparkSession, landing: str, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stateful idle-rider alerts; returns the spells over everything landed."""
    return trips.idle_rider_alerts(spark, landing, work_dir, files_per_batch=files_per_batch)


def churn_scoring_stream(spark: SparkSession, data_dir: str, landing: str, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Score arriving churn feature rows with the saved logistic model (trained from ``data_dir`` if absent)."""
    model = load_logistic(spark, data_dir)
    schema = spark.read.parquet(landing).schema
    return scoring.score_stream(spark, model, landing, schema, work_dir, files_per_batch)
