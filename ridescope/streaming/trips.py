"""Streaming jobs over landed trips: current versions, per-rider aggregates, city-hour demand, idle alerts.

Trips land in arrival order, with re-deliveries (same ``loaded_at``) and later corrections.
Each job appends the micro-batch's rows to a batch-partitioned log, idempotently, and derives its
table from the log with the same rule as the batch jobs: the row with the latest ``loaded_at`` per
``trip_id`` is current. Results therefore do not depend on batch boundaries or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridescope.functions.exprs import MICROS_PER_DAY, clean_city
from ridescope.operators.current import current_trips
from ridescope.operators.features import trip_aggregates
from ridescope.sources.tables import TRIPS
from ridescope.streaming.common import committed_versions, read_batches, read_landing, run_batches, write_batch


def _versions(work_dir: str) -> str:
    return f"{work_dir}/trip_versions"


def maintain_current_trips(spark: SparkSession, landing: str, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Merge arriving trip batches into one current row per trip; returns the current-trips table.

    Each micro-batch is reduced to its own latest version per trip and appended to the version
    log; the current table is rebuilt from the log (latest ``loaded_at`` wins) and written.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(current_trips(batch), _versions(work_dir), batch_id)

    stream = read_landing(spark, landing, TRIPS, files_per_batch)
    run_batches(spark, stream, merge, f"{work_dir}/checkpoints/current_trips")
    current = current_trips(read_batches(spark, _versions(work_dir), TRIPS).drop("batch"))
    current.write.mode("overwrite").parquet(f"{work_dir}/current_trips")
    return spark.read.parquet(f"{work_dir}/current_trips")


def incremental_rider_aggregates(spark: SparkSession, landing: str, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Keep per-rider trip aggregates current as trip batches land; returns the rider table.

    For every batch, only riders touched by it are recomputed from their current trip versions;
    every other rider's row is carried over. A batch touches the riders of all versions of its trips,
    so a correction that moves a trip to another rider, or to none, refreshes the one that loses it.
    Each batch writes a new version of the rider table, so a replayed batch rewrites the same version.
    """
    riders_dir = f"{work_dir}/rider_aggregates"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(current_trips(batch), _versions(work_dir), batch_id)
        log = read_batches(spark, _versions(work_dir), TRIPS).where(F.col("batch") <= batch_id).drop("batch")
        touched = (log.join(batch.select("trip_id").distinct(), "trip_id", "left_semi")
                   .select("user_id").where(F.col("user_id").isNotNull()).distinct())
        fresh = trip_aggregates(current_trips(log).join(touched, "user_id", "left_semi"))
        fresh = fresh.select("user_id", "total_trips", "total_spent", "total_tip", "first_trip", "last_trip")
        prev = _latest_version(spark, riders_dir, before=batch_id)
        table = fresh if prev is None else prev.join(touched, "user_id", "left_anti").unionByName(fresh)
        table.write.mode("overwrite").parquet(f"{riders_dir}/v={batch_id}")

    stream = read_landing(spark, landing, TRIPS, files_per_batch)
    run_batches(spark, stream, upsert, f"{work_dir}/checkpoints/rider_aggregates")
    return _latest_version(spark, riders_dir)


def _latest_version(spark: SparkSession, path: str, before: int | None = None):
    """The newest complete ``v=<batch>`` version of a versioned table (listed through Hadoop's FileSystem)."""
    versions = [v for v in committed_versions(spark, path) if before is None or v < before]
    return spark.read.parquet(f"{path}/v={versions[-1]}") if versions else None


def city_hour_trips(spark: SparkSession, landing: str, work_dir: str, late_hours: int = 72, files_per_batch: int = 1) -> DataFrame:
    """Trips and revenue per clean city and pickup hour, counting only rows that land on time.

    A row is late when it lands more than ``late_hours`` after pickup; late rows go to the
    ``late_trips`` side table. Each trip counts once per (city, hour) and contributes the fare of
    its latest on-time version there. A trip corrected to another hour or city counts in both.
    """
    late_dir, ontime_dir = f"{work_dir}/late_trips", f"{work_dir}/ontime_trips"

    def split(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("pickup_time").isNotNull() & F.col("city").isNotNull())
        late = F.unix_micros("loaded_at") > F.unix_micros("pickup_time") + F.lit(late_hours * 3_600_000_000)
        write_batch(rows.where(late), late_dir, batch_id)
        write_batch(rows.where(~late), ontime_dir, batch_id)

    stream = read_landing(spark, landing, TRIPS, files_per_batch)
    run_batches(spark, stream, split, f"{work_dir}/checkpoints/city_hour_trips")
    place = ["city", "window_start"]
    versions = (read_batches(spark, ontime_dir, TRIPS).withColumn("city", clean_city("city")).withColumn("window_start", F.date_trunc("hour", "pickup_time"))
                .groupBy(*place, "trip_id").agg(F.max(F.struct("loaded_at", "fare"))["fare"].alias("fare")))
    return (versions.groupBy(*place)
            .agg(F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum("fare"), F.lit(0.0)).alias("revenue")))


def idle_spells(trips: DataFrame, days: int = 30) -> DataFrame:
    """Idle spells of riders: a pickup followed by more than ``days`` x 24 h without a trip.

    Only a day's last pickup can start a spell (any later pickup that day is under a day away),
    and the next pickup after it is the first pickup of the rider's next active day. So the
    per-rider window runs over rider-days, never over one rider's raw trips.
    """
    ref = trips.agg(F.max("pickup_time")).scalar()
    t = trips.where(F.col("user_id").isNotNull() & F.col("pickup_time").isNotNull())
    daily = t.groupBy("user_id", F.to_date("pickup_time").alias("d")).agg(
        F.min("pickup_time").alias("first_p"), F.max("pickup_time").alias("last_p"))
    w = Window.partitionBy("user_id").orderBy("d")
    daily = daily.withColumn("next_p", F.lead("first_p").over(w))
    span = F.lit(days * MICROS_PER_DAY)
    gap_ok = F.col("next_p").isNull() | (F.unix_micros("next_p") - F.unix_micros("last_p") > span)
    alert = F.timestamp_micros(F.unix_micros("last_p") + span)
    return (daily.where(gap_ok).select("user_id", F.col("last_p").alias("idle_from"), alert.alias("alert_time"),
                                       F.col("next_p").alias("returned_at"))
            .where(F.col("alert_time") <= ref))


def idle_rider_alerts(spark: SparkSession, landing: str, work_dir: str, days: int = 30, files_per_batch: int = 1) -> DataFrame:
    """Stateful alerts when a rider passes ``days`` without a trip; each spell is alerted once.

    After every batch every rider whose time has run out by then is alerted, also riders without a
    trip in the batch: those who stopped riding have none. Spells not alerted before are appended to the
    ``idle_alerts`` table (the batch's output partition is replaced on replay, so restarts alert nothing
    twice). The returned table is the final set of spells over all landed trips.
    """
    alerts_dir = f"{work_dir}/idle_alerts"

    def step(batch: DataFrame, batch_id: int) -> None:
        write_batch(current_trips(batch), _versions(work_dir), batch_id)
        log = current_trips(read_batches(spark, _versions(work_dir), TRIPS).where(F.col("batch") <= batch_id).drop("batch"))
        spells = idle_spells(log, days).select("user_id", "idle_from", "alert_time")
        if committed_versions(spark, alerts_dir, "batch", before=batch_id):
            seen = read_batches(spark, alerts_dir).where(F.col("batch") < batch_id).select("user_id", "idle_from")
            spells = spells.join(seen, ["user_id", "idle_from"], "left_anti")
        write_batch(spells, alerts_dir, batch_id)

    stream = read_landing(spark, landing, TRIPS, files_per_batch)
    run_batches(spark, stream, step, f"{work_dir}/checkpoints/idle_alerts")
    all_trips = current_trips(read_batches(spark, _versions(work_dir), TRIPS).drop("batch"))
    return idle_spells(all_trips, days)
