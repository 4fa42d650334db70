"""Streaming daily sessions and conversions per city from the raw session log.

A session counts once however often and however late it lands: the sessions seen so far are a table with
their load times. Copies of a session are identical rows, so a batch only looks at the span of its own load times.
Rows whose start time does not parse go to a quarantine table with their raw text. Each batch writes its
own counts, and the result adds them up, so a replayed batch replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridescope.functions.exprs import parse_utc_text
from ridescope.sources.tables import SESSIONS
from ridescope.streaming.common import committed_versions, read_batches, read_landing, run_batches, write_batch

SEEN = T.StructType([f for f in SESSIONS if f.name in ("session_id", "session_time", "city", "converted", "loaded_at")])


def session_conversion_stream(spark: SparkSession, landing: str, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Run the stream to the end of the landed files and return the (city, day) table."""
    seen_dir, quarantine_dir, counts_dir = (f"{work_dir}/{name}" for name in ("sessions_seen", "session_quarantine", "session_counts"))

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["session_id"])
        if committed_versions(spark, seen_dir, "batch", before=batch_id):
            first, last = batch.agg(F.min("loaded_at"), F.max("loaded_at")).first()
            seen = read_batches(spark, seen_dir, SEEN).where((F.col("batch") < batch_id) & F.col("loaded_at").between(first, last))
            rows = rows.join(seen.select("session_id", "loaded_at"), ["session_id", "loaded_at"], "left_anti")
        write_batch(rows.select(SEEN.names), seen_dir, batch_id)
        rows = spark.read.schema(SEEN).parquet(f"{seen_dir}/batch={batch_id}").withColumn("start", parse_utc_text("session_time"))
        write_batch(rows.where(F.col("start").isNull()).select("session_id", "session_time", "loaded_at"), quarantine_dir, batch_id)
        counts = (rows.where(F.col("start").isNotNull()).groupBy("city", F.to_date("start").alias("day"))
                  .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("converted") == 1).alias("conversions")))
        write_batch(counts, counts_dir, batch_id)

    run_batches(spark, read_landing(spark, landing, SESSIONS, files_per_batch), step, f"{work_dir}/checkpoints/session_conversion")
    return (read_batches(spark, counts_dir).groupBy("city", "day")
            .agg(F.sum("sessions").alias("sessions"), F.sum("conversions").alias("conversions"))
            .withColumn("conversion_rate", F.col("conversions") / F.col("sessions")))
