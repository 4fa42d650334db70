"""Shared pieces of the streaming jobs: file sources, idempotent batch writes and run control.

Sources are folders of Parquet files that land over time. Every job keeps a checkpoint under its
work folder, so a restart resumes after the last committed micro-batch. Batch outputs are written
to a partition named by the batch id with overwrite, so a batch replayed after a failure replaces
its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_landing(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream over the Parquet files of a landing folder, oldest first, a few files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", False).parquet(path))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch=<id>``, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All committed batch partitions of a batch-written table (with a ``batch`` column)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(schema.fields + [T.StructField("batch", T.LongType())]))
    return reader.option("basePath", path).parquet(path)


def run_batches(spark: SparkSession, stream: DataFrame, step, checkpoint: str) -> None:
    """Hand every micro-batch of a landing stream with its id to ``step``, until all that has landed is done.

    Spark plans a stream's own rows with a fixed number of shuffle partitions, so small batches would end in many tiny
    tasks and files. The batch is therefore written down first and read as a table, which adaptive execution fits to its size.
    """
    def as_table(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{checkpoint}-batches", batch_id)
        step(spark.read.schema(batch.schema).parquet(f"{checkpoint}-batches/batch={batch_id}"), batch_id)

    run_to_end(stream.writeStream.foreachBatch(as_table), checkpoint)


def run_to_end(writer, checkpoint: str) -> None:
    """Run a stream over everything that has landed, then stop (``availableNow`` trigger)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def committed_versions(spark: SparkSession, path: str, name: str = "v", before: int | None = None) -> list[int]:
    """The numbers of the complete ``<name>=<number>`` folders of a table, those below ``before`` if given."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        folder = status.getPath().getName()
        if folder.startswith(f"{name}=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(folder[len(name) + 1:]))
    return sorted(v for v in out if before is None or v < before)
