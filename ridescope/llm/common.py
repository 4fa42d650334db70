"""What the corpus jobs share: session settings, cutting lineage, and Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import ridescope
from ridescope.session import checkpoint_dir, configure

#: Texts vary from a word to many megabytes, so Python workers get batches by size, not by row count alone.
BATCH_BYTES = 16 << 20
BATCH_ROWS = 2000


def prepare(spark: SparkSession) -> SparkSession:
    """Settings the corpus jobs rely on: UTC, adaptive plans, small Arrow batches, a shared checkpoint folder."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
    # Python workers import this package too, wherever the driver was started.
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(ridescope.__file__).resolve().parents[1]))
    return spark


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply `work`, from a batch to the columns of the result, to each Arrow batch of each partition."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = work(batch)
                yield pa.RecordBatch.from_arrays([columns[name] for name in names], names)

    return df.mapInArrow(run, schema)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table of a data folder."""
    return prepare(spark).read.parquet(f"{data_dir}/documents.parquet")


def only(df: DataFrame, *columns: str) -> DataFrame:
    """The named columns alone, so that no other column of the input can clash with a working column."""
    return df.select(*[F.col(f"`{c}`") for c in columns])
