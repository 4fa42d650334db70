"""Session settings and shared storage locations.

Every job runs with the session time zone pinned to UTC, because all ride times are UTC and
hours, days and months must not shift with the machine's zone. Jobs that write tables or cut
lineage use the shared folder named by ``spark.checkpoint.dir``; it is read from the session and
never invented by library code.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "ridescope.output.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on (UTC wall clock, adaptive execution)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, as configured on the session."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for checkpoints and tables")
    return path.rstrip("/")


def output_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs write: ``ridescope.output.dir`` or a folder under the checkpoint dir."""
    path = spark.conf.get(OUTPUT_DIR_CONF, None)
    if path:
        return path.rstrip("/")
    return checkpoint_dir(spark) + "/ridescope-tables"


def table_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Location of a table or model made from one data folder; other folders have their own."""
    return f"{output_dir(spark)}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write `df` to a table in the checkpoint folder and go on from there, for rows that are used again or grow in a loop.

    Unlike a checkpoint, a table starts with no inherited estimates: those multiply with each join, so in a
    loop they grow until planning takes longer than the work. The files are neither compressed nor encoded by
    dictionary, so their size, by which Spark chooses broadcasts, is that of the rows in memory.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/tables/{uuid.uuid4().hex}"
    df.write.option("compression", "none").option("parquet.enable.dictionary", "false").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
