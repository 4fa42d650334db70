"""Global ranking without funnelling all rows through one task.

``Window.orderBy(...)`` with no partition sorts every row in a single task. Instead, rows are
range-partitioned on the full ordering key (Spark samples the composite key, so a heavy tie on
the first column is still split by the tie-breaker), numbered inside each partition, and shifted
by the row counts of the partitions before them -- a table with one row per partition. The
partitioned rows are written to the checkpoint folder first: range borders come from a sample, so
counting and numbering must read the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridescope.session import cut_lineage


def global_row_number(df: DataFrame, order: list[Column], partitions: int | None = None, name: str = "rank") -> DataFrame:
    """Add a 1-based row number over the whole DataFrame in ``order`` (which must be a total order)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parted = cut_lineage(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()))
    local = parted.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = parted.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_off", F.coalesce(
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_rn")).cast("int")).drop("_pid", "_rn", "_off"))
