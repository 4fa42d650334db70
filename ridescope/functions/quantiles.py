"""Exact quantiles of very long columns without holding a column in one task.

A mergeable sketch first gives two values that surely enclose each quantile. Values below are only counted, and the
same is done again to what lies between, until that is short enough to be put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridescope.session import cut_lineage

#: Rows that may lie around a quantile when they are put in order.
FEW = 100_000
#: The sketch's rank is off by one part in this many at most.
ACCURACY = 10_000


def exact_quantiles(values: DataFrame, keys: list[str], shares, few: int = FEW, accuracy: int = ACCURACY) -> DataFrame:
    """Per group the quantiles of ``value`` at ``shares``, as an array ``quantiles``, interpolated between neighbours.

    ``values`` holds the keys and a double ``value`` without nulls. Groups are meant to be few, such as the columns of a table;
    their rows can be any number. The quantile at share p lies at position p * (n - 1), counted from 0.
    """
    sizes = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
    wanted = F.explode(F.array(*[F.struct(F.lit(i).alias("place"), F.lit(float(p)).alias("share")) for i, p in enumerate(shares)]))
    # ``first`` is the rank of the lower neighbour; the upper one is the next, if there is one.
    around = (sizes.withColumn("wanted", wanted).select(*keys, "wanted.*", "n", "low", "high", F.lit(0).cast("bigint").alias("below"), F.col("n").alias("inside"), F.col("n").alias("between"))
              .withColumn("position", F.col("share") * (F.col("n") - 1)).withColumn("first", F.floor("position")))
    around = cut_lineage(around)
    step = 2.0 / accuracy
    # Copies of the two ends don't count: they are one row each when values are put in order.
    long = F.col("between") > few
    while not around.where(long).isEmpty():
        within = values.join(F.broadcast(around.where(long)), keys).where("value between low and high")
        # What the sketch is asked for depends on the group, so it gives a grid of ranks around which the bracket is chosen.
        grid = [i / 64 for i in range(65)]
        marks = within.groupBy(*keys, "place").agg(F.percentile_approx("value", F.array(*map(F.lit, grid)), accuracy).alias("marks"))
        at = (F.col("first") - F.col("below")) / F.col("inside")
        over = (F.col("first") + 2 - F.col("below")) / F.col("inside")
        narrowed = (around.where(long).join(marks, [*keys, "place"])
                    .withColumn("new_low", F.when(at - step > 0, F.get("marks", F.floor((at - step) * 64).cast("int"))).otherwise(F.col("low")))
                    .withColumn("new_high", F.when(over + step < 1, F.get("marks", F.ceil((over + step) * 64).cast("int"))).otherwise(F.col("high"))))
        narrowed = cut_lineage(narrowed.select(*keys, "place", "new_low", "new_high"))
        counts = (values.join(F.broadcast(narrowed), keys).groupBy(*keys, "place")
                  .agg(F.count_if(F.col("value") < F.col("new_low")).alias("new_below"), F.count_if(F.expr("value between new_low and new_high")).alias("new_inside"),
                       F.count_if(F.expr("value > new_low and value < new_high")).alias("new_between")))
        around = cut_lineage(around.join(narrowed.join(counts, [*keys, "place"]), [*keys, "place"], "left")
                             .select(*keys, "place", "share", "n", F.coalesce("new_low", "low").alias("low"), F.coalesce("new_high", "high").alias("high"),
                                     F.coalesce("new_below", "below").alias("below"), F.coalesce("new_inside", "inside").alias("inside"),
                                     F.coalesce("new_between", "between").alias("between"), "position", "first"))
    near = values.join(F.broadcast(around), keys).where("value between low and high").groupBy(*keys, "place", "position", "first", "below", "value").agg(F.count(F.lit(1)).alias("c"))
    upto = F.col("below") + F.sum("c").over(Window.partitionBy(*keys, "place").orderBy("value"))
    lower, upper = (F.min(F.when(F.col("upto") > F.col("first") + i, F.col("value"))) for i in (0, 1))
    found = (near.withColumn("upto", upto).groupBy(*keys, "place", "position", "first").agg(lower.alias("lower"), upper.alias("upper"))
             .withColumn("part", F.col("position") - F.col("first"))
             .withColumn("quantile", F.when((F.col("part") == 0) | F.col("upper").isNull(), F.col("lower"))
                         .otherwise((1 - F.col("part")) * F.col("lower") + F.col("part") * F.col("upper"))))
    return found.groupBy(*keys).agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "quantile"))), lambda x: x["quantile"]).alias("quantiles"))
