"""Distributions: equal-width histograms, integer histograms, kernel density, grouped means, bootstrap.

Bin edges follow ``edge_i = lo + i * (hi - lo) / bins`` in double arithmetic; a value x goes to the
bin i with edge_i <= x < edge_(i+1), and x = hi to the last bin. The index from the division is
corrected against those exact edges, so values lying on an edge land where the edge formula says.
Per-column statistics (min, max, counts) are one small row per column and are broadcast back.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _edge(lo, hi, i, bins):
    return lo + i * (hi - lo) / F.lit(float(bins))


def bin_index(x, lo, hi, bins: int):
    """Bin of x over [lo, hi] with the edge rule above (assumes lo < hi)."""
    raw = F.floor((x - lo) / ((hi - lo) / F.lit(float(bins)))).cast("int")
    raw = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    down = F.when((raw > 0) & (x < _edge(lo, hi, raw, bins)), raw - 1).otherwise(raw)
    up = F.when((down < bins - 1) & (x >= _edge(lo, hi, down + 1, bins)), down + 1).otherwise(down)
    return F.when(x >= hi, F.lit(bins - 1)).otherwise(up)


def histogram(long: DataFrame, keys, bins: int = 20, by: str | None = None, by_levels=(0, 1)) -> DataFrame:
    """Equal-width histogram per group of ``keys`` over long rows with a ``value`` column.

    ``by`` splits the counts (e.g. conversion outcome, levels ``by_levels``) while the edges stay
    shared per key group.
    Every bin appears, empty ones with n = 0; a constant column spans [v - 0.5, v + 0.5].
    """
    keys = list(keys)
    by = [by] if by else []
    stats = (long.groupBy(*keys).agg(F.min("value").alias("_mn"), F.max("value").alias("_mx"))
             .withColumn("lo", F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")))
             .withColumn("hi", F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")))
             .drop("_mn", "_mx"))
    counted = (long.join(F.broadcast(stats), keys)
               .withColumn("bin", bin_index(F.col("value"), F.col("lo"), F.col("hi"), bins))
               .groupBy(*keys, *by, "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = stats.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    if by:
        grid = grid.withColumn(by[0], F.explode(F.array(*[F.lit(v) for v in by_levels])))
    out = grid.join(counted, keys + by + ["bin"], "left")
    return out.select(*keys, *by, F.col("bin").cast("int").alias("bin"),
                      _edge(F.col("lo"), F.col("hi"), F.col("bin"), bins).alias("bin_low"),
                      _edge(F.col("lo"), F.col("hi"), F.col("bin") + 1, bins).alias("bin_high"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def discrete_histogram(df: DataFrame, col: str, by: str) -> DataFrame:
    """Counts per (by, integer value) for every integer from min to max and both outcomes 0 and 1."""
    kept = df.where(F.col(col).isNotNull() & F.col(by).isNotNull())
    counts = kept.groupBy(by, col).agg(F.count(F.lit(1)).alias("n"))
    bounds = kept.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    grid = (bounds.select(F.explode(F.sequence("lo", "hi")).alias(col))
            .withColumn(by, F.explode(F.array(F.lit(0), F.lit(1)))))
    return (grid.join(counts, [by, col], "left")
            .select(F.col(by).cast("int").alias(by), F.col(col).cast("bigint").alias(col),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def kernel_density(df: DataFrame, col: str, by: str, points: int = 200, width=None) -> DataFrame:
    """Gaussian kernel density per class on ``points`` grid points over the class range.

    Bandwidth h = s * n^(-1/5) (s the sample deviation). Equal values are grouped first, so
    the work grows with the distinct values. ``width`` scales density to counts.
    """
    kept = df.where(F.col(col).isNotNull() & F.col(by).isNotNull())
    stats = (kept.groupBy(by).agg(F.count(F.lit(1)).alias("nc"), F.stddev_samp(col).alias("sd"),
                                  F.min(col).alias("gmin"), F.max(col).alias("gmax"))
             .where((F.col("nc") >= 2) & (F.col("sd") > 0))
             .withColumn("h", F.col("sd") * F.pow(F.col("nc").cast("double"), F.lit(-0.2)))
             .withColumn("step", (F.col("gmax") - F.col("gmin")) / F.lit(float(points - 1))))
    values = kept.groupBy(by, F.col(col).alias("x")).agg(F.count(F.lit(1)).alias("cnt"))
    contrib = (values.join(F.broadcast(stats), by)
               .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
               .withColumn("g", F.col("gmin") + F.col("point") * F.col("step"))
               .withColumn("k", F.col("cnt") * F.exp(-F.pow((F.col("g") - F.col("x")) / F.col("h"), 2) / 2)))
    sums = contrib.groupBy(by, "point").agg(F.sum("k").alias("ksum"))
    grid = stats.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    out = (grid.join(sums, [by, "point"], "left")
           .withColumn("x", F.col("gmin") + F.col("point") * F.col("step"))
           .withColumn("density", F.coalesce(F.col("ksum"), F.lit(0.0)) /
                       (F.col("nc") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))))
    scale = F.col("density") * F.col("nc") * (width if width is not None else F.lit(1.0))
    return out.select(F.col(by).cast("int").alias(by), F.col("point").cast("int").alias("point"), "x", "density",
                      scale.alias("scaled"))


def grouped_mean(df: DataFrame, keys, col: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(col).alias("mean_value"))


def bootstrap_mean_ci(df: DataFrame, keys, col: str, n_boot: int = 1000, level: float = 0.95,
                      seed: int = 42) -> DataFrame:
    """Percentile-bootstrap interval of the mean per group, from ``n_boot`` resamples with replacement.

    In a resample, a value that occurs c times is drawn a Poisson number of times with mean c, so every distinct value can be
    drawn by itself, in any task, and only sums per group and resample are merged: one pass, for groups of any
    size. Draws depend on the group and the value alone, not on the partitions.
    """
    keys = list(keys)
    values = (df.where(F.col(col).isNotNull()).groupBy(*keys, F.col(col).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
              .withColumn("_g", F.struct(*keys)).withColumn("_seed", F.xxhash64(F.lit(seed), "_g", "_v")))
    sizes = values.groupBy("_g").agg(F.sum("_c").alias("n"), (F.sum(F.col("_v") * F.col("_c")) / F.sum("_c")).alias("mean_value"),
                                     F.min("_v").alias("_low"), F.max("_v").alias("_high"))

    def draw(batches):
        for batch in batches:
            times = np.array([np.random.default_rng(s & (1 << 63) - 1).poisson(c, n_boot) for s, c in zip(batch["_seed"].to_pylist(), batch["_c"].to_pylist())], float).reshape(-1, n_boot)
            sums = times * batch["_v"].to_numpy()[:, None]
            yield pa.RecordBatch.from_arrays([batch["_g"], pa.array(list(times), pa.list_(pa.float64())), pa.array(list(sums), pa.list_(pa.float64()))], ["_g", "times", "sums"])

    kind = values.schema["_g"].dataType.simpleString()
    draws = values.select("_g", "_v", "_c", "_seed").mapInArrow(draw, f"_g {kind}, times array<double>, sums array<double>")
    means = (draws.select("_g", F.posexplode(F.arrays_zip("times", "sums")).alias("_b", "_d")).groupBy("_g", "_b")
             .agg(F.try_divide(F.sum("_d.sums"), F.sum("_d.times")).alias("_m")))
    a = (1 - level) / 2
    ci = means.groupBy("_g").agg(F.percentile("_m", F.array(F.lit(a), F.lit(1 - a))).alias("_ci"))
    # Sums of equal values are rounded; no mean lies outside the values.
    within = [F.least(F.greatest(F.col("_ci")[i], "_low"), "_high") for i in (0, 1)]
    return (sizes.join(ci.withColumnRenamed("_g", "_of"), F.col("_g").eqNullSafe(F.col("_of")))
            .select("_g.*", "n", "mean_value", F.least(F.coalesce(within[0], "mean_value"), "mean_value").alias("ci_low"),
                    F.greatest(F.coalesce(within[1], "mean_value"), "mean_value").alias("ci_high")))
