"""Feature relevance: Pearson correlation with a target and nearest-neighbour mutual information.

Mutual information follows Ross, "Mutual Information between Discrete and Continuous Data Sets"
(PLoS ONE 9(2), 2014), the estimator for a continuous feature and a discrete label, k = 3:

    MI = max(0, psi(N) + mean psi(k) - mean psi(n_class) - mean psi(m))

with r the distance from a row to its k-th nearest neighbour of the same class and m the rows of
any class strictly closer than r (the row itself included; when r = 0, the rows with an equal
value). The estimate is invariant to scaling a feature, so no scaling or noise is applied: this
is the noise-free estimate.

Each feature is one-dimensional, so no pairwise distances are needed. The work is distributed:

1. rows are reduced to counts per (feature, value, class) -- a heavy tie group is one row;
2. each feature's distinct values are cut into range buckets (approximate quantiles); a row
   number inside (feature, class, bucket) plus the bucket's offset gives every value its dense
   position within its class;
3. the k nearest values on each side are fetched by an equi-join on position +/- 1..k;
4. m comes from running point counts in one sort per (feature, bucket), where each row's window
   bounds are inserted as probes; bucket offsets turn the running counts into global counts.

No step holds a whole feature, class or tie group in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridescope.functions.exprs import digamma_int, digamma_value
from ridescope.session import checkpoint_dir, cut_lineage


def target_correlation(df: DataFrame, features, target: str) -> DataFrame:
    """Pearson r of each feature with ``target`` over rows where both are present (not null, not NaN).

    r is null when fewer than two pairs exist or either side is constant.
    """
    def pres(c):
        return F.when(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
    aggs = []
    for i, f in enumerate(features):
        x, y = pres(f), pres(target)
        aggs += [F.regr_count(y, x).alias(f"n{i}"), F.regr_sxy(y, x).alias(f"sxy{i}"),
                 F.regr_sxx(y, x).alias(f"sxx{i}"), F.regr_syy(y, x).alias(f"syy{i}")]
    row = df.agg(*aggs)
    items = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"n{i}").alias("n_pairs"),
                               F.try_divide(F.col(f"sxy{i}"), F.sqrt(F.col(f"sxx{i}") * F.col(f"syy{i}"))).alias("r"))
                      for i, f in enumerate(features)])
    out = row.select(F.inline(items))
    out = out.withColumn("r", F.when((F.col("n_pairs") >= 2) & ~F.isnan("r"), F.col("r")))
    w = Window.orderBy(F.asc_nulls_last("r"), "feature")
    return out.select("feature", "r", F.col("n_pairs").cast("bigint").alias("n_pairs"),
                      F.row_number().over(w).cast("int").alias("rank"))


def value_counts_long(df: DataFrame, features, label: str) -> DataFrame:
    """Counts per (feature, x, y): features zero-filled (null and NaN become 0), null labels dropped."""
    kept = df.where(F.col(label).isNotNull())
    cols = [F.coalesce(F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double")), F.lit(0.0)).alias(f)
            for f in features]
    wide = kept.select(F.col(label).cast("string").alias("y"), *cols)
    long = wide.unpivot(["y"], list(features), "feature", "x")
    return long.groupBy("feature", "x", "y").agg(F.count(F.lit(1)).alias("cnt"))


def one_hot_counts(df: DataFrame, text_cols, label: str) -> DataFrame:
    """Counts per (feature, x, y) of one-hot indicators ``<col>_<value>`` without materialising them.

    Every level of every text column becomes a 0/1 feature (missing is all zeros). Its count at 1
    is the level's count per class; its count at 0 is the class size minus that. Only the label's
    classes (a short list) come back to the driver.
    """
    kept = df.where(F.col(label).isNotNull()).withColumn("y", F.col(label).cast("string"))
    sizes = kept.groupBy("y").agg(F.count(F.lit(1)).alias("n_y"))
    parts = []
    for c in text_cols:
        lv = (kept.where(F.col(c).isNotNull())
              .groupBy(F.concat(F.lit(c + "_"), F.col(c)).alias("feature"), "y").agg(F.count(F.lit(1)).alias("ones")))
        parts.append(lv)
    ones = reduce(lambda a, b: a.unionByName(b), parts)
    classes = [r[0] for r in sizes.select("y").collect()]
    grid = (ones.select("feature").distinct()
            .withColumn("y", F.explode(F.array(*[F.lit(c) for c in classes])))
            .join(F.broadcast(sizes), "y"))
    full = grid.join(ones, ["feature", "y"], "left").withColumn("ones", F.coalesce("ones", F.lit(0)))
    one = full.select("feature", F.lit(1.0).alias("x"), "y", F.col("ones").alias("cnt"))
    zero = full.select("feature", F.lit(0.0).alias("x"), "y", (F.col("n_y") - F.col("ones")).alias("cnt"))
    return one.unionByName(zero).where(F.col("cnt") > 0)


def _bucket(value, bounds):
    return F.size(F.filter(bounds, lambda b: b < value))


def _position_in_bucket(df: DataFrame, part, order_col: str, weight: str | None = None) -> DataFrame:
    """Add a global 1-based running index (or running weight) per ``part`` groups split by ``_bucket``."""
    w_in = Window.partitionBy(*part, "_bucket").orderBy(order_col)
    totals = df.groupBy(*part, "_bucket").agg((F.count(F.lit(1)) if weight is None else F.sum(weight)).alias("_tot"))
    w_off = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(w_off), F.lit(0))).drop("_tot")
    return df.join(F.broadcast(offsets), list(part) + ["_bucket"])


def mutual_information(counts: DataFrame, k: int = 3, buckets: int = 64) -> DataFrame:
    """Ross (2014) nearest-neighbour MI per feature from counts ``(feature, x, y, cnt)``.

    Returns ``(feature, mi, rank)``; rank 1 is the highest MI, ties by feature name.
    """
    spark = counts.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
    # The per-value counts feed several branches; a reliable checkpoint computes them once.
    counts = counts.checkpoint()
    class_n = counts.groupBy("feature", "y").agg(F.sum("cnt").alias("n_c"))
    counts = counts.join(class_n.where(F.col("n_c") >= 2).select("feature", "y"), ["feature", "y"])
    class_n = class_n.where(F.col("n_c") >= 2).withColumn("k_c", F.least(F.lit(k), F.col("n_c") - 1))

    points = counts.groupBy("feature", "x").agg(F.sum("cnt").alias("n_x"))
    fracs = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    # Approximate borders depend on the order in which partial results arrive, so all steps read the same ones from a table.
    bounds = cut_lineage(points.groupBy("feature").agg(F.percentile_approx("x", fracs, 10000).alias("_bounds")))

    # Dense position of every distinct value within its class.
    dc = counts.join(F.broadcast(bounds), "feature").withColumn("_bucket", _bucket(F.col("x"), F.col("_bounds")))
    dc = _position_in_bucket(dc, ["feature", "y"], "x")
    w_in = Window.partitionBy("feature", "y", "_bucket").orderBy("x")
    dc = dc.withColumn("pos", F.col("_off") + F.row_number().over(w_in)).select("feature", "y", "x", "cnt", "pos").checkpoint()

    # The k nearest distinct values on each side, by equi-join on position.
    offs = F.array(*[F.lit(d) for d in list(range(-k, 0)) + list(range(1, k + 1))])
    probes = dc.select("feature", "y", "x", "pos", F.explode(offs).alias("d")).withColumn("npos", F.col("pos") + F.col("d"))
    nb = dc.select("feature", "y", F.col("pos").alias("npos"), F.col("x").alias("nx"), F.col("cnt").alias("ncnt"))
    near = (probes.join(nb, ["feature", "y", "npos"])
            .groupBy("feature", "y", "x")
            .agg(F.collect_list(F.struct(F.abs(F.col("nx") - F.col("x")).alias("dist"), F.col("ncnt").alias("c"),
                                         F.col("nx").alias("nx"))).alias("nbrs")))
    pts = (dc.join(near, ["feature", "y", "x"], "left").join(F.broadcast(class_n), ["feature", "y"])
           .withColumn("nbrs", F.coalesce("nbrs", F.array().cast("array<struct<dist:double,c:bigint,nx:double>>"))))
    own = F.array_repeat(F.lit(0.0), F.least(F.col("cnt") - 1, F.lit(k)).cast("int"))
    expanded = F.concat(own, F.flatten(F.transform("nbrs", lambda s: F.array_repeat(s["dist"], F.least(s["c"], F.lit(k)).cast("int")))))
    pts = pts.withColumn("r", F.element_at(F.array_sort(expanded), F.col("k_c").cast("int")))
    right = F.filter("nbrs", lambda s: (s["nx"] > F.col("x")) & (s["dist"] == F.col("r")))
    left = F.filter("nbrs", lambda s: (s["nx"] < F.col("x")) & (s["dist"] == F.col("r")))
    pts = (pts.withColumn("hi", F.when(F.size(right) > 0, right[0]["nx"]).otherwise(F.col("x") + F.col("r")))
              .withColumn("lo", F.when(F.size(left) > 0, left[0]["nx"]).otherwise(F.col("x") - F.col("r")))
              .select("feature", "y", "x", "cnt", "r", "lo", "hi")).checkpoint()

    # m: points strictly inside (lo, hi), from running counts with probes sorted among the points.
    pv = points.select("feature", F.col("x").alias("v"), F.lit(1).alias("t"), F.col("n_x").alias("w"),
                       F.lit(None).cast("string").alias("y"), F.lit(None).cast("double").alias("px"))
    hi_p = pts.where(F.col("r") > 0).select("feature", F.col("hi").alias("v"), F.lit(0).alias("t"), F.lit(0).cast("bigint").alias("w"),
                                            "y", F.col("x").alias("px"))
    lo_p = pts.where(F.col("r") > 0).select("feature", F.col("lo").alias("v"), F.lit(2).alias("t"), F.lit(0).cast("bigint").alias("w"),
                                            "y", F.col("x").alias("px"))
    ev = (pv.unionByName(hi_p).unionByName(lo_p).join(F.broadcast(bounds), "feature")
          .withColumn("_bucket", _bucket(F.col("v"), F.col("_bounds"))))
    ev = _position_in_bucket(ev, ["feature"], "v", weight="w")
    w_run = (Window.partitionBy("feature", "_bucket").orderBy("v", "t")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ev = ev.withColumn("run", F.col("_off") + F.sum("w").over(w_run)).where(F.col("t") != 1)
    probe_counts = (ev.groupBy("feature", "y", F.col("px").alias("x"))
                    .agg(F.sum(F.when(F.col("t") == 0, F.col("run"))).alias("c_lt_hi"),
                         F.sum(F.when(F.col("t") == 2, F.col("run"))).alias("c_le_lo")))
    pts = (pts.join(probe_counts, ["feature", "y", "x"], "left")
           .join(points.select("feature", "x", "n_x"), ["feature", "x"]))
    # For neighbours that differ in their last bit only, x + r or x - r can round to x, so x's own rows count in any case.
    m = F.when(F.col("r") > 0, F.greatest("n_x", F.col("c_lt_hi") - F.col("c_le_lo"))).otherwise(F.col("n_x"))
    per_feature = (pts.groupBy("feature").agg(F.sum(F.col("cnt") * digamma_int(m)).alias("s_m")))
    cls = (class_n.groupBy("feature")
           .agg(F.sum("n_c").alias("N"),
                F.sum(F.col("n_c") * digamma_int("k_c")).alias("s_k"),
                F.sum(F.col("n_c") * digamma_int("n_c")).alias("s_n"),
                F.count(F.lit(1)).alias("classes")))
    mi = (cls.join(per_feature, "feature", "left")
          .withColumn("mi", F.when(F.col("classes") >= 2,
                                   F.greatest(F.lit(0.0), digamma_int("N") + (F.col("s_k") - F.col("s_n") - F.col("s_m")) / F.col("N")))
                      .otherwise(F.lit(0.0))))
    all_features = counts.select("feature").distinct()
    mi = all_features.join(mi.select("feature", "mi"), "feature", "left").withColumn("mi", F.coalesce("mi", F.lit(0.0)))
    w = Window.orderBy(F.desc("mi"), "feature")
    return mi.select("feature", "mi", F.row_number().over(w).cast("int").alias("rank"))


def mutual_information_brute(x, y, k: int = 3) -> float:
    """Direct O(n^2) form of the same estimator, for checking small inputs."""
    import numpy as np
    x = np.asarray(x, dtype=float)
    y = np.asarray(y)
    labels, n_c = np.unique(y, return_counts=True)
    keep = np.isin(y, labels[n_c >= 2])
    x, y = x[keep], y[keep]
    labels, n_c = np.unique(y, return_counts=True)
    if len(labels) < 2:
        return 0.0
    n = len(x)
    size = dict(zip(labels, n_c))
    acc_k = acc_n = acc_m = 0.0
    for i in range(n):
        same = x[y == y[i]]
        d = np.sort(np.abs(same - x[i]))
        kc = min(k, size[y[i]] - 1)
        r = d[kc]  # d[0] is the row itself
        m = int(np.sum(np.abs(x - x[i]) < r)) if r > 0 else int(np.sum(x == x[i]))
        acc_k += digamma_value(kc)
        acc_n += digamma_value(int(size[y[i]]))
        acc_m += digamma_value(m)
    return max(0.0, digamma_value(n) + (acc_k - acc_n - acc_m) / n)
