"""Churn models (logistic regression, random forest), cross-validation, explanations, scoring,
rider segments and evaluation.

Training runs on Spark ML: features are assembled and standardised inside a ``Pipeline`` so the
same fitted transformation is saved with the model and reused for scoring. Only model parameters
(coefficients, centres, importances) and evaluation scalars come back to the driver.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridescope.functions.ranking import global_row_number
from ridescope.operators.features import CUTOFF_FEATURES
from ridescope.session import cut_lineage, table_path

FEATURES = list(CUTOFF_FEATURES)
SEGMENT_FEATURES = ["recency_at_cutoff", "trips_per_month", "total_spent"]


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Weight N / (2 n_c) per row of class c, so each class carries half the total weight."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return (df.join(F.broadcast(counts), label, "left")
            .withColumn("weight", total / (2.0 * F.col("_nc"))).drop("_nc"))


def model_path(spark, name: str, data_dir: str) -> str:
    """Where the model of a data folder is saved."""
    return table_path(spark, f"models/{name}", data_dir)


def _standardised(features, reg: float) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_x", labelCol="churn", regParam=reg, elasticNetParam=0.0,
                           standardization=False, maxIter=500, tol=1e-12, probabilityCol="_prob",
                           rawPredictionCol="_raw_pred", predictionCol="_pred"),
    ])


def fit_logistic(train: DataFrame, features=FEATURES, reg: float = 0.01) -> PipelineModel:
    """L2 logistic regression on standardised features: mean log-loss + reg/2 * |w|^2, intercept free."""
    return _standardised(features, reg).fit(train.withColumn("churn", F.col("churn").cast("double")))


def churn_score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``churn_score``, the fitted probability of churn."""
    return model.transform(df).withColumn("churn_score", vector_to_array("_prob")[1]).drop(
        "_raw", "_x", "_prob", "_raw_pred", "_pred")


def auc(df: DataFrame, score: str, label: str) -> float | None:
    """Exact area under the ROC curve (ties count one half), null when a class is empty."""
    counts = df.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).first()
    if counts.p == 0 or counts.n == 0:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
    return ev.evaluate(df.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label)))


def logistic_summary(model: PipelineModel, features, train_auc: float | None, spark) -> DataFrame:
    scaler = model.stages[1]
    lr = model.stages[2]
    rows = [(f, float(c), float(m), float(s), train_auc)
            for f, c, m, s in zip(features, lr.coefficients.toArray(), scaler.mean.toArray(), scaler.std.toArray())]
    rows.append(("intercept", float(lr.intercept), None, None, train_auc))
    return spark.createDataFrame(rows, "feature string, coefficient double, mean double, std double, train_auc double")


def explain(model: PipelineModel, df: DataFrame, features=FEATURES, top: int = 3) -> DataFrame:
    """Per row, the ``top`` features with the largest coefficient x standardised value, ties by name."""
    scaler, lr = model.stages[1], model.stages[2]
    coef, mean, std = lr.coefficients.toArray(), scaler.mean.toArray(), scaler.std.toArray()
    items = []
    for f, c, m, s in zip(features, coef, mean, std):
        z = (F.col(f).cast("double") - float(m)) / float(s) if s > 0 else F.lit(0.0)
        contrib = F.lit(float(c)) * z
        items.append(F.struct((-contrib).alias("neg"), F.lit(f).alias("feature"), contrib.alias("contribution")))
    ranked = F.sort_array(F.array(*items))
    out = df.select("user_id", ranked.alias("_r"))
    cols = ["user_id"]
    for i in range(top):
        cols += [F.col("_r")[i]["feature"].alias(f"reason_{i + 1}"), F.col("_r")[i]["contribution"].alias(f"contribution_{i + 1}")]
    return out.select(*cols)


def holdout_flag(user_id: str = "user_id", share: int = 20, seed: int = 17):
    """Repeatable split: about ``share`` percent of riders, chosen by a hash of the id."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(user_id)), F.lit(100)) < share


def fit_forest(train: DataFrame, features=FEATURES, trees: int = 100, seed: int = 42) -> PipelineModel:
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="_raw", handleInvalid="keep"),
        RandomForestClassifier(featuresCol="_raw", labelCol="churn", numTrees=trees, maxDepth=8, seed=seed,
                               probabilityCol="_prob", rawPredictionCol="_raw_pred", predictionCol="_pred"),
    ])
    return pipe.fit(train.withColumn("churn", F.col("churn").cast("double")))


def cross_validate(ds: DataFrame, lambdas=(0.001, 0.01, 0.1, 1.0), folds: int = 5, features=FEATURES, seed: int = 11):
    """Mean and spread of fold AUCs per regularisation strength; folds are a hash of user_id."""
    data = (ds.withColumn("churn", F.col("churn").cast("double"))
            .withColumn("_fold", F.pmod(F.xxhash64(F.lit(seed), F.col("user_id")), F.lit(folds)).cast("int")))
    results = []
    for lam in lambdas:
        aucs = []
        for k in range(folds):
            train = data.where(F.col("_fold") != k)
            test = data.where(F.col("_fold") == k)
            model = _standardised(features, lam).fit(train)
            scored = model.transform(test).withColumn("_s", vector_to_array("_prob")[1])
            aucs.append(auc(scored, "_s", "churn"))
        vals = [a for a in aucs if a is not None]
        mean = sum(vals) / len(vals) if vals else None
        std = (math.sqrt(sum((a - mean) ** 2 for a in vals) / (len(vals) - 1)) if len(vals) > 1 else None)
        results.append((float(lam), mean, std))
    best = max((r for r in results if r[1] is not None), key=lambda r: (r[1], -r[0]), default=None)
    return [(lam, m, s, 1 if best is not None and lam == best[0] else 0) for lam, m, s in results]


def fit_segments(ds: DataFrame, k: int = 4, seeds=(1, 2, 3, 4, 5), features=SEGMENT_FEATURES) -> PipelineModel:
    """K-means on standardised features; the best of several seeded runs (lowest within-segment SS).

    Every round returns a result from each partition, so the rows are read from a table, in partitions that fit
    their size. A run ends when no centre moves by more than sums of doubles differ with the order of their rows.
    """
    best, best_cost = None, None
    ds = cut_lineage(ds.select(*features))
    prep = Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="_raw", handleInvalid="keep"),
                            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True)]).fit(ds)
    scaled = prep.transform(ds).select("_x").persist()
    for s in seeds:
        km = KMeans(featuresCol="_x", predictionCol="segment", k=k, seed=s, maxIter=300, tol=1e-10).fit(scaled)
        cost = km.summary.trainingCost
        if best_cost is None or cost < best_cost:
            best, best_cost = km, cost
    scaled.unpersist()
    return PipelineModel(stages=[prep.stages[0], prep.stages[1], best])


def assign_segments(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn("segment", F.col("segment").cast("int")).drop("_raw", "_x")


def name_segments(profiles: DataFrame) -> DataFrame:
    """Rule-based names on a per-segment table (one row per segment, so a handful of rows)."""
    rows = sorted(profiles.collect(), key=lambda r: r.segment)
    names = {}
    remaining = list(rows)

    def pick(key):
        r = max(remaining, key=lambda x: (x[key] if x[key] is not None else -math.inf, -x.segment))
        remaining.remove(r)
        return r.segment
    if remaining:
        names[pick("avg_recency")] = ("dormant", "win_back")
    if remaining:
        names[pick("avg_spent")] = ("high_value", "retain_vip")
    if remaining:
        names[pick("avg_trips_per_month")] = ("frequent", "reward_loyalty")
    for r in remaining:
        names[r.segment] = ("casual", "nudge_usage")
    spark = profiles.sparkSession
    lookup = spark.createDataFrame([(s, n, a) for s, (n, a) in names.items()], "segment int, name string, action string")
    return profiles.join(F.broadcast(lookup), "segment")


def psi(p: DataFrame, q: DataFrame, floor: float = 0.0001) -> DataFrame:
    """Population stability index sum((q - p) ln(q / p)) over segment shares; zero shares count as ``floor``."""
    both = p.join(q, "segment", "full").select(
        F.greatest(F.coalesce("p", F.lit(0.0)), F.lit(floor)).alias("p"),
        F.greatest(F.coalesce("q", F.lit(0.0)), F.lit(floor)).alias("q"))
    return both.agg(F.sum((F.col("q") - F.col("p")) * F.log(F.col("q") / F.col("p"))).alias("psi"))


def shares(df: DataFrame, col: str, name: str) -> DataFrame:
    total = df.agg(F.count(F.lit(1))).scalar()
    return df.groupBy(F.col(col).alias("segment")).agg((F.count(F.lit(1)) / total).alias(name))


def top_share(df: DataFrame, score: str, share: float = 0.15) -> DataFrame:
    """The first ceil(share x N) rows by score descending, ties by user_id, with their rank."""
    from ridescope.functions.ranking import global_row_number
    n = df.agg(F.count(F.lit(1))).scalar()
    keep = F.ceil(n.cast("decimal(38,0)") * F.lit(str(share)).cast("decimal(20,10)"))
    ranked = global_row_number(df, [F.desc(score), F.asc("user_id")], name="rank")
    return ranked.where(F.col("rank") <= keep)


def backtest_scores(datasets: DataFrame, offsets, ahead: int = 30, reg: float = 0.01) -> DataFrame:
    """Scores of the rows at each of ``offsets`` by a model that learned ``ahead`` days earlier.

    ``datasets`` holds the churn dataset at several cutoffs, ``offset_days`` before the data's end, each labelled by
    the ``ahead`` days after its cutoff. So the labels a model learns from end where the rows it scores begin.
    Where the earlier rows lack a class there is no model, and scores are null.
    """
    known = {(r.offset_days, r.churn) for r in datasets.select("offset_days", "churn").distinct().collect()}
    scored = []
    for offset in offsets:
        rows = datasets.where(F.col("offset_days") == offset)
        if {(offset + ahead, 0), (offset + ahead, 1)} <= known:
            rows = churn_score(fit_logistic(datasets.where(F.col("offset_days") == offset + ahead), FEATURES, reg), rows)
        else:
            rows = rows.withColumn("churn_score", F.lit(None).cast("double"))
        scored.append(rows.select("offset_days", "user_id", "churn", "churn_score"))
    return cut_lineage(reduce(DataFrame.unionByName, scored))


def backtest_quality(scores: DataFrame, offsets, share: float = 0.15) -> DataFrame:
    """Per offset: riders, churn rate, mean score, AUC, and the share churned among the ``share`` highest scores.

    Equal scores are taken in the order of user_id. Offsets without rows have zero riders.
    """
    aucs = [(int(k), auc(scores.where((F.col("offset_days") == k) & F.col("churn_score").isNotNull()), "churn_score", "churn")) for k in offsets]
    ranked = global_row_number(scores, [F.asc("offset_days"), F.desc_nulls_last("churn_score"), F.asc("user_id")], name="place")
    sizes = scores.groupBy("offset_days").agg(F.count(F.lit(1)).alias("riders"), F.avg("churn").alias("churn_rate"), F.avg("churn_score").alias("mean_score"))
    before = F.coalesce(F.sum("riders").over(Window.orderBy("offset_days").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sizes.withColumn("_before", before)
    top = (ranked.join(F.broadcast(sizes.select("offset_days", "riders", "_before")), "offset_days")
           .where((F.col("place") - F.col("_before") <= F.ceil(share * F.col("riders"))) & F.col("churn_score").isNotNull())
           .groupBy("offset_days").agg(F.avg("churn").alias("top_precision")))
    return (scores.sparkSession.createDataFrame(aucs, "offset_days int, auc double").join(sizes, "offset_days", "left").join(top, "offset_days", "left")
            .select("offset_days", F.coalesce("riders", F.lit(0)).cast("bigint").alias("riders"), "churn_rate", "mean_score", "auc", "top_precision"))
