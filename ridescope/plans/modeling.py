"""Churn models, scoring, segments and evaluation built on the leak-free churn dataset.

Models are trained on riders with trip history before the cutoff (``has_history = 1``): riders
without history carry no behaviour to learn from. Fitted models are saved under the output
folder (``models/``) and reloaded for scoring, so batch and streaming scores agree.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.functions.exprs import MICROS_PER_DAY
from ridescope.operators import models as md
from ridescope.operators.features import multi_cutoff_datasets, reference_time
from ridescope.operators.lifetime import lifetime_value
from ridescope.plans.churn import churn_frame
from ridescope.plans.common import Tables, write_table
from ridescope.session import cut_lineage, path_exists

LOGISTIC_MODEL = "churn_logistic"
FOREST_MODEL = "churn_forest"
SEGMENT_MODEL = "rider_segments"


def _history(t: Tables) -> DataFrame:
    return churn_frame(t).where(F.col("has_history") == 1)


def _training_rows(t: Tables) -> DataFrame:
    """Riders with history as a table: each round of a fit returns a result from every partition, and a table has few."""
    return cut_lineage(_history(t))


def train_logistic(spark: SparkSession, data_dir: str, reg: float = 0.01) -> tuple[PipelineModel, DataFrame]:
    t = Tables(spark, data_dir)
    train = _training_rows(t).persist()
    model = md.fit_logistic(train, md.FEATURES, reg)
    model.write().overwrite().save(md.model_path(spark, LOGISTIC_MODEL, data_dir))
    train_auc = md.auc(md.churn_score(model, train), "churn_score", "churn")
    train.unpersist()
    return model, md.logistic_summary(model, md.FEATURES, train_auc, spark)


def logistic_churn_model(spark: SparkSession, data_dir: str, reg: float = 0.01) -> DataFrame:
    """L2 logistic churn model on the seven standardised cutoff features: coefficients, scaling, training AUC.

    The fitted pipeline is saved for scoring.
    """
    return train_logistic(spark, data_dir, reg)[1]


def load_logistic(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The model saved for this data folder, trained first if there is none yet."""
    path = md.model_path(spark, LOGISTIC_MODEL, data_dir)
    return PipelineModel.load(path) if path_exists(spark, path) else train_logistic(spark, data_dir)[0]


def score_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability for every rider from the saved logistic model; written as a table."""
    model = load_logistic(spark, data_dir)
    ds = churn_frame(Tables(spark, data_dir))
    return write_table(md.churn_score(model, ds).select("user_id", "churn_score", "has_history"), "churn_scores", data_dir)


def churn_model_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rider with history, the three features pushing its churn score up the most."""
    model = load_logistic(spark, data_dir)
    return md.explain(model, _history(Tables(spark, data_dir)))


def random_forest_churn_model(spark: SparkSession, data_dir: str, trees: int = 100) -> DataFrame:
    """Random-forest churn classifier on the seven cutoff features: importances and hold-out AUC.

    About 20% of riders, chosen by a hash of user_id, are held out; the model is saved for scoring.
    """
    ds = _history(Tables(spark, data_dir)).withColumn("_holdout", md.holdout_flag()).persist()
    model = md.fit_forest(ds.where(~F.col("_holdout")), md.FEATURES, trees)
    model.write().overwrite().save(md.model_path(spark, FOREST_MODEL, data_dir))
    test = model.transform(ds.where(F.col("_holdout"))).withColumn("_s", vector_to_array("_prob")[1])
    holdout_auc = md.auc(test, "_s", "churn")
    imp = model.stages[-1].featureImportances.toArray()
    ds.unpersist()
    rows = [(f, float(v), holdout_auc) for f, v in zip(md.FEATURES, imp)]
    return spark.createDataFrame(rows, "feature string, importance double, holdout_auc double")


def churn_model_cross_validation(spark: SparkSession, data_dir: str, lambdas=(0.001, 0.01, 0.1, 1.0)) -> DataFrame:
    """Five-fold cross-validated AUC of the logistic model per regularisation strength, folds by rider."""
    ds = _training_rows(Tables(spark, data_dir)).persist()
    rows = md.cross_validate(ds, lambdas)
    ds.unpersist()
    return spark.createDataFrame(rows, "lambda double, mean_auc double, std_auc double, best int")


def _scored_upstream(t: Tables) -> DataFrame:
    ds = _history(t).select("user_id", "churn")
    r = t.riders.select("user_id", "churn_prob")
    return (ds.join(r, "user_id")
            .where(F.col("churn_prob").isNotNull() & ~F.isnan("churn_prob")))


def churn_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the upstream churn score against the forward churn label, with class sizes."""
    s = _scored_upstream(Tables(spark, data_dir)).persist()
    counts = s.agg(F.count_if(F.col("churn") == 1).alias("positives"), F.count_if(F.col("churn") == 0).alias("negatives"))
    value = md.auc(s, "churn_prob", "churn")
    s.unpersist()
    return counts.select(F.lit(value).cast("double").alias("auc"), "positives", "negatives")


CHURN_SCORE_AUC_SQL = """
WITH ct AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) AS rn FROM trips) WHERE rn = 1),
cut AS (SELECT max(pickup_time) - INTERVAL 30 DAY AS cutoff FROM ct),
f AS (SELECT user_id, count(*) FILTER (WHERE pickup_time <= cutoff) AS past, count(*) FILTER (WHERE pickup_time > cutoff) AS fut
      FROM ct, cut WHERE user_id IS NOT NULL AND pickup_time IS NOT NULL GROUP BY user_id),
r AS (SELECT DISTINCT ON (user_id) user_id, churn_prob FROM riders),
s AS (SELECT r.churn_prob AS x, CAST(fut = 0 AS INT) AS y FROM f JOIN r USING (user_id)
      WHERE past > 0 AND r.churn_prob IS NOT NULL AND NOT isnan(r.churn_prob)),
g AS (SELECT x, count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y = 0) AS n FROM s GROUP BY x),
c AS (SELECT x, p, n, coalesce(sum(n) OVER (ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (below + 0.5 * n)) / (sum(p) * sum(n)) END AS auc,
  CAST(sum(p) AS BIGINT) AS positives, CAST(sum(n) AS BIGINT) AS negatives FROM c"""


THRESHOLDS = [round(i * 0.05, 2) for i in range(21)]


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 of the upstream score at thresholds 0.00 to 1.00."""
    s = _scored_upstream(Tables(spark, data_dir))
    aggs = []
    for i, t in enumerate(THRESHOLDS):
        pred = F.col("churn_prob") >= F.lit(t)
        aggs += [F.count_if(pred & (F.col("churn") == 1)).alias(f"tp{i}"), F.count_if(pred & (F.col("churn") == 0)).alias(f"fp{i}")]
    aggs += [F.count_if(F.col("churn") == 1).alias("pos"), F.count_if(F.col("churn") == 0).alias("neg")]
    row = s.agg(*aggs)
    items = F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"))
                      for i, t in enumerate(THRESHOLDS)])
    out = (row.select("pos", "neg", F.inline(items))
           .withColumn("tn", F.col("neg") - F.col("fp")).withColumn("fn", F.col("pos") - F.col("tp"))
           .withColumn("precision", F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")))
           .withColumn("recall", F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn"))))
    p, r = F.col("precision"), F.col("recall")
    f1 = F.when(p.isNotNull() & r.isNotNull() & ((p + r) > 0), 2 * p * r / (p + r))
    return out.select("threshold", "tp", "fp", "tn", "fn", "precision", "recall", f1.alias("f1"))


THRESHOLD_SWEEP_SQL = CHURN_SCORE_AUC_SQL.split("g AS (")[0].rstrip().rstrip(",") + """,
t AS (SELECT round(i * 0.05, 2) AS threshold FROM range(21) r(i)),
m AS (SELECT threshold, count(*) FILTER (WHERE x >= threshold AND y = 1) AS tp, count(*) FILTER (WHERE x >= threshold AND y = 0) AS fp,
        count(*) FILTER (WHERE x < threshold AND y = 0) AS tn, count(*) FILTER (WHERE x < threshold AND y = 1) AS fn
      FROM t LEFT JOIN s ON true GROUP BY threshold)
SELECT threshold, tp, fp, tn, fn, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
  CASE WHEN tp + fp > 0 AND tp + fn > 0 AND tp > 0 THEN 2 * (tp / (tp + fp)) * (tp / (tp + fn)) / ((tp / (tp + fp)) + (tp / (tp + fn))) END AS f1
FROM m"""


def top_at_risk_riders(spark: SparkSession, data_dir: str, share: float = 0.15) -> DataFrame:
    """The riskiest 15% of riders by the upstream churn score, ties by user_id, for outreach."""
    r = Tables(spark, data_dir).riders.where(F.col("churn_prob").isNotNull() & ~F.isnan("churn_prob"))
    return md.top_share(r.select("user_id", F.col("churn_prob").alias("score")), "score", share).select(
        "user_id", "score", "rank")


TOP_AT_RISK_RIDERS_SQL = """
WITH r AS (SELECT DISTINCT ON (user_id) user_id, churn_prob AS score FROM riders WHERE churn_prob IS NOT NULL AND NOT isnan(churn_prob)),
k AS (SELECT user_id, score, CAST(row_number() OVER (ORDER BY score DESC, user_id) AS INT) AS rank FROM r)
SELECT * FROM k WHERE rank <= (SELECT CAST(ceil(count(*) * 15 / 100.0) AS BIGINT) FROM r)"""


def rider_segments_frame(t: Tables, k: int = 4) -> tuple[PipelineModel, DataFrame]:
    ds = _training_rows(t)
    model = md.fit_segments(ds, k)
    model.write().overwrite().save(md.model_path(t.spark, SEGMENT_MODEL, t.data_dir))
    return model, md.assign_segments(model, ds)


def rider_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Riders with history in k behaviour segments by k-means on standardised recency, frequency and spend."""
    return rider_segments_frame(Tables(spark, data_dir), k)[1].select("user_id", "segment")


def segment_profiles(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Per segment: size, feature means, churn rate and a rule-based name and suggested action."""
    seg = rider_segments_frame(Tables(spark, data_dir), k)[1]
    prof = seg.groupBy("segment").agg(F.count(F.lit(1)).alias("riders"), F.avg("recency_at_cutoff").alias("avg_recency"),
                                      F.avg("trips_per_month").alias("avg_trips_per_month"),
                                      F.avg("total_spent").alias("avg_spent"), F.avg("churn").alias("churn_rate"))
    return md.name_segments(prof).select("segment", "riders", "avg_recency", "avg_trips_per_month", "avg_spent",
                                         "churn_rate", "name", "action")


def segment_stability(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Moves between segments from the 60-day to the 30-day cutoff under one model fitted at 60, with PSI."""
    t = Tables(spark, data_dir)
    multi = multi_cutoff_datasets(t.riders, t.trips, (30, 60)).where(F.col("has_history") == 1)
    multi = cut_lineage(multi)
    at60 = multi.where(F.col("offset_days") == 60)
    at30 = multi.where(F.col("offset_days") == 30)
    model = md.fit_segments(at60, k)
    a = md.assign_segments(model, at60).select("user_id", F.col("segment").alias("from_segment"))
    b = md.assign_segments(model, at30).select("user_id", F.col("segment").alias("to_segment"))
    moves = a.join(b, "user_id").groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("riders"))
    index = md.psi(md.shares(a, "from_segment", "p"), md.shares(b, "to_segment", "q"))
    return moves.withColumn("psi", F.lit(index.first().psi))


def class_weighted_training_frame(t: Tables) -> DataFrame:
    return md.class_weights(_history(t), "churn")


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard KPIs by rider city and loyalty segment, with subtotals per city and a grand total.

    Trips, sessions and churn are first reduced to one row per rider; the rollup then runs over
    riders only, so a heavy rider is aggregated before any grouping by segment.
    """
    t = Tables(spark, data_dir)
    trips = (t.trips.where(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare").alias("revenue")))
    sess = (t.sessions.where(F.col("rider_id").isNotNull()).groupBy(F.col("rider_id").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("converted").alias("conversions")))
    churn = churn_frame(t).where(F.col("has_history") == 1).select("user_id", "churn")
    per = (t.riders.select("user_id", "city", "loyalty_status")
           .join(trips, "user_id", "left").join(sess, "user_id", "left").join(churn, "user_id", "left"))
    g = (per.rollup("city", "loyalty_status")
         .agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("riders"),
              F.coalesce(F.sum("trips"), F.lit(0)).cast("bigint").alias("trips"),
              F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
              F.try_divide(F.sum("conversions").cast("double"), F.sum("sessions")).alias("conversion_rate"),
              F.avg("churn").alias("churn_rate")))
    level = F.when(F.col("_gid") == 0, "city_segment").when(F.col("_gid") == 1, "city").otherwise("all")
    return g.select(level.alias("level"), "city", "loyalty_status", "riders", "trips", "revenue",
                    "conversion_rate", "churn_rate")


KPI_ROLLUP_SQL = CHURN_SCORE_AUC_SQL.split("r AS (")[0] + """r AS (SELECT DISTINCT ON (user_id) user_id, city, loyalty_status FROM riders),
tr AS (SELECT user_id, count(*) AS trips, sum(fare) AS revenue FROM ct WHERE user_id IS NOT NULL GROUP BY user_id),
se AS (SELECT rider_id AS user_id, count(*) AS sessions, sum(converted) AS conversions
       FROM (SELECT DISTINCT ON (session_id) * FROM sessions) WHERE rider_id IS NOT NULL GROUP BY rider_id),
ch AS (SELECT user_id, CAST(fut = 0 AS INT) AS churn FROM f WHERE past > 0),
per AS (SELECT * FROM r LEFT JOIN tr USING (user_id) LEFT JOIN se USING (user_id) LEFT JOIN ch USING (user_id))
SELECT CASE grouping(city, loyalty_status) WHEN 0 THEN 'city_segment' WHEN 1 THEN 'city' ELSE 'all' END AS level,
  city, loyalty_status, count(*) AS riders, CAST(coalesce(sum(trips), 0) AS BIGINT) AS trips,
  coalesce(sum(revenue), 0) AS revenue,
  CASE WHEN sum(sessions) > 0 THEN sum(conversions) / sum(sessions) END AS conversion_rate, avg(churn) AS churn_rate
FROM per GROUP BY ROLLUP (city, loyalty_status)"""


def rider_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected spend of every rider with trips over the next 90 days, from a fitted model of how often riders ride and when they stop."""
    return lifetime_value(Tables(spark, data_dir).trips)


def backtest(riders: DataFrame, trips: DataFrame, offsets=(30, 60, 90, 120, 150), ahead: int = 30) -> DataFrame:
    """The churn model trained at each cutoff and tried on the next one; see ``churn_model_backtest``."""
    datasets = cut_lineage(multi_cutoff_datasets(riders, trips, sorted({*offsets, *(k + ahead for k in offsets)}), ahead).where("has_history = 1"))
    ref = reference_time(trips)
    return (md.backtest_quality(md.backtest_scores(datasets, offsets, ahead), offsets)
            .withColumn("cutoff", F.timestamp_micros(F.unix_micros(ref) - F.col("offset_days").cast("bigint") * MICROS_PER_DAY))
            .select("offset_days", "cutoff", "riders", "churn_rate", "mean_score", "auc", "top_precision"))


def churn_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-based validation: the churn model learns at each monthly cutoff and scores the next one.

    Ranking quality and calibration per cutoff show whether the model holds up over time.
    """
    t = Tables(spark, data_dir)
    return backtest(t.riders, t.trips)
