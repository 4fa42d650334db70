"""Models, scoring and evaluation: SQL where the result is fixed, laws and planted signal elsewhere."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridescope.operators import models as md
from ridescope.plans import modeling as mp
from ridescope.plans.churn import churn_frame
from ridescope.plans.common import Tables
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [(mp.churn_score_auc, mp.CHURN_SCORE_AUC_SQL),
                                       (mp.threshold_sweep, mp.THRESHOLD_SWEEP_SQL),
                                       (mp.top_at_risk_riders, mp.TOP_AT_RISK_RIDERS_SQL),
                                       (mp.kpi_rollup, mp.KPI_ROLLUP_SQL)],
                         ids=["churn_score_auc", "threshold_sweep", "top_at_risk_riders", "kpi_rollup"])
def test_matches_sql(spark, data_root, sf, query, sql):
    d = f"{data_root}/{sf}"
    assert_same(query(spark, d), duck(d, sql), rel=1e-9)


def test_logistic_optimum_and_scores(spark, data_root):
    d = f"{data_root}/sf0.01"
    coefs = mp.logistic_churn_model(spark, d).toPandas().set_index("feature")
    train = churn_frame(Tables(spark, d)).where("has_history = 1").toPandas()
    x = train[md.FEATURES].astype(float).to_numpy()
    mu, sd = x.mean(axis=0), x.std(axis=0, ddof=1)
    z = np.where(sd > 0, (x - mu) / np.where(sd > 0, sd, 1), 0.0)
    y = train.churn.to_numpy().astype(float)
    w = coefs.loc[md.FEATURES, "coefficient"].to_numpy()
    b = coefs.loc["intercept", "coefficient"]
    p = 1 / (1 + np.exp(-(z @ w + b)))
    grad_w = z.T @ (p - y) / len(y) + 0.01 * w
    grad_b = np.mean(p - y)
    assert np.abs(grad_w).max() < 1e-4 and abs(grad_b) < 1e-4
    np.testing.assert_allclose(coefs.loc[md.FEATURES, "mean"], mu, rtol=1e-9)
    np.testing.assert_allclose(coefs.loc[md.FEATURES, "std"], sd, rtol=1e-9)
    scores = mp.score_riders(spark, d).toPandas()
    assert scores.user_id.is_unique and ((scores.churn_score > 0) & (scores.churn_score < 1)).all()
    again = mp.score_riders(spark, d).toPandas().sort_values("user_id").reset_index(drop=True)
    assert (again.churn_score.to_numpy() == scores.sort_values("user_id").churn_score.to_numpy()).all()
    exp = mp.churn_model_explanations(spark, d).toPandas()
    assert len(exp) == len(train)
    assert (exp.contribution_1 >= exp.contribution_2).all() and (exp.contribution_2 >= exp.contribution_3).all()


def test_forest_and_cross_validation(spark, data_root):
    d = f"{data_root}/sf0.01"
    rf = mp.random_forest_churn_model(spark, d).toPandas()
    assert (rf.importance >= 0).all() and math.isclose(rf.importance.sum(), 1.0, abs_tol=1e-9)
    assert rf.holdout_auc.iloc[0] >= 0.65
    cv = mp.churn_model_cross_validation(spark, d).toPandas()
    assert sorted(cv["lambda"]) == [0.001, 0.01, 0.1, 1.0] and cv.best.sum() == 1
    assert cv.mean_auc.notna().all()


def test_segments_laws(spark, data_root):
    d = f"{data_root}/sf0.01"
    model, seg = mp.rider_segments_frame(Tables(spark, d), 4)
    pdf = seg.select("user_id", "segment", *md.SEGMENT_FEATURES).toPandas()
    assert pdf.user_id.is_unique and set(pdf.segment) == {0, 1, 2, 3}
    x = pdf[md.SEGMENT_FEATURES].astype(float).to_numpy()
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    centres = np.stack([z[pdf.segment == s].mean(axis=0) for s in range(4)])
    nearest = np.argmin(((z[:, None, :] - centres[None]) ** 2).sum(axis=2), axis=1)
    assert (nearest == pdf.segment.to_numpy()).mean() > 0.999
    prof = mp.segment_profiles(spark, d).toPandas()
    assert prof.riders.sum() == len(pdf) and prof.name.isin(["dormant", "high_value", "frequent", "casual"]).all()
    stab = mp.segment_stability(spark, d).toPandas()
    assert (stab.psi >= 0).all() and stab.riders.sum() > 0


def test_class_weights_balance(spark, data_root):
    from ridescope.plans.churn import class_weighted_training_set
    w = class_weighted_training_set(spark, f"{data_root}/sf0.01").toPandas()
    totals = w.groupby("churn").weight.sum()
    assert totals.iloc[0] == pytest.approx(len(w) / 2) and totals.iloc[1] == pytest.approx(len(w) / 2)


def test_rounds_of_segment_fits_run_in_few_tasks(spark):
    rows = spark.range(400).select(*[F.pmod(F.xxhash64("id", F.lit(f)), F.lit(1000)).cast("double").alias(f) for f in md.SEGMENT_FEATURES]).repartition(64)
    spark.sparkContext.setJobGroup("segments", "segments")
    md.fit_segments(rows, seeds=(1,))
    spark.sparkContext.setJobGroup("other", "other")
    tracker = spark.sparkContext.statusTracker()
    stages = {i for job in tracker.getJobIdsForGroup("segments") for i in tracker.getJobInfo(job).stageIds}
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    assert len(tasks) > 10 and sum(n >= 64 for n in tasks) <= 2
