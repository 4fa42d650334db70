"""The backtest: no score depends on later trips, and its measures match plain counting."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ridescope.operators.models import backtest_quality
from ridescope.plans import modeling
from ridescope.plans.common import Tables
from tests.oracle import duck


def test_trips_after_a_cutoff_change_no_score(spark, data_root):
    d = f"{data_root}/sf0.01"
    t = Tables(spark, d)
    before = {r.offset_days: r for r in modeling.churn_model_backtest(spark, d).collect()}
    assert sorted(before) == [30, 60, 90, 120, 150] and all(0.5 < r.auc <= 1 for r in before.values())
    cutoff = before[90].cutoff
    latest = t.trips.agg(F.max("pickup_time")).first()[0]
    # Made up: half of the riders take no trip after the cutoff of 90 days, and the rest pay ten times as much.
    changed = (t.trips.where((F.col("pickup_time") <= cutoff) | (F.col("user_id") % 2 == 0) | (F.col("pickup_time") == latest))
               .withColumn("fare", F.when(F.col("pickup_time") > cutoff, F.col("fare") * 10).otherwise(F.col("fare"))))
    after = {r.offset_days: r for r in modeling.backtest(t.riders, changed).collect()}
    for k in (90, 120, 150):
        assert after[k].riders == before[k].riders and after[k].mean_score == pytest.approx(before[k].mean_score, abs=1e-9)
    assert after[90].churn_rate > before[90].churn_rate + 0.1 and after[60].mean_score != pytest.approx(before[60].mean_score, abs=1e-3)
    want = duck(d, """WITH ct AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) AS rn FROM trips) WHERE rn = 1),
        k AS (SELECT unnest([30, 60, 90, 120, 150]) AS k), c AS (SELECT k, (SELECT max(pickup_time) FROM ct) - k * INTERVAL 24 HOUR AS cutoff FROM k),
        f AS (SELECT k, user_id, count(*) FILTER (WHERE pickup_time <= cutoff) AS past, count(*) FILTER (WHERE pickup_time > cutoff AND pickup_time <= cutoff + INTERVAL 720 HOUR) AS later
              FROM ct, c WHERE user_id IN (SELECT user_id FROM riders) GROUP BY ALL)
        SELECT k, count(*) AS riders, avg((later = 0)::INT) AS churn_rate FROM f WHERE past > 0 GROUP BY k""")
    for r in want.itertuples():
        assert before[r.k].riders == r.riders and before[r.k].churn_rate == pytest.approx(r.churn_rate)


def test_measures_match_plain_counting(spark):
    """Made-up scores with many ties; one offset has no model, one has a single class, one has no rows."""
    rows = [(30, i, int(i % 3 == 0), round((i * 7 % 11) / 11 + 0.1 * (i % 3 == 0), 1)) for i in range(47)]
    rows += [(60, i, i % 2, None) for i in range(9)] + [(90, i, 1, 0.5) for i in range(5)]
    got = {r.offset_days: r for r in backtest_quality(spark.createDataFrame(rows, "offset_days int, user_id bigint, churn int, churn_score double"), (30, 60, 90, 120)).collect()}
    own = rows[:47]
    pairs = [(a[3] > b[3]) + 0.5 * (a[3] == b[3]) for a in own if a[2] for b in own if not b[2]]
    top = sorted(own, key=lambda r: (-r[3], r[1]))[:math.ceil(0.15 * 47)]
    assert got[30].auc == pytest.approx(sum(pairs) / len(pairs)) and got[30].top_precision == pytest.approx(sum(r[2] for r in top) / len(top))
    assert (got[60].riders, got[60].mean_score, got[60].auc, got[60].top_precision) == (9, None, None, None)
    assert (got[90].auc, got[90].top_precision, got[90].mean_score) == (None, 1, 0.5)
    assert (got[120].riders, got[120].churn_rate, got[120].auc) == (0, None, None)
