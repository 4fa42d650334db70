"""Wide table and correlation against SQL; MI queries against the direct estimator on the same rows."""

from __future__ import annotations

import pytest

from ridescope.operators.relevance import mutual_information_brute
from ridescope.plans import relevance as rp
from ridescope.plans.churn import churn_frame
from ridescope.plans.common import Tables
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [(rp.first_session_per_rider, rp.FIRST_SESSION_PER_RIDER_SQL),
                                       (rp.trip_churn_correlation, rp.TRIP_CHURN_CORRELATION_SQL)],
                         ids=["first_session_per_rider", "trip_churn_correlation"])
def test_matches_sql(spark, data_root, sf, query, sql):
    d = f"{data_root}/{sf}"
    assert_same(query(spark, d), duck(d, sql), rel=1e-7)


def test_wide_table_one_row_per_trip(spark, data_root):
    d = f"{data_root}/odd"
    w = rp.trip_wide_table(spark, d)
    assert w.columns[:len(rp.WIDE_SHOWN)] == rp.WIDE_SHOWN
    n_trips = duck(d, "SELECT count(DISTINCT trip_id) AS n FROM trips").n[0]
    assert w.count() == n_trips == w.select("trip_id").distinct().count()


def test_leak_free_mi_matches_direct_estimate(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {r.feature: r.mi for r in rp.leak_free_mutual_information(spark, d).collect()}
    ds = churn_frame(Tables(spark, d)).toPandas()
    for f in rp.LEAK_FREE_MI_FEATURES:
        exact = mutual_information_brute(ds[f].astype(float).to_numpy(), ds["churn"].to_numpy())
        assert abs(got[f] - exact) <= max(0.02, 0.1 * exact), (f, got[f], exact)


def test_leak_free_mi_of_surges_apart_by_their_last_bit(spark, tmp_path):
    surges = {1: 1.0, 2: 0.9999999999999999, 3: 1.5, 4: 1.7, 5: 2.0}
    trips = [(user * 10 + n, user, start, 10.0, 1.0, surge) for user, surge in surges.items()
             for n, start in enumerate(["2025-01-01 10:00:00", "2025-03-01 10:00:00"][:1 if user < 3 else 2])]
    (spark.createDataFrame(trips, "trip_id long, user_id long, start string, fare double, tip double, surge_multiplier double")
     .selectExpr("*", "timestamp(start) AS pickup_time", "timestamp(start) AS loaded_at").drop("start").write.parquet(f"{tmp_path}/trips.parquet"))
    (spark.createDataFrame([(user,) for user in surges], "user_id long")
     .selectExpr("user_id", "timestamp('2024-12-01') AS signup_date", "'Gold' AS loyalty_status", "'Norvale' AS city", "30D AS age",
                 "4D AS avg_rating_given", "0.5D AS churn_prob", "CAST(NULL AS BIGINT) AS referred_by").write.parquet(f"{tmp_path}/riders.parquet"))
    got = {r.feature: r.mi for r in rp.leak_free_mutual_information(spark, str(tmp_path)).collect()}
    exact = mutual_information_brute(list(surges.values()), [1, 1, 0, 0, 0])
    assert got["avg_surge"] == pytest.approx(exact, abs=1e-9)
