"""Behaviour jobs against SQL, plus referral chains and approximate sketches against exact answers."""

from __future__ import annotations

import pytest

from ridescope.operators.riders import referral_depth
from ridescope.plans import behavior as b
from tests.oracle import assert_same, duck

CASES = [
    (b.monthly_rider_behavior, b.MONTHLY_RIDER_BEHAVIOR_SQL),
    (b.temporal_riding_features, b.TEMPORAL_RIDING_FEATURES_SQL),
    (b.quarterly_churn_rate, b.QUARTERLY_CHURN_RATE_SQL),
    (b.monthly_cohort_retention, b.MONTHLY_COHORT_RETENTION_SQL),
    (b.rolling_active_riders, b.ROLLING_ACTIVE_RIDERS_SQL),
    (b.driver_activity_summary, b.DRIVER_ACTIVITY_SUMMARY_SQL),
    (b.trips_with_external_factors, b.TRIPS_WITH_EXTERNAL_FACTORS_SQL),
    (b.daily_city_demand_factors, b.DAILY_CITY_DEMAND_FACTORS_SQL),
    (b.clean_and_impute_riders, b.CLEAN_AND_IMPUTE_RIDERS_SQL),
    (b.converted_rider_coverage, b.CONVERTED_RIDER_COVERAGE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_root, sf, query, sql):
    d = f"{data_root}/{sf}"
    assert_same(query(spark, d), duck(d, sql), rel=1e-7)


def test_referral_chains(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 1), (6, 6), (7, 99), (8, 9), (9, 8), (10, 8), (11, 2)]
    df = spark.createDataFrame(rows, "user_id bigint, referred_by bigint")
    got = {r.user_id: r for r in referral_depth(df).collect()}
    assert (got[4].root_id, got[4].depth) == (1, 3)
    assert (got[1].root_id, got[1].depth, got[1].direct_referrals, got[1].downline) == (1, 0, 2, 5)
    assert (got[2].direct_referrals, got[2].downline) == (2, 3)
    assert (got[6].root_id, got[6].depth) == (6, 0)
    assert (got[7].root_id, got[7].depth) == (7, 0)
    assert got[8].depth is None and got[9].root_id is None and got[10].depth is None


def test_approx_sketches_within_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    exact = duck(d, f"""SELECT {b.CLEAN_CITY_SQL.format(c='city')} AS city, CAST(date_trunc('month', pickup_time) AS DATE) AS month,
                        count(DISTINCT user_id) AS n FROM trips WHERE user_id IS NOT NULL AND pickup_time IS NOT NULL
                        AND city IS NOT NULL GROUP BY ALL""")
    got = {(r.city, r.month): r.riders for r in b.approx_distinct_riders(spark, d).collect()}
    assert len(got) == len(exact)
    for r in exact.itertuples():
        assert abs(got[(r.city, r.month.date() if hasattr(r.month, "date") else r.month)] - r.n) <= 0.05 * r.n
    fares = duck(d, b.CT.replace("vt AS", "v0 AS") + f""" SELECT {b.CLEAN_CITY_SQL.format(c='city')} AS city, fare FROM ct
                     WHERE fare IS NOT NULL AND city IS NOT NULL""")
    for r in b.approx_fare_quantiles(spark, d).collect():
        vals = sorted(fares[fares.city == r.city].fare)
        n = len(vals)
        assert n == r.n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            import math
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
