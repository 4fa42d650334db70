"""Promotion eligibility against SQL, and the laws of the bootstrap and the arm assignment."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from ridescope.operators.demand import city_hour_pivot
from ridescope.operators.promotions import parse_arms, redemption_uplift
from ridescope.plans import promos
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_eligibility_matches_sql(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    assert_same(promos.promo_eligibility(spark, d), duck(d, promos.PROMO_ELIGIBILITY_SQL))


def test_bootstrap_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = promos.promo_value_bootstrap_ci(spark, d).collect()
    vals = duck(d, "SELECT 'segment_type' AS g, target_segment, promo_type AS v, promo_value FROM promotions "
                   "UNION ALL SELECT 'segment_metric', target_segment, success_metric, promo_value FROM promotions")
    assert len(rows) == len(vals.groupby(["g", "target_segment", "v"]))
    for r in rows:
        assert r.ci_low <= r.mean_value + 1e-12 and r.mean_value <= r.ci_high + 1e-12
        grp = vals[(vals.g == r.grouping) & (vals.target_segment == r.target_segment) & (vals.v == r.group_value)]
        x = grp.promo_value.to_numpy()
        assert len(x) == r.n
        if r.n == 1 or x.min() == x.max():
            assert r.ci_low == pytest.approx(r.mean_value) and r.ci_high == pytest.approx(r.mean_value)
        elif r.n >= 10:
            se = x.std() / math.sqrt(len(x))
            assert abs(r.ci_low - (r.mean_value - 1.96 * se)) <= 0.35 * se
            assert abs(r.ci_high - (r.mean_value + 1.96 * se)) <= 0.35 * se


def test_arm_assignment_laws(spark, data_root):
    d = f"{data_root}/sf0.01"
    arms = promos.promo_arm_assignment(spark, d).toPandas()
    elig = promos.promo_eligibility(spark, d).toPandas().set_index("promo_id")
    for pid, grp in arms.groupby("promo_id"):
        n = elig.loc[pid, "eligible_riders"]
        assert grp.riders.sum() == n
        assert abs(grp.allocation.sum() - 1) <= 0.01
        if n > 0:
            for _, r in grp.iterrows():
                assert abs(r.riders / n - r.allocation) <= 3 / math.sqrt(n)
    again = promos.promo_arm_assignment(spark, d).toPandas()
    assert sorted(map(tuple, again.values.tolist())) == sorted(map(tuple, arms.values.tolist()))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_redemption_uplift_matches_sql(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    assert_same(promos.promo_redemption_uplift(spark, d), duck(d, promos.PROMO_REDEMPTION_UPLIFT_SQL), rel=1e-7)


def test_redemption_uplift_matches_loops_over_made_up_offers(spark):
    """Made-up offers, redemptions and trips at whole hours, so that many fall on the edge of a window."""
    rng, start = random.Random(4), dt.datetime(2025, 3, 1)
    at = lambda: start + dt.timedelta(hours=rng.choice([0, 1, 719, 720, 721, rng.randrange(1500)]))
    offers = [(i, rng.choice("PQR"), rng.randrange(30), rng.choice(["Control", "A", "B"]), at()) for i in range(150)]
    offers = [(i, p, u, "A" if p == "R" and arm == "Control" else arm, t) for i, p, u, arm, t in offers]
    used = [(i, rng.choice(["P", "Q", "R", "none", None]), rng.choice([0, None, rng.randrange(30)]), rng.choice([None, at()]), rng.choice([None, 0.0, 2.5])) for i in range(300)]
    trips = [(rng.choice([0, None, rng.randrange(30)]), rng.choice([None, at(), at()]), rng.choice([None, 10.0, -3.0])) for _ in range(600)]
    first = {}
    for i, p, u, arm, t in sorted(offers, key=lambda o: (o[4], o[0])):
        first.setdefault((p, u), (arm, t))
    want = {}
    for (p, u), (arm, t) in first.items():
        own = [cost or 0 for _, q, v, when, cost in used if (q, v) == (p, u) and when and t <= when < t + dt.timedelta(days=30)]
        fares = [fare or 0 for v, when, fare in trips if v == u and when and t <= when < t + dt.timedelta(days=30)]
        total = want.setdefault((p, arm), [0, 0, 0, 0])
        for place, value in enumerate([1, bool(own), sum(own), sum(fares)]):
            total[place] += value
    got = redemption_uplift(spark.createDataFrame(offers + offers[:20], "offer_id bigint, promo_id string, user_id bigint, arm string, offered_at timestamp"),
                            spark.createDataFrame(used + used[:50], "redemption_id bigint, promo_id string, user_id bigint, redeemed_at timestamp, cost double"),
                            spark.createDataFrame(trips, "user_id bigint, pickup_time timestamp, fare double")).collect()
    assert len(got) == len(want)
    for r in got:
        riders, redeemers, cost, revenue = want[r.promo_id, r.arm]
        assert (r.riders, r.redeemers, r.cost, r.revenue) == (riders, redeemers, cost, revenue)
        control = want.get((r.promo_id, "Control"))
        if r.arm == "Control" or not control:
            assert r.uplift is None and r.roi is None
        else:
            assert r.uplift == pytest.approx(revenue / riders - control[3] / control[0])
            assert r.roi == (pytest.approx((r.uplift * riders - cost) / cost) if cost else None)


def test_arms_must_be_a_list(spark):
    rows = [("A", "['x', 'y']", "[0.5, 0.5]"), ("B", "'x', 'y'", "[0.5, 0.5]"), ("C", "['x', 'y']", "0.5, 0.5"), ("D", None, None), ("E", "['x']", "[0.5, 0.5]")]
    arms = parse_arms(spark.createDataFrame(rows, "promo_id string, ab_test_groups string, test_allocation string")).collect()
    assert [r.promo_id for r in arms if r.valid] == ["A"]


def test_every_city_has_a_column(spark):
    sessions = spark.createDataFrame([("2025-01-01 10:00:00", 1, "Norvale"), ("2025-01-01 10:30:00", 1, "Elsewhere")], "session_time string, converted int, city string")
    row = city_hour_pivot(sessions).first().asDict()
    assert row == {"hour": 10, "amberport": 0, "norvale": 1, "quintara": 0, "kestrel_bay": 0, "sunmere": 0, "tallowick": 0, "elsewhere": 1}
