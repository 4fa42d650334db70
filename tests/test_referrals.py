"""Referral chains and networks against plain loops: chains, stars, long and short cycles, and trees hanging off them."""

from __future__ import annotations

import random

from ridescope.operators.riders import referral_components, referral_depth
from ridescope.plans import behavior
from tests.oracle import duck

RIDERS = "user_id bigint, referred_by bigint"


def expected(referrer):
    """Per rider (component_id, component_riders, cycle_riders, on_cycle, downline) and (root, depth), by walking every chain."""
    up = {v: r if r in referrer and r != v else None for v, r in referrer.items()}
    behind, cycle, roots, parts = dict.fromkeys(up, 0), set(), {}, {v: v for v in up}

    def part(v):
        while parts[v] != v:
            v = parts[v]
        return v

    for v in up:
        seen, at = {v}, up[v]
        while at is not None and at not in seen:
            seen.add(at)
            behind[at] += 1
            at = up[at]
        if at == v:
            cycle.add(v)
        roots[v] = (None, None) if at is not None else (next(u for u in seen if up[u] is None), len(seen) - 1)
        if up[v] is not None:
            a, b = sorted((part(v), part(up[v])))
            parts[b] = a
    sizes, rings = {}, {}
    for v in up:
        sizes[part(v)] = sizes.get(part(v), 0) + 1
        rings[part(v)] = rings.get(part(v), 0) + (v in cycle)
    return {v: (part(v), sizes[part(v)], rings[part(v)], int(v in cycle), behind[v]) for v in up}, roots


def made_up():
    """Networks of several shapes side by side, a thousand ids apart."""
    rng = random.Random(5)
    shapes = [
        {v: v - 1 if v else None for v in range(75)},
        {v: 50 if v != 50 else None for v in range(90)},
        {v: (v + 1) % 67 if v < 67 else rng.randrange(v) for v in range(200)},
        {v: v ^ 1 for v in range(20)},
        {v: rng.choice([None, v, 999, *[rng.randrange(300) for _ in range(3)]]) for v in range(300)},
    ]
    return {1000 * n + v: None if r is None else 1000 * n + r for n, shape in enumerate(shapes) for v, r in shape.items()}


def test_networks_and_chains(spark):
    referrer = made_up()
    riders = spark.createDataFrame(list(referrer.items()), RIDERS)
    networks, roots = expected(referrer)
    assert {r[0]: tuple(r)[1:] for r in referral_components(riders).collect()} == networks
    for r in referral_depth(riders).collect():
        assert ((r.root_id, r.depth), r.downline) == (roots[r.user_id], networks[r.user_id][-1])
        assert r.direct_referrals == sum(up == r.user_id != v for v, up in referrer.items())


def test_no_riders(spark):
    assert referral_components(spark.createDataFrame([], RIDERS)).count() == 0


def test_latest_change_decides(spark, data_root):
    d = f"{data_root}/odd"
    referrer = {int(v): None if r != r else int(r) for v, r in duck(d, "SELECT DISTINCT user_id, referred_by::DOUBLE AS r FROM riders").itertuples(index=False)}
    for _, v, r in duck(d, "SELECT change_id, user_id, referred_by::DOUBLE AS r FROM referral_changes ORDER BY changed_at, change_id").itertuples(index=False):
        if v in referrer:
            referrer[int(v)] = None if r != r else int(r)
    got = {r[0]: tuple(r)[1:] for r in behavior.rider_referral_components(spark, d).collect()}
    assert got == expected(referrer)[0] and any(cycle for _, _, cycle, _, _ in got.values())
