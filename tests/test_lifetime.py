"""The lifetime model against an independent optimum, the hypergeometric formula and simulated riders."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ridescope.operators import lifetime as lt
from ridescope.plans import modeling
from tests.oracle import duck


def plain_log_likelihood(parameters, x, t, known):
    """The textbook formula for one rider."""
    r, alpha, a, b = parameters
    lg = math.lgamma
    front = lg(r + x) - lg(r) + r * math.log(alpha) + lg(a + b) + lg(b + x) - lg(b) - lg(a + b + x)
    back = (alpha + known) ** -(r + x)
    if x:
        back += a / (b + x - 1) * (alpha + t) ** -(r + x)
    return front + math.log(back)


def hypergeometric(p, q, c, z):
    total = term = 1.0
    for n in range(5000):
        term *= (p + n) * (q + n) * z / ((c + n) * (n + 1))
        total += term
    return total


def test_likelihood_and_outlook_match_the_formulas():
    for parameters in ((0.4, 3.0, 0.8, 2.5), (2.0, 20.0, 1.7, 0.6), (5.0, 60.0, 0.2, 4.0)):
        r, alpha, a, b = parameters
        for x, t, known in ((0, 0, 40), (0, 0, 0), (1, 5, 60), (7, 80, 90), (30, 200, 310)):
            own = [np.array([v]) for v in (x, t, known)]
            assert lt.log_likelihood([parameters], *own)[0, 0] == pytest.approx(plain_log_likelihood(parameters, x, t, known), abs=1e-9)
            z = 90 / (alpha + known + 90)
            c = a + b + x - 1
            odds = a / (b + x - 1) * ((alpha + known) / (alpha + t)) ** (r + x) if x else 0
            days = c / (a - 1) * (1 - (1 - z) ** (r + x) * hypergeometric(r + x, b + x, c, z)) / (1 + odds)
            alive, expected = lt.outlook(parameters, *own, 90)
            assert alive[0] == pytest.approx(1 / (1 + odds)) and expected[0] == pytest.approx(days, abs=1e-6)


def simulated(rng, n, r, alpha, a, b):
    """Made-up riders that follow the model, in whole days."""
    rows = []
    for _ in range(n):
        rate, chance, known = rng.gamma(r) / alpha, rng.beta(a, b), int(rng.integers(30, 365))
        days, now = {0}, 0.0
        while (now := now + rng.exponential(1 / rate)) < known:
            days.add(int(now))
            if rng.random() < chance:
                break
        rows.append((len(days) - 1, max(days), known))
    return rows


def test_fit_reaches_the_optimum_of_an_independent_search(spark):
    rng = np.random.default_rng(3)
    rows = simulated(rng, 4000, 0.8, 12.0, 0.9, 3.0)
    found = lt.fit_lifetimes(spark.createDataFrame(rows, "repeats bigint, last bigint, known bigint"))
    x, t, known = np.array(rows).T
    mean = lambda logs: float(lt.log_likelihood([np.exp(logs)], x, t, known).mean())
    best, at, size = -math.inf, np.zeros(4), 1.0
    while size > 1e-5:  # a random search with shrinking steps
        tries = at + size * rng.standard_normal((60, 4))
        values = [mean(p) for p in tries]
        if max(values) > best:
            best, at = max(values), tries[int(np.argmax(values))]
        else:
            size *= 0.7
    assert mean(np.log(found)) > best - 1e-5
    assert all(0.5 < f / p < 2 for f, p in zip(found, (0.8, 12.0, 0.9, 3.0)))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_rider_lifetime_value(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    got = modeling.rider_lifetime_value(spark, d).toPandas().set_index("user_id").sort_index()
    want = duck(d, """WITH ct AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) AS rn FROM trips)
          WHERE rn = 1 AND user_id IS NOT NULL AND pickup_time IS NOT NULL)
        SELECT user_id, count(DISTINCT pickup_time::DATE) AS days, coalesce(sum(fare), 0) AS spend, date_diff('day', min(pickup_time)::DATE, max(pickup_time)::DATE) AS last,
          date_diff('day', min(pickup_time)::DATE, (SELECT max(pickup_time)::DATE FROM ct)) AS known FROM ct GROUP BY user_id""").set_index("user_id").sort_index()
    assert got.index.equals(want.index) and (got.ride_days == want.days).all()
    assert np.allclose(got.day_spend, want.spend / want.days) and np.allclose(got.expected_value, got.expected_days * got.day_spend)
    assert ((got.p_alive == 1) | (got.ride_days > 1)).all() and got.p_alive.between(0, 1).all() and got.expected_days.between(0, 90).all()
    parameters = got[list(lt.PARAMETERS)].drop_duplicates().to_numpy()
    assert len(parameters) == 1 and ((parameters >= 0.001) & (parameters <= 1000)).all()
    days, last, known = want[["days", "last", "known"]].to_numpy().T
    mean = lambda p: lt.log_likelihood([p], days - 1, last, known).mean()
    rng = np.random.default_rng(1)
    assert all(mean(np.clip(parameters[0] * np.exp(s * rng.standard_normal(4)), 0.001, 1000)) < mean(parameters[0]) + 1e-6 for s in (0.01, 0.1, 0.5, 2) for _ in range(100))
