"""Exact quantiles against numpy, with brackets narrowed several times."""

from __future__ import annotations

import numpy as np
import pytest

from ridescope.functions.quantiles import exact_quantiles


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(2)
    columns = {"normal": rng.standard_normal(30_000), "ties": rng.integers(0, 7, 20_000).astype(float), "one": np.array([4.5]), "two": np.array([1.0, 2.0]),
               "constant": np.full(9000, -1.0), "edge of many ties": np.concatenate([np.zeros(6000), 1 + rng.random(6000)]),
               "skewed": np.exp(5 * rng.standard_normal(25_000))}
    rows = [(name, float(v)) for name, values in columns.items() for v in values]
    shares = [0, 0.001, 0.25, 0.5, 0.75, 0.9999, 1]
    got = exact_quantiles(spark.createDataFrame(rows, "name string, value double"), ["name"], shares, few=300).collect()
    assert {r.name for r in got} == set(columns)
    for r in got:
        assert r.quantiles == pytest.approx(np.quantile(columns[r.name], shares).tolist(), rel=1e-12)
