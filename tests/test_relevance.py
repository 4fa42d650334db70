"""Mutual information against the direct O(n^2) estimator, and Pearson correlation by hand."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridescope.operators.relevance import (mutual_information, mutual_information_brute, target_correlation,
                                           value_counts_long)


def _mi(spark, x, y, buckets=4):
    df = spark.createDataFrame([(None if v is None else float(v), int(lab)) for v, lab in zip(x, y)], "f double, label int")
    out = mutual_information(value_counts_long(df, ["f"], "label"), buckets=buckets).collect()
    return out[0].mi


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_continuous_matches_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    n = 300
    y = rng.integers(0, 2, n)
    x = rng.normal(size=n) + 1.5 * y
    assert _mi(spark, x, y) == pytest.approx(mutual_information_brute(x, y), abs=1e-9)


def test_heavy_integer_ties_match_brute_force(spark):
    rng = np.random.default_rng(5)
    n = 400
    y = rng.integers(0, 3, n)
    x = np.floor(rng.exponential(scale=4, size=n) + 2 * y)
    x[:150] = 0.0
    assert _mi(spark, x, y, buckets=8) == pytest.approx(mutual_information_brute(x, y), abs=1e-9)


@pytest.mark.parametrize("seed", [2, 7])
def test_decimal_ties_within_tolerance(spark, seed):
    # Distances between decimals round, so x +/- r can fall either side of a tied value.
    rng = np.random.default_rng(seed)
    n = 200
    y = rng.integers(0, 3, n)
    x = np.round(rng.exponential(size=n) + y, 1)
    x[:60] = 0.0
    exact = mutual_information_brute(x, y)
    assert abs(_mi(spark, x, y) - exact) <= max(0.02, 0.1 * exact)


def test_nulls_become_zero_and_singleton_class_dropped(spark):
    x = [1.0, None, 3.0, 4.0, 10.0, 11.0, 12.0, 0.0, 5.0]
    y = [0, 0, 0, 0, 1, 1, 1, 1, 2]
    xx = [0.0 if v is None else v for v in x]
    assert _mi(spark, x, y) == pytest.approx(mutual_information_brute(xx, y), abs=1e-9)


@pytest.mark.parametrize("sign", [1, -1])
def test_values_apart_by_their_last_bit(spark, sign):
    x = [sign * v for v in (1.0, float(np.nextafter(1.0, 0.0)), 5.0, 6.0, 7.5)]
    y = [0, 0, 1, 1, 1]
    assert _mi(spark, x, y) == pytest.approx(mutual_information_brute(x, y), abs=1e-9)


def test_separated_classes_near_ln2(spark):
    x = list(range(100)) + list(range(1000, 1100))
    y = [0] * 100 + [1] * 100
    assert _mi(spark, x, y) == pytest.approx(np.log(2), abs=0.02)


def test_correlation_pairwise_complete(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 5.0, 5.0), (4.0, 3.0, 5.0), (None, 9.0, 5.0),
                                (7.0, None, 5.0), (float("nan"), 2.0, 5.0)], "a double, t double, c double")
    rows = {r.feature: r for r in target_correlation(df, ["a", "c"], "t").collect()}
    assert rows["a"].r == pytest.approx(0.327327, abs=1e-6)
    assert rows["a"].n_pairs == 3
    assert rows["c"].r is None


def test_range_borders_are_computed_once(spark):
    rows = spark.range(200).select((F.col("id") % 2).alias("label"), F.sqrt("id").alias("f"))
    ranked = mutual_information(value_counts_long(rows, ["f"], "label"), buckets=4)
    assert "percentile_approx" not in ranked._jdf.queryExecution().toString()
