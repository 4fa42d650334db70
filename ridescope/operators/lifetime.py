"""What a rider is worth in future: a BG/NBD model of how often riders ride and when they stop.

A rider rides at its own rate, drawn from a gamma distribution (shape ``r``, rate ``alpha``), and after each ride
day stops for good with its own chance, drawn from a beta distribution (``a``, ``b``). How many days a rider
rode again, when last, and how long it has been known say all the model needs, so the likelihood is summed over
the distinct combinations of the three. Their number is bounded by the days of data, not by the riders.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridescope.session import cut_lineage

PARAMETERS = ("r", "alpha", "a", "b")
#: All four parameters lie within these.
LOWEST, HIGHEST = 0.001, 1000.0
#: Places at which the chance to stop is averaged for the expected number of days.
NODES = 64


def ride_histories(trips: DataFrame) -> DataFrame:
    """Per rider of current trips: ``ride_days``, ``spend``, ``repeats`` (ride days after the first), ``last`` and ``known`` (days from the first to the last and to the latest of all)."""
    t = trips.where("user_id is not null and pickup_time is not null")
    ref = t.agg(F.to_date(F.max("pickup_time"))).scalar()
    days = t.groupBy("user_id", F.to_date("pickup_time").alias("day")).agg(F.sum("fare").alias("spend"))
    return (days.groupBy("user_id").agg(F.count(F.lit(1)).alias("ride_days"), F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"),
                                        F.min("day").alias("first_day"), F.max("day").alias("last_day"))
            .select("user_id", "ride_days", "spend", (F.col("ride_days") - 1).alias("repeats"),
                    F.date_diff("last_day", "first_day").cast("bigint").alias("last"), F.date_diff(ref, F.col("first_day")).cast("bigint").alias("known")))


def log_gamma(z: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers: Stirling's series eight steps further on."""
    w = z + 8
    steps = np.log(np.multiply.reduce([z + i for i in range(8)]))
    return (w - 0.5) * np.log(w) - w + 0.5 * np.log(2 * np.pi) + 1 / (12 * w) - 1 / (360 * w ** 3) + 1 / (1260 * w ** 5) - 1 / (1680 * w ** 7) - steps


def log_likelihood(points: np.ndarray, repeats: np.ndarray, last: np.ndarray, known: np.ndarray) -> np.ndarray:
    """One row for each of ``points`` (r, alpha, a, b), one column for each history."""
    r, alpha, a, b = np.asarray(points, float).T[:, :, None]
    x = np.asarray(repeats, float)[None]
    rides = log_gamma(r + x) - log_gamma(r) + r * np.log(alpha) + log_gamma(a + b) - log_gamma(b) + log_gamma(b + x) - log_gamma(a + b + x)
    active = -(r + x) * np.log(alpha + known)
    with np.errstate(divide="ignore"):
        stopped = np.where(x > 0, np.log(a) - np.log(np.maximum(b + x - 1, 0)) - (r + x) * np.log(alpha + last), -np.inf)
    return rides + np.logaddexp(active, stopped)


def climb(mean_at: Callable[[np.ndarray], np.ndarray], turns: int = 60, gain: float = 1e-9) -> np.ndarray:
    """The parameters within the limits at which ``mean_at`` is largest.

    Works on logarithms: from the best point of a coarse grid, Newton steps of several lengths and directions between the
    curved and the steepest are tried at once, so each turn costs two calls however many points it looks at.
    """
    low, high = np.log(LOWEST), np.log(HIGHEST)
    grid = np.log(list(itertools.product((0.3, 1, 4), (2, 15, 100), (0.1, 0.7, 5), (0.3, 2, 15))))
    values = mean_at(np.exp(grid))
    at, best = grid[values.argmax()], values.max()
    h, own = 1e-3, np.eye(4)
    pairs = list(itertools.combinations(range(4), 2))
    around = np.array([*(s * own[i] for i in range(4) for s in (1, -1)), *(s * own[i] + t * own[j] for i, j in pairs for s in (1, -1) for t in (1, -1))]) * h
    for _ in range(turns):
        near = mean_at(np.exp(at + around))
        slope = (near[0:8:2] - near[1:8:2]) / (2 * h)
        bend = np.diag((near[0:8:2] + near[1:8:2] - 2 * best) / h ** 2)
        for place, (i, j) in enumerate(pairs):
            pp, pm, mp, mm = near[8 + 4 * place:12 + 4 * place]
            bend[i, j] = bend[j, i] = (pp - pm - mp + mm) / (4 * h * h)
        free = ~((at <= low) & (slope < 0) | (at >= high) & (slope > 0))
        if not free.any():
            break
        sizes, directions = np.linalg.eigh(bend[np.ix_(free, free)])
        along = directions.T @ slope[free]
        tried = []
        for least, length in itertools.product(10.0 ** np.arange(-7, 2), (1, 0.3, 3)):
            step = np.zeros(4)
            step[free] = directions @ (along / np.maximum(np.abs(sizes), least)) * length
            tried.append(np.clip(at + step / max(1, np.abs(step).max() / 2), low, high))
        values = mean_at(np.exp(tried))
        if not values.max() > best + gain:
            break
        at, best = tried[int(values.argmax())], values.max()
    return np.exp(at)


def fit_lifetimes(histories: DataFrame) -> np.ndarray:
    """The r, alpha, a, b under which the histories are likeliest."""
    groups = cut_lineage(histories.groupBy("repeats", "last", "known").agg(F.count(F.lit(1)).alias("riders")))
    riders = groups.agg(F.sum("riders")).first()[0]

    def mean_at(points: np.ndarray) -> np.ndarray:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(points))
            for batch in batches:
                repeats, last, known, n = (batch[name].to_numpy() for name in ("repeats", "last", "known", "riders"))
                total += log_likelihood(points, repeats, last, known) @ n
            yield pa.RecordBatch.from_pydict({"point": np.arange(len(points)), "total": total})

        found = groups.mapInArrow(sums, "point bigint, total double").groupBy("point").agg(F.sum("total").alias("total")).toArrow()
        out = np.empty(len(points))
        out[found["point"].to_numpy()] = found["total"].to_numpy() / riders
        return out

    return climb(mean_at)


def _stopping_chances(a: float, b: float) -> tuple[np.ndarray, np.ndarray]:
    """Places and weights by which smooth functions are averaged over a beta distribution (Gauss-Jacobi)."""
    p, q, n = b - 1, a - 1, np.arange(1, NODES)
    double = 2 * n + p + q
    middle = np.concatenate([[(q - p) / (p + q + 2)], (q * q - p * p) / (double * (double + 2))])
    side = 4 * n * (n + p) * (n + q) / (double ** 2 * (double + 1))
    side[0] *= 1 / n[0]
    side[1:] *= (n[1:] + p + q) / (double[1:] - 1)
    places, vectors = np.linalg.eigh(np.diag(middle) + np.diag(np.sqrt(side), 1) + np.diag(np.sqrt(side), -1))
    return (1 + places) / 2, vectors[0] ** 2


def outlook(parameters: np.ndarray, repeats: np.ndarray, last: np.ndarray, known: np.ndarray, days: int) -> tuple[np.ndarray, np.ndarray]:
    """For each history the chance that the rider still rides, and its expected ride days in the next ``days``."""
    r, alpha, a, b = map(float, parameters)
    x = repeats.astype(float)
    with np.errstate(divide="ignore", over="ignore", invalid="ignore"):
        odds = np.log(a) - np.log(b + x - 1) + (r + x) * (np.log(alpha + known) - np.log(alpha + last))
        alive = np.where(x > 0, 1 / (1 + np.exp(odds)), 1.0)
    expected = np.zeros(len(x))
    for count in np.unique(repeats):
        own = repeats == count
        chance, weight = _stopping_chances(a, b + float(count))
        chance = np.maximum(chance, 1e-300)
        lasting = -np.expm1(-(r + count) * np.log1p(chance * days / (alpha + known[own, None]))) / chance
        expected[own] = lasting @ weight
    return alive, alive * expected


def lifetime_value(trips: DataFrame, days: int = 90) -> DataFrame:
    """Expected ride days and spend of each rider with current trips over the next ``days`` days, with the fitted parameters."""
    histories = cut_lineage(ride_histories(trips))
    if histories.isEmpty():
        parameters = np.ones(4)
    else:
        parameters = fit_lifetimes(histories)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alive, expected = outlook(parameters, *(batch[name].to_numpy() for name in ("repeats", "last", "known")), days)
            yield pa.RecordBatch.from_arrays([batch["user_id"], batch["ride_days"], batch["spend"], pa.array(alive), pa.array(expected)],
                                             ["user_id", "ride_days", "spend", "p_alive", "expected_days"])

    scored = histories.mapInArrow(work, "user_id bigint, ride_days bigint, spend double, p_alive double, expected_days double")
    day_spend = F.col("spend") / F.col("ride_days")
    return scored.select("user_id", "ride_days", day_spend.alias("day_spend"), "p_alive", "expected_days", (F.col("expected_days") * day_spend).alias("expected_value"),
                         *[F.lit(float(value)).alias(name) for name, value in zip(PARAMETERS, parameters)])
