"""Vector operators against brute force on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridescope.llm import hard_negatives, near_vectors, vector_codes
from ridescope.llm.common import prepare

SCHEMA = "vec_id bigint, embedding array<float>, label int, id bigint, component string, rank int, score double"
WIDTH = 8


def table(spark, rows):
    prepare(spark)
    return spark.createDataFrame([(i, None if x is None else [None if c is None else float(c) for c in x], label, 1, "clash", 2, 0.5) for i, x, label in rows], SCHEMA)


@pytest.fixture(scope="module")
def made():
    """Made-up vectors: loose and tight groups, repeated vectors, and rows that are null, zero, empty, short or not finite."""
    rng = np.random.default_rng(5)
    rows = []
    for spread in (0.01, 0.1, 0.16, 0.16, 0.25):
        centre = rng.standard_normal(WIDTH)
        centre /= np.linalg.norm(centre)
        rows += [centre + spread * rng.standard_normal(WIDTH) for _ in range(40)]
    rows += [3 * x / np.linalg.norm(x) for x in rng.standard_normal((150, WIDTH))]
    rows = [list(map(float, np.float32(x))) for x in rows]
    rows += [rows[0]] * 30 + [rows[7], [0.0] * WIDTH, [], rows[3][:5], None, [None] + rows[1][1:], [math.nan] + rows[1][1:], [math.inf] + rows[1][1:], [1e-30] * WIDTH]
    rows = [rows[i] for i in rng.permutation(len(rows))]
    return [(i, x, None if i % 31 == 0 else i % 3) for i, x in enumerate(rows)]


def is_whole(x):
    return x is not None and all(c is not None and math.isfinite(c) for c in x)


def padded(x):
    return np.array(x + [0.0] * (WIDTH - len(x)))


def whole_numbers(x):
    return [math.floor(256 * c) for c in padded(x)]


def test_near_vectors_match_brute_force(spark, made, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 7)
    got = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(table(spark, made), 0.9).collect()}
    usable = {i: padded(x) / np.linalg.norm(padded(x)) for i, x, _ in made if is_whole(x) and any(x)}
    links = {i: [j for j in usable if j != i and usable[i] @ usable[j] >= 0.9] for i in usable}
    group = {i: i for i, _, _ in made}
    for _ in usable:
        for i, others in links.items():
            group[i] = min([group[i], *[group[j] for j in others]])
    assert len(got) == len(made) and len(set(group.values())) < len(made) - 100
    for i, x, _ in made:
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (len(links.get(i, [])), group[i], group[i] == i)


def test_near_vectors_over_many_ranges_of_the_order(spark, monkeypatch):
    """Made-up pairs and one tight group among many others: with small windows and ranges, nearly all still meet."""
    monkeypatch.setattr(near_vectors, "RANGE", 500)
    monkeypatch.setattr(near_vectors, "WINDOW", 64)
    rng = np.random.default_rng(6)
    x = rng.standard_normal((2000, 32))
    x[1000:1300] = x[:300] + 0.15 * rng.standard_normal((300, 32))
    x[1300:1700] = x[1300] + 0.05 * rng.standard_normal((400, 32))
    x = x.astype(np.float32).astype(float)
    got = near_vectors.near_duplicate_vectors(table(spark, [(i, row.tolist(), 0) for i, row in enumerate(x)])).toPandas().set_index("vec_id").sort_index()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert (got.n_links <= want).all() and got.n_links.sum() >= 0.97 * want.sum()
    assert (got.component_id[1300:1700] == 1300).all()


def test_vector_codes_match_brute_force(spark, made):
    rows = vector_codes.vector_codes(table(spark, made), parts=4, size=16).collect()
    kept = [(i, np.array(whole_numbers(x)).reshape(4, -1), label) for i, x, label in made if is_whole(x)]
    books = [[part.tolist() for _, x, _ in kept[:16] for part in [x[p]]] for p in range(4)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(books[p]))

    for _ in range(2):
        used = defaultdict(list)
        for _, x, _ in kept:
            for p in range(4):
                used[p, nearest(p, x[p].tolist())[1]].append(x[p].tolist())
        for (p, e), parts in used.items():
            books[p][e] = [sum(column) // len(parts) for column in zip(*parts)]
    found = {i: ([nearest(p, x[p].tolist()) for p in range(4)], label) for i, x, label in kept}
    errors = defaultdict(int)
    for best, label in found.values():
        errors[label] += sum(d for d, _ in best)
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    assert len(rows) == len(kept)
    for r in rows:
        best, label = found[r.vec_id]
        assert (r.code, r.error, r.label_error, r.codebooks_sha256) == ("".join(f"{e:02x}" for _, e in best), sum(d for d, _ in best), errors[label], digest)


def negatives_of(rows, is_anchor):
    """For each anchor and positive, the negatives by plain loops over all rows."""
    kept = [(i, whole_numbers(x), label) for i, x, label in rows if is_whole(x) and label is not None]
    out = []
    for anchor, a, label in kept:
        if is_anchor(anchor):
            scored = sorted((-sum(p * q for p, q in zip(a, x)), i, other == label) for i, x, other in kept if i != anchor)
            for positive, i in [(-s, i) for s, i, same in scored if same][:5]:
                fit = [(j, -s) for s, j, same in scored if not same and 30 * positive <= -100 * s <= 90 * positive][:10]
                out += [(anchor, i, rank, j, positive, score) for rank, (j, score) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("held", [16, 8192])
def test_hard_negatives_match_brute_force(spark, made, monkeypatch, held):
    monkeypatch.setattr(hard_negatives, "ANCHORS", held)
    got = hard_negatives.hard_negatives(table(spark, made).repartition(3), F.col("vec_id") % 9 == 0)
    want = negatives_of(made, lambda i: i % 9 == 0)
    assert len(want) > 500 and sorted(map(tuple, got.collect())) == want


def test_ranges_of_coordinates_keep_every_row_that_can_reach_the_score():
    rng = np.random.default_rng(8)
    vectors = np.floor(256 * rng.standard_normal((900, 6)))
    vectors[:300] = vectors[0] + rng.integers(-40, 40, (300, 6))
    lengths = np.linalg.norm(vectors, axis=1)
    bucket = hard_negatives.Bucket(np.arange(900), np.zeros(900), vectors, lengths)
    ruled_out = 0
    for anchor in vectors[::30]:
        scores = vectors @ anchor
        for share in (0.5, 0.7, 0.9, 0.99, 1):
            rows = bucket.feasible(anchor, np.linalg.norm(anchor), share * scores.max())
            if rows is not None:
                ruled_out += len(vectors) - len(rows)
                assert set(np.flatnonzero(scores >= share * scores.max())) <= set(rows)
    assert ruled_out > 10_000


def test_empty_tables_and_rows_without_id(spark):
    prepare(spark)
    for rows in ([], [(None, [1.0, 2.0], 1), (None, None, None)], [(4, None, 1)], [(0, [0.0, 0.0], 0)]):
        given = table(spark, rows)
        assert near_vectors.near_duplicate_vectors(given).where("kept and n_links = 0").count() == len(rows)
        assert vector_codes.vector_codes(given).count() == sum(x is not None for _, x, _ in rows)
        assert hard_negatives.hard_negatives(given, F.col("vec_id") % 2 == 0).count() == 0
