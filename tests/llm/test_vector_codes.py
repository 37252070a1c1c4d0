"""Vector codes against a plain computation that compares every vector with every entry."""

from __future__ import annotations

import math

import numpy as np
import pytest

from eventide.llm.vector_codes import EntryTree, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error int"


def plainly(rows: list[tuple], parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[dict, list]:
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    cut = len(kept[0][1]) // parts
    vectors = np.array([v for _, v in kept]).reshape(-1, parts, cut)
    start = sorted(range(len(kept)), key=lambda k: kept[k])[:entries]
    books = vectors[start].swapaxes(0, 1).copy()
    distances = lambda: ((vectors[:, :, None] - books[None]) ** 2).sum(axis=3)
    for _ in range(rounds):
        nearest = distances().argmin(axis=2)
        for part in range(parts):
            for entry in set(nearest[:, part].tolist()):
                books[part, entry] = vectors[nearest[:, part] == entry, part].sum(axis=0) // (nearest[:, part] == entry).sum()
    d = distances()
    return sorted((i, bytes(c), int(e)) for (i, _), c, e in zip(kept, d.argmin(axis=2).tolist(), d.min(axis=2).sum(axis=1))), books.tolist()


@pytest.mark.parametrize("n", [900, 40])
def test_equals_a_plain_computation(spark, n):
    rng = np.random.default_rng(n)
    middles = rng.normal(0, 1, (30, 16))
    rows = [(i, np.float32(middles[i % 30] + rng.normal(0, 0.2, 16)).tolist()) for i in rng.permutation(n).tolist()]
    rows += [(2 * n + k, np.float32(rng.integers(-1, 2, 16)).tolist()) for k in range(60)]  # many ties
    rows += rows[:5] + [(5000, None), (5001, [None, *[0.5] * 15]), (5002, [math.inf, *[0.5] * 15]), (-5, [*[0.5] * 15, math.nan])]
    docs = spark.createDataFrame([(i, v, i % 3, "x", 1) for i, v in rows], SCHEMA).repartition(5)
    codes, books = vector_codes(docs)
    expected, expected_books = plainly(rows)
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in codes.collect()) == expected
    assert books.tolist() == expected_books


def test_large_numbers_and_other_lengths(spark):
    rows = [(i, [1e5 + i, -1e5, 3.0, float(i)]) for i in range(30)] + [(90, [1.0]), (91, [])]
    codes, _ = vector_codes(spark.createDataFrame([(i, v, None, None, None) for i, v in rows], SCHEMA), entries=10)
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in codes.collect()) == plainly(rows[:30], entries=10)[0]


def test_tree_finds_the_first_nearest_entry():
    rng = np.random.default_rng(3)
    entries, queries = rng.integers(-3, 4, (256, 3)), rng.integers(-5, 6, (2000, 3))
    distances = ((queries[:, None] - entries) ** 2).sum(axis=2)
    nearest, least = EntryTree(entries).nearest(queries)
    assert (nearest == distances.argmin(axis=1)).all() and (least == distances.min(axis=1)).all()


def test_no_usable_vectors(spark):
    for rows in ([], [(1, None, 1, None, None)]):
        codes, books = vector_codes(spark.createDataFrame(rows, SCHEMA))
        assert codes.count() == 0 and books.size == 0
