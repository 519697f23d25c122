"""Vector codes against plain Python with every distance computed."""

from __future__ import annotations

import math

import numpy as np
import pytest

from marquee.llm.vector_codes import compress_vectors, farthest_points, nearest_entries, whole_distances, with_group_total

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def brute_force(rows, parts, entries, rounds):
    """Codes, errors and codebooks, one part after the other."""
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    codes, errors, books = {i: "" for i, _ in kept}, {i: 0 for i, _ in kept}, []
    for p in range(parts):
        points = [(i, v[p * width : (p + 1) * width]) for i, v in kept]
        book = [v for _, v in points[:entries]]

        def nearest(v, book=book):
            return min((sum((a - b) ** 2 for a, b in zip(v, e, strict=True)), k) for k, e in enumerate(book))

        for _ in range(rounds):
            groups = {}
            for _, v in points:
                groups.setdefault(nearest(v)[1], []).append(v)
            for k, members in groups.items():
                book[k] = [sum(column) // len(members) for column in zip(*members, strict=True)]
        for i, v in points:
            square, k = nearest(v)
            codes[i] += f"{k:02x}"
            errors[i] += square
        books.append(book)
    return {i: (codes[i], errors[i]) for i in codes}, books


def made_up_rows(count=400, width=8):
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(0, 0.2, width).astype(np.float32).tolist()) for i in range(count)]
    rows += [(count + i, rows[i][1]) for i in range(30)]  # copies
    rows += [(count + 40 + i, [0.0] * width) for i in range(5)]  # ties
    odd = [None, [None] + [0.1] * (width - 1), [float("nan")] * width, [float("inf")] + [0.0] * (width - 1)]
    return rows + [(-1 - i, v) for i, v in enumerate(odd)]


@pytest.mark.parametrize("entries", [1, 16, 64])
def test_codes_equal_brute_force(spark, entries):
    rows = made_up_rows()
    frame = spark.createDataFrame([(i, v, i % 3, "x") for i, v in rows], SCHEMA).repartition(6)
    coded, books = compress_vectors(frame, parts=4, entries=entries, rounds=2)
    want, want_books = brute_force(rows, 4, entries, 2)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in coded.collect()} == want
    assert books.entries.tolist() == want_books


def test_bounds_spare_distances_without_changing_the_result():
    draw = np.random.default_rng(1)
    points, entries = (np.floor(256 * draw.normal(0, 0.125, (n, 4))).astype(np.int64) for n in (3000, 64))
    pivots = farthest_points(entries, 6)
    number, square, computed = nearest_entries(points, whole_distances(points, pivots), entries, pivots)
    squares = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (number == squares.argmin(axis=1)).all() and (square == squares.min(axis=1)).all()
    assert computed < squares.size / 4


def test_fewer_vectors_than_entries_and_no_vectors(spark):
    coded, books = compress_vectors(spark.createDataFrame([(2, [0.5, 0.5], None, ""), (None, [0.1, 0.1], None, "")], SCHEMA), parts=2)
    assert books.entries.shape == (2, 2, 1)
    assert sorted((r["code"], r["error"]) for r in coded.collect()) == [("0000", 0), ("0101", 0)]
    none, _ = compress_vectors(spark.createDataFrame([(1, None, 1, "")], SCHEMA))
    assert none.collect() == []


def test_vectors_of_unequal_length_are_an_error(spark):
    frame = spark.createDataFrame([(1, [0.5, 0.5], 1, ""), (2, [0.5], 1, ""), (3, [0.1] * 3, 1, "")], SCHEMA).coalesce(1)
    with pytest.raises(Exception, match="differ in length"):
        compress_vectors(frame, parts=2)[0].collect()


def test_group_totals_of_frequent_rare_and_missing_groups(spark):
    rows = [(i, None if i % 5 == 0 else "often" if i % 5 < 4 else f"rare {i % 1500}", i) for i in range(3000)]
    want = {}
    for _, group, value in rows:
        want[group] = want.get(group, 0) + value
    got = with_group_total(spark.createDataFrame(rows, "id long, g string, v long"), "g", "v", "total").collect()
    assert {r["id"]: r["total"] for r in got} == {i: want[g] for i, g, _ in rows} and len(got) == len(rows)
