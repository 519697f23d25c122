"""Removed repeats against a plain search for every string of every document."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.llm.repeated_text import remove_repeats

SCHEMA = "doc_id long, text string, doc string, mark int"


def brute_force(rows, length):
    first = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, text in texts:
        if i is not None:
            for at in range(len(text) - length + 1):
                string = text[at : at + length]
                first[string] = min(first.get(string, i), i)
    out = []
    for i, text in texts:
        gone = [False] * len(text)
        for at in range(len(text) - length + 1):
            if i is not None and first[text[at : at + length]] < i:
                gone[at : at + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone, strict=True) if not g)))
    return sorted(out, key=str)


def made_up_rows():
    draw = np.random.default_rng(2)

    def prose(n):
        return " ".join(draw.choice(["über", "sea", "a", "mountain", "日本", "of", "river"], n))

    passages = [prose(int(n)) for n in (12, 30, 60)]
    rows = []
    for i in range(120):
        parts = [prose(int(draw.integers(0, 25)))]
        for _ in range(int(draw.integers(0, 3))):
            passage = passages[int(draw.integers(3))]
            cut = int(draw.integers(0, len(passage) // 2))
            parts += [passage[cut : cut + int(draw.integers(20, 200))], prose(int(draw.integers(0, 8)))]
        rows.append((int(i * 7 % 121), "".join(parts)))
    rows += [(200 + i, rows[i][1]) for i in range(20)]  # whole copies
    rows += [(300, None), (301, ""), (302, "a" * 300), (303, "ab" * 100), (304, "a" * 49), (305, "a" * 60 + "b" * 60), (-5, passages[1])]
    long = prose(900)
    rows += [(400, prose(100) + long), (401, long[700:4000]), (402, prose(20) + long[1500:])]  # whole blocks in common
    rows += [rows[3], (None, passages[2]), (10, passages[0] + "!"), (306, "x" + rows[5][1])]  # repeated row, no id, one id with two texts
    return rows


@pytest.mark.parametrize(("length", "crowded"), [(50, 10_000), (50, 10), (21, 10_000)])
def test_removed_bytes_equal_a_plain_search(spark, length, crowded):
    rows = made_up_rows()
    frame = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], SCHEMA).repartition(5)
    got = [(r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in remove_repeats(frame, length, crowded).collect()]
    assert sorted(got, key=str) == brute_force(rows, length)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
