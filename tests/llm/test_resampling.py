"""Importance resampling against plain Python: features, weights, scores and the draw."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from marquee.llm.feature_hash import REACH, folded_checksum
from marquee.llm.resampling import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_in(text: str | None) -> list[str]:
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def features(text: str | None) -> list[int]:
    words = words_in(text)
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(docs, target, percent, min_words):
    source, wanted = (Counter(f for text in texts for f in features(text)) for texts in ([r[1] for r in docs], target))
    s_all, t_all = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    rows, able = {}, []
    for doc_id, text in docs:
        found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[f] + 1) * s_all / ((source[f] + 1) * t_all))) for f in found)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(found), weight, score, None]
        if len(words_in(text)) >= min_words:
            able.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(able)[: percent * len(able) // 100], 1):
        rows[doc_id][3] = rank
    return rows


def test_draw_equals_plain_python(spark):
    draw = np.random.default_rng(3)
    # Made-up texts, with odd signs, characters beyond ASCII and words longer than the table reaches.
    words = ["Apple", "pear", "ÄPFEL", "日本", "x1", "-", "\t", "a.b", "Zoo\x7fzoo", "w" * (REACH - 1), "v" * (3 * REACH + 5)]
    docs = [(i, " ".join(draw.choice(words, int(draw.integers(0, 60))))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "..."), (1003, "one"), (1004, docs[5][1])]
    target = ["apple pear apple pear", None, "x1 x1 日本"]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("doc_id", "text", "'x' as score", "1 as rank").repartition(5)
    got = resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent=10, min_words=20).collect()
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in got} == expected(docs, target, 10, 20)
    assert len(got) == len(docs)


def test_rows_without_id_are_never_drawn_and_repeats_count(spark):
    text = "word " * 30
    rows = resample(spark.createDataFrame([(None, text), (1, text), (1, text)], "doc_id long, text string"), spark.createDataFrame([("word",)], "text string"), percent=100).collect()
    assert sorted((r["doc_id"] or 0, r["rank"] or 0) for r in rows) == [(0, 0), (1, 1), (1, 2)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resample(empty, empty).collect() == []
    assert resample(spark.createDataFrame([(1, "a b")], empty.schema), empty, min_words=1, percent=100).head()["rank"] == 1


@pytest.mark.parametrize("size", [0, 1, 3, REACH - 1, REACH, REACH + 1, 5 * REACH + 7])
def test_folded_checksum_is_crc32(size):
    data = np.random.default_rng(size).integers(0, 256, size).astype(np.uint8)
    assert folded_checksum(data) == zlib.crc32(data.tobytes())
