"""Exact and near-duplicate groups, and connected components, against brute force over small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from marquee.llm import near_dedup
from marquee.llm.components import connected_components, stars
from marquee.llm.exact_dedup import EXACT_DUPLICATES_SQL, drop_exact_duplicates, exact_duplicates
from marquee.llm.hot_keys import join_facts
from marquee.llm.near_dedup import _candidates, near_duplicates

SCHEMA = "doc_id long, text string, lang string, hash string, component string"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "x", None) for i, t in rows], SCHEMA)


def _shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def _varied_texts(seed=4):
    """Made-up texts: families of copies with a few words changed, beside texts of their own."""
    draw = random.Random(seed)
    word = lambda: "w" + str(draw.randrange(3000))
    texts = []
    for size in (60, 60, 200, 12):
        base = [word() for _ in range(size)]
        for _ in range(15):
            copy = list(base)
            for _ in range(draw.randrange(0, 1 + size // 25)):
                copy[draw.randrange(size)] = word()
            texts.append(" ".join(copy))
    texts += [" ".join(word() for _ in range(draw.randrange(1, 80))) for _ in range(60)]
    return texts + [None, "", " \n ", "Two Words", "two words", "two\twords ", "one", "a b c d e f", "a b c d e f g"]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates_agree_with_sql(spark, keep):
    rows = list(enumerate(["a", "b", "a", None, "", "A", "a ", "é" * 5000, "é" * 5000, "b", "a"]))
    found = exact_duplicates(_docs(spark, rows), keep=keep).toPandas()
    documents = _docs(spark, rows).toPandas()
    with duckdb.connect() as db:
        db.register("documents", documents)
        wanted = db.execute(EXACT_DUPLICATES_SQL.format(keep={"smallest": "min", "largest": "max"}[keep])).df()
    order = lambda df: sorted(df[list(wanted.columns)].itertuples(index=False, name=None))
    assert order(found) == order(wanted)


def test_one_row_stays_for_each_text(spark):
    rows = [(3, "a"), (1, "a"), (1, "a"), (None, "a"), (None, "b"), (7, None), (8, "")]
    kept = drop_exact_duplicates(_docs(spark, rows))
    assert kept.columns == _docs(spark, rows).columns
    assert sorted((r["text"] or "", r["doc_id"]) for r in kept.collect()) == [("", 7), ("a", 1), ("b", None)]


@pytest.mark.parametrize("shingle", [4, 5])
def test_near_duplicates_agree_with_all_pairs(spark, shingle):
    texts = _varied_texts()
    sets = [_shingles(t, shingle) for t in texts]
    links = [(a, b) for b in range(len(sets)) for a in range(b) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    wanted = stars(links)
    found = near_duplicates(_docs(spark, enumerate(texts)), shingle).collect()
    assert len(links) > 50
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {k: (len(s), wanted.get(k, k)) for k, s in enumerate(sets)}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_families_larger_than_a_block_are_compared_whole(spark, monkeypatch):
    monkeypatch.setattr("marquee.llm.near_dedup.BLOCK_DOCS", 4)
    texts = _varied_texts(9)
    whole = {r["doc_id"]: r["component_id"] for r in near_duplicates(_docs(spark, enumerate(texts)), 4).collect()}
    sets = [_shingles(t, 4) for t in texts]
    wanted = stars((a, b) for b in range(len(sets)) for a in range(b) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    assert whole == {k: wanted.get(k, k) for k in range(len(texts))}


def test_near_duplicates_of_odd_rows(spark):
    found = near_duplicates(_docs(spark, [(None, "a b c d e f"), (5, "a b c d e f"), (5, "a b c d e f"), (6, "A  b c d e f")])).collect()
    assert Counter((r["doc_id"], r["component_id"], r["kept"]) for r in found) == {(None, None, True): 1, (5, 5, True): 2, (6, 5, False): 1}
    assert near_duplicates(_docs(spark, [])).count() == 0


def test_components_of_paths_hubs_and_loops(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(1, 60)] + [(500, 500), (None, 3), (900, 901)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    wanted = stars(e for e in edges if None not in e and e[0] != e[1])
    assert {r["node"]: r["component"] for r in found} == wanted and len(found) == len(wanted)


def _adjacent(keys, crowd):
    """Neighbours of each sorted order that share seven of eight key bytes, or all eight in crowded regions."""
    pairs = set()
    for tree in range(2):
        rows = sorted((k[tree], doc_id) for doc_id, k in keys.items())
        sizes = Counter(k >> 8 for k, _ in rows)
        for (j, b), (k, a) in zip(rows, rows[1:]):
            if j >> 8 == k >> 8 and (j == k or sizes[k >> 8] < crowd):
                pairs.add((a, b))
    return pairs


@pytest.mark.parametrize("batch", [3, 50, 10_000])
def test_candidates_do_not_depend_on_the_batch_size(spark, batch):
    draw = random.Random(3)
    prefixes = [-5, 0, 1, 2, 3, *range(100, 160)]
    keys = {n: [(draw.choice(prefixes[: draw.choice([2, 5, 65])]) << 8) + draw.randrange(6) for _ in range(2)] for n in range(400)}
    rows = spark.createDataFrame([(n, k) for n, k in keys.items()], "doc_id long, keys array<long>")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = {(r["a"], r["b"]) for r in _candidates(rows, crowd=40).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found == _adjacent(keys, 40)


def test_texts_of_a_large_family_in_one_group_are_sent_twice_at_most(spark, monkeypatch):
    """Made-up copies of one text with a word changed: compared texts grow with the family, not with its square."""
    monkeypatch.setattr("marquee.llm.near_dedup.BLOCK_DOCS", 20)
    sent = []
    links = near_dedup._links
    monkeypatch.setattr("marquee.llm.near_dedup._links", lambda members, *rest: sent.append(members.selectExpr("sum(size(tasks))").head()[0]) or links(members, *rest))
    base = [f"w{k}" for k in range(200)]
    texts = [" ".join([*base[:k], "other", *base[k + 1 :]]) for k in range(200)]
    found = near_duplicates(_docs(spark, enumerate(texts))).collect()
    assert {r["component_id"] for r in found} == {0}
    assert sent == [400]


def test_hot_and_rare_keys_get_their_facts(spark):
    keys = [1] * 3000 + list(range(2, 2000)) + [None]
    rows = spark.createDataFrame([(k, n) for n, k in enumerate(keys)], "key long, n long")
    facts = rows.groupBy("key").agg(F.count("*").alias("size"), F.max("n").alias("most"))
    last = {k: n for n, k in enumerate(keys)}
    assert sorted((r["n"], r["most"]) for r in join_facts(rows, facts, ["key"], len(keys)).collect()) == [(n, last[k]) for n, k in enumerate(keys) if k]
