"""Replica audits and neighbour searches on small made-up rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import fixity, nearest


def test_audit_finds_exactly_the_damaged_records(spark):
    pages = spark.createDataFrame([(k, f"http://a/{k}", "é" * (k * 37 % 900), "x") for k in range(300)] + [(None, None, None, None)], "page_id long, url string, html string, file string")
    archive = fixity.warc_records(pages, per_file=120)
    spans = archive.select("file", "offset", F.octet_length("record").alias("n")).toPandas().sort_values(["file", "offset"])
    assert (spans["offset"] == spans.groupby("file")["n"].cumsum() - spans["n"]).all()
    # Damage made for the test: a changed byte, a lost record and one that was not there.
    other = archive.where("record_id is null or record_id <> 17").withColumn("record", F.when(F.col("record_id") == 250, F.expr("substring(record, 2)")).otherwise(F.col("record")))
    other = other.unionByName(archive.where("record_id = 5").withColumn("offset", F.lit(10**10)))
    found = fixity.audit_replicas(archive, other).collect()
    assert sorted((r["status"], r["record_id"]) for r in found) == [("added", 5), ("changed", 250), ("missing", 17)]
    assert fixity.audit_replicas(archive, archive).count() == 0
    assert fixity.audit_replicas(archive.limit(0), archive.limit(0)).count() == 0
    assert fixity.audit_replicas(archive, archive.limit(0)).count() == 301


def test_repeated_records_are_compared_by_number(spark):
    def replica(*records):
        return spark.createDataFrame([("f", at, k, bytearray(text, "utf-8")) for k, (at, text) in enumerate(records)], "file string, offset long, record_id long, record binary")

    def found(a, b):
        return sorted((r["status"], r["offset"]) for r in fixity.audit_replicas(a, b).collect())

    once, twice = replica((0, "a"), (9, "b")), replica((0, "a"), (0, "a"), (9, "b"))
    assert found(once, twice) == [("added", 0)] and found(twice, once) == [("missing", 0)]
    assert found(replica((0, "a"), (0, "b")), replica((0, "b"), (0, "a"))) == []
    assert found(replica((0, "a"), (0, "b"), (5, "x")), replica((0, "b"), (0, "c"))) == [("changed", 0), ("missing", 5)]


def _exact(ids, rows, query, k):
    scores = (rows * rows[ids.index(query)]).sum(axis=1)
    return [i for i, _ in sorted(((i, -s) for i, s in zip(ids, scores, strict=True) if i != query), key=lambda x: (x[1], x[0]))[:k]]


def test_neighbours_by_inner_product(spark, monkeypatch):
    monkeypatch.setattr(nearest, "ROWS", 900)
    draw = np.random.default_rng(2)
    rows = draw.standard_normal((3000, 24)) * draw.uniform(0.5, 2, (3000, 1))
    rows[7] = rows[8]
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [None] * 24), (9004, [])]
    table = spark.createDataFrame([(k, r.tolist(), 1) for k, r in enumerate(rows)] + [(i, v, 1) for i, v in odd], "vec_id long, embedding array<double>, rank int")
    found = nearest.nearest_neighbours(table, table.where("vec_id % 50 = 0"), k=10).toPandas()
    ids = list(range(3000))
    hits = [len(set(_exact(ids, rows, q, 10)) & set(part["vec_id"])) / 10 for q, part in found.groupby("query_id")]
    assert len(hits) == 60 and np.mean(hits) >= 0.9
    assert found.sort_values(["query_id", "rank"])["rank"].tolist() == list(range(1, 11)) * 60
    exact = nearest.nearest_neighbours(table, table.where("vec_id in (7, 8, 100)"), k=10, share=1.0).toPandas().sort_values(["query_id", "rank"])
    assert {q: part["vec_id"].tolist() for q, part in exact.groupby("query_id")} == {q: _exact(ids, rows, q, 10) for q in (7, 8, 100)}
    assert nearest.nearest_neighbours(table.limit(0), table, k=3).count() == 0


def test_neighbours_are_complete_whatever_the_copies(spark):
    draw = np.random.default_rng(4)
    rows = draw.standard_normal((2400, 64))
    rows[::3] = rows[0]  # a large group of copies, made for the test
    table = spark.createDataFrame([(k, r.tolist()) for k, r in enumerate(rows)], "vec_id long, embedding array<double>")
    queries = table.where("vec_id % 30 = 1")
    ids = list(range(2400))
    wanted = {q: _exact(ids, rows, q, 20) for q in range(1, 2400, 30)}
    found = nearest.nearest_neighbours(table, queries, share=1.0).toPandas().sort_values(["query_id", "rank"])
    assert {q: part["vec_id"].tolist() for q, part in found.groupby("query_id")} == wanted
    part = nearest.nearest_neighbours(table, queries).toPandas()
    assert np.mean([len(set(wanted[q]) & set(near["vec_id"])) / 20 for q, near in part.groupby("query_id")]) >= 0.9
