"""Collaborators, revenue and audit jobs on small rows made up for the tests."""

from __future__ import annotations

from itertools import combinations

import pytest

from marquee.functions.fields import parse_quoted
from marquee.plans.audits import LINKS, dangling_ids
from marquee.plans.people import pairs_within_titles
from marquee.plans.revenue import driver_strength, market_shares, matched_titles


@pytest.mark.parametrize("block", [2, 7, 1000])
def test_pairs_of_large_titles_are_complete_for_any_block_size(spark, block):
    casts = {"t1": range(40), "t2": range(20, 60), "t3": [3, 55], "t4": [99]}
    credits = spark.createDataFrame([(t, f"p{p:02}") for t, people in casts.items() for p in people], "tconst string, nconst string")
    got = sorted(map(tuple, pairs_within_titles(credits, block).collect()))
    busy = {p for p in range(100) if sum(p in people for people in casts.values()) > 1}
    assert got == sorted((t, f"p{a:02}", f"p{b:02}") for t, people in casts.items() for a, b in combinations(sorted(busy & {*people}), 2))


def test_nearest_year_then_votes_then_id_wins_and_case_does_not_matter(spark):
    catalog = spark.createDataFrame(
        [("t1", "The  Sea ", 2000, 5), ("t2", "the sea", 2001, 9), ("t3", "THE SEA", 2001, 9), ("t4", "The Sea", 2003, 99), ("t5", "The Sea", None, 1), ("t6", "Öl", 1990, None)],
        "tconst string, primaryTitle string, startYear int, numVotes int",
    )
    records = [("The Sea", 2000), (" tHe   sea", 2001), ("The Sea", 2002), ("The Sea", None), ("The Sea", 1990), ("öl", 1991), (None, 2000)]
    frame = spark.createDataFrame([(t, "S", 1, y) for t, y in records], "title string, studio string, lifetime_gross long, release_year int")
    got = {(r["title"], r["release_year"]): (r["n_candidates"], r["tconst"]) for r in matched_titles(frame, catalog).collect()}
    assert got == dict(zip(records, [(3, "t1"), (3, "t2"), (3, "t4"), (0, None), (0, None), (1, "t6")], strict=False))


def test_shares_sum_to_one_and_a_missing_year_has_no_share_before(spark):
    rows = [("a", "X", 30, 2000), ("b", "X", 30, 2000), ("c", "Y", 60, 2000), ("d", "X", 5, 2001), ("e", "Y", 7, 2002), ("f", "Z", 0, 1990), (None, None, 9, 2000)]
    got = market_shares(spark.createDataFrame(rows, "title string, studio string, lifetime_gross long, release_year int")).collect()
    by_key = {(r["release_year"], r["studio"]): (r["share"], r["rank"], r["previous_share"]) for r in got}
    assert by_key == {(2000, "X"): (0.5, 1, None), (2000, "Y"): (0.5, 1, None), (2001, "X"): (1.0, 1, 0.5), (2002, "Y"): (1.0, 1, None), (1990, "Z"): (None, 1, None)}


def test_driver_strength_is_the_same_in_any_currency(spark):
    rows = [("A", 1, 10), ("A", 2, 30), ("B", 3, 50), ("B", 4, 50), (None, 5, 7), ("A", 6, None)]

    def strengths(factor):
        frame = spark.createDataFrame([(s, y, None if g is None else g * factor, None) for s, y, g in rows], "studio string, year int, lifetime_gross long, none string")
        return {r["factor"]: tuple(r)[1:] for r in driver_strength(frame, ("studio", "year", "none")).collect()}

    one, many = strengths(1), strengths(1_000_003)
    # Studio means are 20 and 50 around 35: 900 of a total of 1100.
    assert one["studio"] == pytest.approx((4, 2, 900 / 1100, 1 - (1 - 900 / 1100) * 3 / 2))
    assert one["year"] == (5, 5, 1.0, None) and one["none"] == (0, 0, None, None)
    assert many["studio"] == pytest.approx(one["studio"], abs=1e-12)


def test_equal_grosses_leave_nothing_to_explain(spark):
    frame = spark.createDataFrame([("A", 2_999_999_999), ("B", 2_999_999_999), ("B", 2_999_999_999)], "studio string, lifetime_gross long")
    assert tuple(driver_strength(frame, ("studio",)).head()) == ("studio", 3, 2, None, None)


def test_dangling_ids_of_empty_tables_report_zeros(spark):
    columns = {}
    for source, column, target, key in LINKS:
        columns.setdefault(source, set()).add(column)
        columns.setdefault(target, set()).add(key)
    tables = {name: spark.createDataFrame([], ", ".join(f"{c} string" for c in sorted(names))) for name, names in columns.items()}
    tables["title_crew"] = spark.createDataFrame([("t1", "n1,n1,,\\N", "n2")], "tconst string, directors string, writers string")
    tables["name_basics"] = spark.createDataFrame([("n2", "t1,t2")], "nconst string, knownForTitles string")
    got = {tuple(r)[:2]: tuple(r)[3:] for r in dangling_ids(tables).collect()}
    assert len(got) == len(LINKS)
    assert {k: v for k, v in got.items() if v != (0, 0, 0)} == {
        ("title_crew", "tconst"): (1, 1, 1), ("title_crew", "directors"): (2, 2, 1), ("title_crew", "writers"): (1, 0, 0), ("name_basics", "knownForTitles"): (2, 2, 2)
    }


@pytest.mark.parametrize(
    ("line", "fields"),
    [
        ('7,He said "no, never" twice,WB', ["7", 'He said "no, never" twice', "WB"]),
        ('7,"A ""b, c"" d",WB', ["7", 'A "b, c" d', "WB"]),
        ('7,"open, to the end', ["7", '"open', " to the end"]),
        ("7,,WB", ["7", None, "WB"]),
    ],
)
def test_commas_inside_quotes_do_not_split(spark, line, fields):
    row = parse_quoted(spark.createDataFrame([(line,)], "line string"), ["a", "b", "c"]).head()
    assert [row["a"], row["b"], row["c"]] == fields
