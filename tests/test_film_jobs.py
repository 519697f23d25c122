"""Film pages, rivals, track records, similar movies, separation and forecasts on small rows made up for the tests."""

from __future__ import annotations

import datetime
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from marquee.plans.films import competition, json_strings, pages, release_dates, track_records
from marquee.plans.forecast import fit_forecast, forecast_errors, forecasts
from marquee.plans.people import distances
from marquee.plans.similar import liked_together


@pytest.mark.parametrize(
    ("text", "strings"),
    [
        ('["A", "B \\"x\\" \\u00e9"]', ["A", 'B "x" é']),
        (" [ ] ", []),
        ('[""]', [""]),
        ('["A", 1]', None),
        ('["A", null]', None),
        ('["A"] x', None),
        ('["A",]', None),
        ('"A"', None),
        ('[["A"]]', None),
        ("\\N", None),
        ("", None),
        (None, None),
        ('["' + "long \\n" * 50_000 + '"]', ["long \n" * 50_000]),
    ],
)
def test_only_lists_of_strings_are_read(spark, text, strings):
    assert spark.createDataFrame([(text,)], "text string").select(json_strings(F.col("text"))).head()[0] == strings


def test_pages_keep_order_and_drop_repeats(spark):
    exports = {
        "title_basics": spark.createDataFrame(
            [(t, "movie", t.upper(), "x", "0", "1990", "\\N", "90", "Drama") for t in ("t1", "t2")],
            "tconst string, titleType string, primaryTitle string, originalTitle string, isAdult string, startYear string, endYear string, runtimeMinutes string, genres string",
        ),
        "title_ratings": spark.createDataFrame([("t1", "6.7", "5"), ("t2", "good", "5")], "tconst string, averageRating string, numVotes string"),
        "title_crew": spark.createDataFrame([("t1", "n2,n1,,n2,\\N", None)], "tconst string, directors string, writers string"),
        "title_principals": spark.createDataFrame(
            [("t1", "10", "n1", "actor", "\\N", '["Z", "A"]'), ("t1", "2", "n9", "self", "\\N", "\\N"), ("t1", "\\N", "n1", "writer", "book", "\\N"), ("t1", "2", "\\N", "\\N", "\\N", "\\N")],
            "tconst string, ordering string, nconst string, category string, job string, characters string",
        ),
        "name_basics": spark.createDataFrame([("n1", "One"), ("n2", "\\N")], "nconst string, primaryName string"),
    }
    one, two = sorted(map(tuple, pages(exports).collect()))
    credits = [(2, "n9", None, "self", None, None), (2, None, None, None, None, None), (10, "n1", "One", "actor", None, ["Z", "A"]), (None, "n1", "One", "writer", "book", None)]
    assert one == ("t1", "T1", 1990, 6.7, [("n2", None), ("n1", "One")], [], credits)
    assert two == ("t2", "T2", 1990, None, [], [], [])


def test_rivals_equal_comparing_every_pair(spark):
    day = datetime.date(2000, 2, 25)
    genres = ["a|b", "b", "c", "(no genres listed)", None, "a|a|c", "a|b"]
    films = [(f"t{i:02}", day + datetime.timedelta(days=i * i % 23), None if i % 5 == 0 else i * 1000, genres[i % 7]) for i in range(40)]
    films.append(("alone", datetime.date(1950, 1, 1), 7, "a"))
    got = {r["imdbId"]: tuple(r)[3:] for r in competition(spark.createDataFrame(films, "imdbId string, release_date date, lifetime_gross long, genres string")).collect()}
    labels = lambda g: {*(g or "").split("|")} - {"", "(no genres listed)"}
    expected = {}
    for name, date, _, own in films:
        rivals = [f for f in films if f[0] != name and abs((f[1] - date).days) <= 7]
        known = [f[2] for f in rivals if f[2] is not None]
        expected[name] = (len(rivals), sum(known) if known else None, sum(bool(labels(f[3]) & labels(own)) for f in rivals))
    assert got == expected


def test_only_real_days_are_release_dates(spark):
    rows = [("a", "2001-02-30"), ("a", "2001-03-01"), ("a", "2000-1-01"), ("b", "2001-01-01 "), ("c", None), ("d", "0000-01-01"), ("a", "2002-01-01")]
    assert [tuple(r) for r in release_dates(spark.createDataFrame(rows, "imdbId string, releaseDate string")).collect()] == [("a", datetime.date(2001, 3, 1))]


def test_films_of_the_same_year_do_not_count_as_earlier(spark):
    films = [("t1", 1990, 5.0, 100), ("t2", 1990, None, 300), ("t3", 1995, 9.0, None), ("t4", 2000, 1.0, 1), ("t5", None, 2.0, 2)]
    credits = [(t, "p") for t in ("t1", "t2", "t3", "t4", "t5")] + [("t3", "q")]
    frame = spark.createDataFrame(films, "tconst string, startYear int, rating double, gross long")
    got = {(r["tconst"], r["nconst"]): tuple(r)[3:] for r in track_records(frame, spark.createDataFrame(credits, "tconst string, nconst string")).collect()}
    assert got == {("t1", "p"): (0, None, None), ("t2", "p"): (0, None, None), ("t3", "p"): (2, 5.0, 200.0), ("t4", "p"): (3, 7.0, 200.0), ("t3", "q"): (0, None, None)}


@pytest.mark.parametrize("block", [3, 512])
def test_similar_movies_equal_comparing_every_pair(spark, block):
    likes = {(u, m) for u in range(30) for m in range(25) if (u * 7 + m * m) % 5 < 2} | {(99, 77)}
    fans = defaultdict(set)
    for user, movie in likes:
        fans[movie].add(user)
    expected = []
    for movie in fans:
        near = sorted((-len(fans[movie] & fans[m]) / len(fans[movie] | fans[m]), m) for m in fans if m != movie and fans[movie] & fans[m])
        expected += [(movie, rank, m, len(fans[movie] & fans[m]), -s) for rank, (s, m) in enumerate(near[:10], 1)]
    got = liked_together(spark.createDataFrame(sorted(likes), "userId long, movieId long"), block=block)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_pairs_of_liked_movies_stay_in_a_task_and_ties_go_to_the_smaller_id(spark, capsys):
    # Movie 1 has half its users in common with movie 4, which has one user, and with movie 8, which has four.
    likes = [(1, 1), (2, 1), (1, 4), (1, 8), (2, 8), (3, 8), (4, 8), (None, 9)]
    got = liked_together(spark.createDataFrame(likes, "userId long, movieId long"), k=1)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 4, 1, 0.5), (4, 1, 1, 1, 0.5), (8, 1, 1, 2, 0.5)]
    got.explain()
    assert "Join [userId" not in capsys.readouterr().out


def test_separation_follows_long_chains_and_leaves_strangers_out(spark):
    films = [(f"t{i}", (f"p{i:02}", f"p{i + 1:02}")) for i in range(12)] + [("x1", ("p00", "p05")), ("y", ("s1", "s2")), ("x2", ("p00",))]
    credits = spark.createDataFrame([(t, p) for t, people in films for p in people], "tconst string, nconst string")
    got = {r["nconst"]: r["distance"] for r in distances(credits, spark.createDataFrame([("p00", "\\N")], "nconst string, primaryName string")).collect()}
    links = {pair for _, people in films for pair in combinations(people, 2)}
    expected, step = {"p00": 0}, 0
    while step in expected.values():
        near = {b if a in expected else a for a, b in links if (a in expected) != (b in expected)}
        step += 1
        expected |= dict.fromkeys(near, step)
    assert got == expected | {"s1": None, "s2": None}
    assert distances(credits.limit(0), spark.createDataFrame([], "nconst string, primaryName string")).isEmpty()


def _films(spark, later: int = 1):
    """Gross that follows from the studio alone; ``later`` multiplies that of the test years."""
    studios = {"Big": 900_000, "Mid": 300_000, "Low": 10_000, None: 50_000}
    rows = []
    for i in range(400):
        year, studio = 1980 + i % 20, list(studios)[i * 7 // 20 % 4]
        unseen = "New" if i % 97 == 0 and year > 1996 else studio
        rows.append((f"t{i}", year, studios[studio] * (later if year >= 1996 else 1), unseen, None if i % 3 else "PG", None, "Ann", "d1,d2", "a|b", i % 12 + 1, None if i % 4 else 90))
    columns = "imdbId string, releaseYear int, lifetime_gross long, studio string, contentRating string, category string, primaryName string, directors string, genres string, releaseMonth int, runtimeMinutes int"
    return spark.createDataFrame(rows, columns)


def test_forecast_learns_from_earlier_films_only(spark):
    first, other = (forecasts(fit_forecast(_films(spark, later))) for later in (1, 50))
    predicted = {r["imdbId"]: r["predicted_gross"] for r in first.collect()}
    assert len(predicted) == 80 and min(predicted.values()) >= 0
    assert {r["imdbId"]: r["predicted_gross"] for r in other.collect()} == pytest.approx(predicted)
    error = forecast_errors(first).head()
    assert error["rmse"] < error["baseline_rmse"] / 2


def test_no_earlier_films_give_no_forecast(spark):
    films = _films(spark)
    assert forecasts(fit_forecast(films.where("releaseYear = 1990"))).isEmpty()
    assert forecasts(fit_forecast(films.limit(0))).isEmpty()
