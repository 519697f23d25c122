"""Laws of the recommendations, with shortlists that hold all movies, some and hardly any."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from marquee.plans.recommendations import current_ratings, fit_recommender, recommend, recommendation_error

USERS, MOVIES = 40, 30


@pytest.fixture(scope="module")
def made_up(spark):
    """Two kinds of users who like opposite movies; ids beyond 32 bits, one user who has rated all, one without a score."""
    draw = np.random.default_rng(4)
    big = 1 << 40
    rows = []
    for user in range(USERS):
        for movie in range(MOVIES):
            if user == 0 or draw.random() < (0.9 if user < 5 else 0.4):
                rows.append((big + user, big + movie, 4.5 if (user + movie) % 2 else 1.0, 100 + movie))
    rows += [(big + 1, big + 100, 5.0, 1), (7, big, None, 5), (big + 2, big + 101, None, 9)]
    events = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")
    catalog = spark.createDataFrame([(big + m, f"Film {m}") for m in [*range(MOVIES - 2), 101, 102]], "movieId long, title string")
    return events, catalog, fit_recommender(current_ratings(events))


@pytest.mark.parametrize("shortlist", [1000, 28, 20, 12])
def test_laws_hold_for_any_shortlist(made_up, shortlist):
    events, catalog, model = made_up
    seen, scored, lists = defaultdict(set), set(), defaultdict(list)
    for r in events.collect():
        seen[r["userId"]].add(r["movieId"])
        if r["rating"] is not None:
            scored.add(r["movieId"])
    usable = {r["movieId"] for r in catalog.collect()} & scored
    for r in recommend(model, catalog, events, shortlist=shortlist).collect():
        lists[r["userId"]].append((r["rank"], r["movieId"], r["predicted_rating"]))
    for user in {r["userId"] for r in current_ratings(events).collect()}:
        ranks, movies, ratings = zip(*sorted(lists.pop(user, [])), strict=True) if user in lists else ((), (), ())
        assert ranks == tuple(range(1, min(10, len(usable - seen[user])) + 1))
        assert len({*movies}) == len(movies) and {*movies} <= usable - seen[user]
        assert list(ratings) == sorted(ratings, reverse=True)
    assert not lists


def test_users_get_what_their_kind_likes(made_up):
    events, catalog, model = made_up
    first = recommend(model, catalog, events).where("rank = 1").collect()
    assert sum((r["userId"] + r["movieId"]) % 2 for r in first) > 0.9 * len(first)


def test_newest_rating_counts_and_higher_one_at_the_same_time(spark):
    rows = [(1, 1, 5.0, 1), (1, 1, 2.0, 9), (1, 1, None, 9), (1, 2, 5.0, 1), (1, 2, None, 2)]
    got = current_ratings(spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")).collect()
    assert [tuple(r) for r in got] == [(1, 1, 2.0)]


def test_held_out_error_is_far_below_that_of_the_mean_where_tastes_differ(made_up):
    error = made_up[2].error.head()
    assert error["n_test"] > 20 and error["rmse"] < error["baseline_rmse"] / 2


def test_factors_without_meaning_do_little_harm(spark, data_root):
    # Scores in these tables do not depend on user or movie, so nothing can be much better than their mean.
    error = recommendation_error(spark, f"{data_root}/sf0.01").head()
    assert error["n_test"] > 1000 and error["rmse"] < 1.01 * error["baseline_rmse"]


def test_no_ratings(spark):
    events = spark.createDataFrame([], "userId long, movieId long, rating double, timestamp long")
    catalog = spark.createDataFrame([(1, "A")], "movieId long, title string")
    assert recommend(fit_recommender(current_ratings(events)), catalog, events).collect() == []
