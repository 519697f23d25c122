"""Movies recommended to each user from everybody's ratings, by matrix factorisation.

A rating is predicted as the mean rating plus a share of the product of a
user's and a movie's factors.  Two parts of the ratings are held out before
fitting.  One sets that share, which is small where tastes say little about
ratings; the other, which nothing is learned from, gives the model's error.

Users are not paired with all movies.  They are scored on a shortlist of the
movies that the average user would like best, whose fixed size fits in every
task.  Users who have rated so much of it that too little is left go on down
the list of all movies, by as many places as they have rated movies.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.models import regression_metrics, split_bucket
from marquee.operators.ranking import numbered_rows
from marquee.session import materialize, parallelism
from marquee.sources.files import read_table

PER_USER = 10
SHORTLIST = 16_384
FACTORS = 10
ROUNDS = 8
REGULARIZATION = 0.1
HELD_OUT = 0.1  # share of ratings that the error is measured on
CALIBRATION = 0.1  # share of ratings that say how far the factors can be trusted
USERS_AT_A_TIME = 256


@dataclass
class Recommender:
    """Factors of every user (``userId``) and movie (``movieId``) with a rating, how far to trust them, and the ratings' mean and range."""

    users: DataFrame
    movies: DataFrame
    trust: float
    mean: float
    low: float
    high: float
    error: DataFrame


def current_ratings(events: DataFrame) -> DataFrame:
    """Each user's newest rating of each movie; of several at one time the highest.  Without a score it is left out."""
    newest = F.max(F.struct("timestamp", "rating"))
    return events.groupBy("userId", "movieId").agg(newest.alias("last")).select("userId", "movieId", F.col("last.rating").alias("rating")).where("rating is not null")


def fit_recommender(ratings: DataFrame, seed: int = 1) -> Recommender:
    """Learn factors from ``ratings`` without the two parts held out, and measure the error on one of them.

    Users and movies are numbered first, as the factorisation takes small
    integers only.  Whoever has no rating among those learned from has zero
    factors, so that the mean is predicted.
    """
    users = materialize(numbered_rows(ratings.select("userId").distinct(), [F.col("userId")], "user", "users"), "user-numbers")
    movies = materialize(numbered_rows(ratings.select("movieId").distinct(), [F.col("movieId")], "movie", "movies"), "movie-numbers")
    draw = split_bucket(F.concat_ws("-", "userId", "movieId"), seed)
    part = F.when(draw < HELD_OUT, "test").when(draw < HELD_OUT + CALIBRATION, "calibration").otherwise("training")
    rows = materialize(ratings.join(users, "userId").join(movies, "movieId").select("user", "movie", "rating", part.alias("part")), "numbered-ratings")
    train = rows.where("part = 'training'")
    stats = train.agg(F.avg("rating").alias("mean"), F.count(F.lit(1)).alias("n")).head()
    span = rows.agg(F.min("rating").alias("low"), F.max("rating").alias("high")).head()
    mean = stats["mean"] if stats["n"] else span["low"] or 0.0
    none = F.array_repeat(F.lit(0.0).cast("float"), FACTORS)
    if stats["n"]:
        blocks = max(10, parallelism(ratings.sparkSession))
        als = ALS(rank=FACTORS, maxIter=ROUNDS, regParam=REGULARIZATION, userCol="user", itemCol="movie", ratingCol="rest", seed=seed, numUserBlocks=blocks, numItemBlocks=blocks)
        model = als.fit(train.select(F.col("user").cast("int"), F.col("movie").cast("int"), (F.col("rating") - mean).cast("float").alias("rest")))
        users = users.join(model.userFactors.select(F.col("id").cast("long").alias("user"), "features"), "user", "left")
        movies = movies.join(model.itemFactors.select(F.col("id").cast("long").alias("movie"), "features"), "movie", "left")
    else:
        users, movies = (x.withColumn("features", none) for x in (users, movies))
    users = materialize(users.withColumn("features", F.coalesce("features", none)), "user-factors")
    movies = materialize(movies.withColumn("features", F.coalesce("features", none)), "movie-factors")
    tested = rows.where("part <> 'training'").join(users.select("user", F.col("features").alias("u")), "user").join(movies.select("movie", F.col("features").alias("m")), "movie")
    tested = tested.select("part", "rating", _product("u", "m").alias("score"))
    # Least squares of what is left of the ratings on the scores; never negative, so that higher scores stay better.
    slope = tested.where("part = 'calibration'").agg(F.try_divide(F.sum(F.col("score") * (F.col("rating") - mean)), F.sum(F.col("score") ** 2))).head()[0]
    trust = max(0.0, slope or 0.0)
    scored = tested.where("part = 'test'").select("rating", _clipped(mean + trust * F.col("score"), span["low"], span["high"]).alias("prediction"))
    baseline = F.sqrt(F.avg((F.col("rating") - mean) ** 2)).alias("baseline_rmse")
    error = regression_metrics(scored, baseline, label="rating").select(F.lit(stats["n"]).cast("long").alias("n_train"), F.col("n").alias("n_test"), "rmse", "baseline_rmse")
    return Recommender(users.drop("user"), movies.drop("movie"), trust, mean, span["low"], span["high"], error)


def _product(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda total, x: total + x)


def _clipped(score: Column, low: float | None, high: float | None) -> Column:
    return F.greatest(F.lit(low), F.least(F.lit(high), score))


def recommend(model: Recommender, catalog: DataFrame, events: DataFrame, k: int = PER_USER, shortlist: int = SHORTLIST) -> DataFrame:
    """The ``k`` movies of ``catalog`` with the highest predicted rating for each user, without those in ``events``.

    A user gets fewer only if fewer are left.  Equal scores go to the movie that the average user likes better.
    """
    means = model.users.agg(*[F.avg(F.col("features")[i]) for i in range(FACTORS)]).head()
    average = F.array(*[F.lit(x or 0.0) for x in means])
    usable = model.movies.join(catalog.select("movieId"), "movieId", "left_semi")
    listed = numbered_rows(usable, [_product("features", average).desc(), F.col("movieId")], "place", "ranked-movies")
    first = listed.where(F.col("place") < shortlist).orderBy("place").collect()  # at most the shortlist
    ids, factors = np.array([r["movieId"] for r in first], np.int64), np.array([r["features"] for r in first], np.float64).reshape(-1, FACTORS)

    seen = materialize(events.select("userId", "movieId").distinct().join(listed.select("movieId"), "movieId", "left_semi"), "seen-movies")
    lists = seen.groupBy("userId").agg(F.collect_list("movieId").alias("seen"))
    people = model.users.join(lists, "userId", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<bigint>")))
    best = people.mapInPandas(_from_shortlist(ids, factors, k), "userId bigint, rank int, movieId bigint, score double")
    if len(ids) == shortlist:
        # The list may go on: whoever could find too little in its first part is scored further down.
        deep = F.size("seen") + k > shortlist
        best = people.where(~deep).mapInPandas(_from_shortlist(ids, factors, k), "userId bigint, rank int, movieId bigint, score double")
        places = F.explode(F.sequence(F.lit(0).cast("long"), (F.size("seen") + shortlist).cast("long")))
        asked = people.where(deep).select("userId", F.col("features").alias("likes"), places.alias("place"))
        left = asked.join(listed, "place").join(seen, ["userId", "movieId"], "left_anti").withColumn("score", _product("likes", "features"))
        order = Window.partitionBy("userId").orderBy(F.col("score").desc(), "place")
        further = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        best = best.unionByName(further.select("userId", "rank", "movieId", "score"))
    rating = _clipped(model.mean + model.trust * F.col("score"), model.low, model.high)
    return best.join(catalog.select("movieId", "title"), "movieId").select("userId", "rank", "movieId", "title", rating.alias("predicted_rating"))


def _from_shortlist(ids: np.ndarray, factors: np.ndarray, k: int):
    """The best ``k`` movies among ``ids`` for each user, without those the user has seen."""
    by_id = np.argsort(ids)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch) if len(ids) else 0, USERS_AT_A_TIME):
                part = batch.iloc[start : start + USERS_AT_A_TIME]
                scores = np.stack(part["features"].to_list()).astype(np.float64) @ factors.T
                rows = []
                for user, seen, own in zip(part["userId"], part["seen"], scores, strict=True):
                    at = by_id[np.minimum(np.searchsorted(ids, seen, sorter=by_id), len(ids) - 1)]
                    own[at[ids[at] == seen]] = -np.inf
                    least = np.partition(own, -min(k, len(own)))[-min(k, len(own))]
                    near = np.flatnonzero((own >= least) & (own > -np.inf))
                    chosen = near[np.argsort(-own[near], kind="stable")][:k]
                    rows += [(user, rank, ids[m], own[m]) for rank, m in enumerate(chosen, 1)]
                yield pd.DataFrame(rows, columns=["userId", "rank", "movieId", "score"])

    return score


# ------------------------------------------------------------- named jobs


def movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten movies for each user that they have not rated yet and are predicted to like best."""
    events = read_table(spark, data_dir, "lens_ratings")
    model = fit_recommender(current_ratings(events))
    logging.getLogger(__name__).info("held-out error of the recommender: %s", model.error.head().asDict())
    return recommend(model, read_table(spark, data_dir, "lens_movies"), events)


def recommendation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the rating predictions behind the recommendations, beside that of the mean rating."""
    return fit_recommender(current_ratings(read_table(spark, data_dir, "lens_ratings"))).error
