"""Movies that the same users like."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.ranking import numbered_rows
from marquee.plans.recommendations import current_ratings
from marquee.session import materialize, parallelism
from marquee.sources.files import read_table

LIKED = 4.0  # a user's current rating from which on the movie counts as liked
PER_MOVIE = 10
BLOCKS_PER_CORE = 4


def liked_together(likes: DataFrame, k: int = PER_MOVIE, block: int | None = None) -> DataFrame:
    """For each movie the ``k`` others with the largest share of common users among those who like either.

    ``likes`` has distinct ``userId`` and ``movieId``.  Pairs of movies grow
    with the square of a user's likes, so they are never shuffled or stored.
    Movies are dealt over blocks of about ``block`` (by default a few blocks
    for each core), and each block gets the whole list of every user who likes
    one of its movies.  Its task counts one movie's pairs at a time.  It holds
    each user's list at most once, with four bytes for a like.
    """
    fans = likes.groupBy("movieId").agg(F.count("*").alias("n"))
    # Numbered by popularity: the blocks get equal shares of popular movies, and a short table gives every movie's users.
    movies = materialize(numbered_rows(fans, [F.col("n").desc(), F.col("movieId")], "place", "movies-by-likes"), "movie-places")
    sizes = movies.groupBy("n").agg(F.count("*").alias("movies")).orderBy(F.col("n").desc()).collect()  # different numbers of users: about the root of all likes
    n_movies = sum(r["movies"] for r in sizes)
    blocks = max(1, -(-n_movies // block) if block else BLOCKS_PER_CORE * parallelism(likes.sparkSession))
    places = likes.where("userId is not null").join(movies, "movieId").select("userId", F.col("place").cast("int").alias("place"))
    lists = places.groupBy("userId").agg(F.collect_list("place").alias("liked"))
    dealt = lists.select(F.explode(F.array_distinct(F.transform("liked", lambda m: m % blocks))).alias("block"), "liked")
    find = _nearest_in_block(np.array([r["n"] for r in sizes], np.int64), np.array([r["movies"] for r in sizes], np.int64), blocks, k)
    near = dealt.groupBy("block").applyInArrow(find, "a int, b int, n_common bigint, similarity double")
    ids = [movies.select(F.col("place").alias(x), F.col("movieId").alias(name)) for x, name in (("a", "movieId"), ("b", "similar_movie_id"))]
    named = near.join(ids[0], "a").join(ids[1], "b")
    best = Window.partitionBy("movieId").orderBy(F.col("similarity").desc(), "similar_movie_id")
    ranked = named.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("movieId", "rank", "similar_movie_id", "n_common", "similarity")


def _nearest_in_block(n: np.ndarray, movies: np.ndarray, blocks: int, k: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """The ``k`` nearest of each movie of a block, and those as near as the last of them that could come before it by id.

    The most popular ``movies[0]`` movies have ``n[0]`` users each, and so on.
    """

    def find(key: tuple, table: pa.Table) -> pa.Table:
        users = np.repeat(n, movies)
        lists = table["liked"].combine_chunks()
        starts, liked = lists.offsets.to_numpy(), lists.values.to_numpy()
        own = np.flatnonzero(liked % blocks == key[0].as_py())
        own = own[np.argsort(liked[own], kind="stable")]
        fans = np.searchsorted(starts, own, side="right") - 1
        ids, first = np.unique(liked[own], return_index=True)
        found = []
        for movie, rows in zip(ids, np.split(fans, first[1:]), strict=True):
            b, common = _counted(liked, starts[rows], starts[rows + 1], len(users))
            b, common = b[b != movie], common[b != movie]
            similarity = common / (users[movie] + users[b] - common)
            if len(b) > k:
                last = np.partition(similarity, -k)[-k]
                # Equally popular movies stand in order of their ids, so k of them are enough.
                tied = np.flatnonzero(similarity == last)
                place = np.arange(len(tied)) - np.searchsorted(-users[b[tied]], -users[b[tied]])
                keep = np.concatenate([np.flatnonzero(similarity > last), tied[place < k]])
                b, common, similarity = b[keep], common[keep], similarity[keep]
            found.append((np.full(len(b), movie), b, common, similarity))
        a, b, common, similarity = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table({"a": a.astype(np.int32), "b": b.astype(np.int32), "n_common": common.astype(np.int64), "similarity": similarity})

    return find


def _counted(liked: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_movies: int) -> tuple[np.ndarray, np.ndarray]:
    """The different movies in some users' lists, ascending, and how many of the lists hold each."""
    if (ends - starts).sum() < n_movies // 16:
        return np.unique(np.concatenate([liked[s:e] for s, e in zip(starts, ends, strict=True)]), return_counts=True)
    counts = np.zeros(n_movies, np.int64)
    for s, e in zip(starts, ends, strict=True):
        counts[liked[s:e]] += 1  # a list holds a movie once
    seen = np.flatnonzero(counts)
    return seen, counts[seen]


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie, the ten movies that are most often liked by the same users."""
    ratings = current_ratings(read_table(spark, data_dir, "lens_ratings"))
    return liked_together(ratings.where((F.col("rating") >= LIKED) & ~F.isnan("rating")).select("userId", "movieId"))
