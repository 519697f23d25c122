"""Ratings-site tables: catalog ingest and cleaning, rating and tag statistics.

``lens_ratings`` is the largest table and heavily skewed (one movie can hold a
large share of all events); every per-movie or per-user statistic here is an
algebraic aggregate with map-side partial aggregation, so a hot movie is
reduced in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.numbers import round_half_up, truncate_to_int
from marquee.operators.aggregates import group_collect_set, keyword_line_counts, long_form, token_line_counts
from marquee.operators.cleaning import split_date_parts
from marquee.sources.files import read_csv_typed, read_table, write_csv

# Keywords of the tag keyword count, as given.
TAG_KEYWORDS = ("hackathon", "dec", "chicago", "java", "engineers")

META_SCHEMA = (
    "movieId bigint, imdbId string, tmdbId double, mediaType string, imdb_ratingCount int, "
    "imdb_bestRating int, imdb_worstRating int, imdb_averageRating double, contentRating string, releaseDate string"
)
MOVIES_SCHEMA = "movieId bigint, title string, genres string"
RATINGS_SCHEMA = "userId bigint, movieId bigint, rating double, timestamp bigint"
TAGS_SCHEMA = "userId bigint, movieId bigint, tag string, timestamp bigint"
LOWERCASED = ("title", "genres", "contentRating", "mediaType")
# Columns of the ingested site catalog profiled before cleaning.
PROFILED_CATEGORIES = ("mediaType", "contentRating", "releaseDate", "genres")
PROFILED_NUMBERS = ("imdb_averageRating", "smallLensRatingCount", "smallLensRatingAvg", "smallLensTagCount")
ROUNDED = ("imdb_averageRating", "smallLensRatingAvg")


def site_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in ("movie_meta", "lens_movies", "lens_ratings", "lens_tags")}


def read_site_csvs(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """The four site exports from CSV with their declared schemas (no inference pass)."""
    schemas = {"movie_meta": META_SCHEMA, "lens_movies": MOVIES_SCHEMA, "lens_ratings": RATINGS_SCHEMA, "lens_tags": TAGS_SCHEMA}
    return {n: read_csv_typed(spark, paths[n], schemas[n]) for n in schemas}


def ingest_catalog(meta: DataFrame, ratings: DataFrame, movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Each pulled movie record with site rating count and mean, title, genres and tag count.

    Ratings and tags are aggregated per movie before joining.  A movie without
    any rating rows gets NULL count and mean; with rows whose ratings are all
    NULL it gets count 0 and a NULL mean.
    """
    rating_stats = ratings.groupBy("movieId").agg(
        F.count("rating").alias("smallLensRatingCount"), F.avg("rating").alias("smallLensRatingAvg")
    )
    tag_counts = tags.groupBy("movieId").agg(F.count("tag").alias("smallLensTagCount"))
    return (
        meta.join(rating_stats, "movieId", "left")
        .join(movies.select("movieId", "title", "genres"), "movieId", "left")
        .join(tag_counts, "movieId", "left")
        .select(*meta.columns, "smallLensRatingCount", "smallLensRatingAvg", "title", "genres", "smallLensTagCount")
    )


def clean_catalog(ingested: DataFrame) -> DataFrame:
    """Lower-case text, commas in titles to spaces, round averages, integer ids, year and month."""
    out = ingested.withColumns({c: F.lower(F.col(c)) for c in LOWERCASED})
    out = out.withColumn("title", F.replace(F.col("title"), F.lit(","), F.lit(" ")))
    out = out.withColumns({c: round_half_up(c, 2) for c in ROUNDED})
    out = out.withColumn("tmdbId", truncate_to_int("tmdbId"))
    return split_date_parts(out, "releaseDate", "releaseYear", "releaseMonth")


def catalog_from_tables(tables: dict[str, DataFrame], clean: bool = True) -> DataFrame:
    ingested = ingest_catalog(tables["movie_meta"], tables["lens_ratings"], tables["lens_movies"], tables["lens_tags"])
    return clean_catalog(ingested) if clean else ingested


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie: ratings given (non-null) and their mean."""
    return ratings.groupBy("movieId").agg(F.count("rating").alias("n_ratings"), F.avg("rating").alias("avg_rating"))


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: rows, ratings, mean rating, distinct movies, first and last rating time."""
    return ratings.groupBy("userId").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.count_distinct("movieId").alias("n_movies"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's current rating of each movie: the latest event, ties to the higher rating.

    Batch form of the upsert: one aggregate per (user, movie) keeping the
    maximum of (timestamp, rating present, rating) and the event count.
    """
    best = F.max(F.struct(F.col("timestamp"), F.col("rating").isNotNull().alias("has_rating"), F.col("rating")))
    return ratings.groupBy("userId", "movieId").agg(best.alias("b"), F.count(F.lit(1)).alias("n_events")).select(
        "userId", "movieId", F.col("b.rating").alias("rating"), F.col("b.timestamp").alias("timestamp"), "n_events"
    )


def distinct_raters(ratings: DataFrame, log_registers: int = 12) -> DataFrame:
    """Per movie: exact row count and a HyperLogLog estimate of distinct users.

    A sketch grows with a movie's users up to a fixed size (4,096 registers of
    half a byte, for 1.6% relative standard deviation), so the many movies with
    few users take little memory.
    """
    users = F.hll_sketch_estimate(F.hll_sketch_agg("userId", log_registers))
    return ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("n_rows"), F.greatest(users, F.lit(1)).cast("bigint").alias("approx_users"))


def tag_sets(tags: DataFrame) -> DataFrame:
    """Sorted distinct non-null tags per movie and their number."""
    return group_collect_set(tags, "movieId", "tag", "tags").withColumn("n_tags", F.size("tags"))


def catalog_value_counts(ingested: DataFrame) -> DataFrame:
    """(column_name, value, n) for each profiled categorical column, NULL kept as its own value."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in PROFILED_CATEGORIES])
    return ingested.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def catalog_numeric_profile(ingested: DataFrame, rel_error: float = 0.001) -> DataFrame:
    """Per profiled numeric column: present values, mean, approximate median and sample deviation."""
    accuracy = max(1, int(round(1 / rel_error)))
    aggs = []
    for i, c in enumerate(PROFILED_NUMBERS):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.percentile_approx(x, 0.5, accuracy).alias(f"q{i}"), F.stddev_samp(x).alias(f"s{i}")]
    return long_form(
        ingested.agg(*aggs),
        [
            {"column_name": F.lit(c), "n_values": F.col(f"n{i}"), "mean": F.col(f"m{i}"), "median_approx": F.col(f"q{i}"), "stddev": F.col(f"s{i}")}
            for i, c in enumerate(PROFILED_NUMBERS)
        ],
    )


def write_site_catalog(tables: dict[str, DataFrame], path: str, clean: bool = True) -> None:
    """Write the (cleaned) site catalog as a CSV folder with header."""
    write_csv(catalog_from_tables(tables, clean), path)


def run_site_catalog_job(spark: SparkSession, paths: dict[str, str], output_path: str, clean: bool = True) -> None:
    """Read the four site CSV exports with declared schemas and write the (cleaned) catalog as CSV."""
    write_site_catalog(read_site_csvs(spark, paths), output_path, clean)


# ------------------------------------------------------------- named jobs


def lens_catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site movie records with rating count and mean, title, genres and tag count attached."""
    return catalog_from_tables(site_tables(spark, data_dir), clean=False)


def lens_catalog_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site catalog normalised: lower-cased text, rounded means, integer ids, year and month."""
    return catalog_from_tables(site_tables(spark, data_dir), clean=True)


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: ratings given and their mean, over every rating event."""
    return rating_stats(read_table(spark, data_dir, "lens_ratings"))


def user_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: rows, ratings, mean rating, distinct movies, first and last rating time."""
    return user_activity(read_table(spark, data_dir, "lens_ratings"))


def latest_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_ratings(read_table(spark, data_dir, "lens_ratings"))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: exact row count and a fixed-size sketch estimate of distinct raters."""
    return distinct_raters(read_table(spark, data_dir, "lens_ratings"))


def movie_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: its distinct tags as a sorted list and their number."""
    return tag_sets(read_table(spark, data_dir, "lens_tags"))


def keyword_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For five fixed keywords, tag lines containing each, ignoring case."""
    return keyword_line_counts(read_table(spark, data_dir, "lens_tags"), TAG_KEYWORDS, "tag")


def tag_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each whole lower-cased word of the tags, the tag lines containing it."""
    return token_line_counts(read_table(spark, data_dir, "lens_tags"), "tag", TAG_KEYWORDS)


def site_catalog_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts of the site catalog's media type, content rating, release date and genres."""
    return catalog_value_counts(catalog_from_tables(site_tables(spark, data_dir), clean=False))


def site_catalog_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, approximate median and deviation of the site catalog's rating columns."""
    return catalog_numeric_profile(catalog_from_tables(site_tables(spark, data_dir), clean=False))
