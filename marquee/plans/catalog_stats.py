"""Profiles, statistics and model inputs over the title catalog.

Every job starts from the catalog built by ``marquee.plans.titles`` (one row
per rated movie or TV movie).  Statistics over several columns are computed
in one aggregate per kind, returned one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.features import impute_median, label_encode, multi_label_pairs, one_hot_slots, standard_scale
from marquee.operators.profiling import (
    column_info as column_info_of,
    column_means,
    corr_pairs,
    profile_table,
    describe_categorical,
    describe_numeric,
    dispersion,
    median_approx,
    median_exact,
    mode_non_null,
    mode_with_nulls,
)
from marquee.operators.models import split_bucket
from marquee.session import materialize
from marquee.plans.titles import GENRE_SEPARATOR, catalog_from_raw, raw_exports

NUMERIC = ("numVotes", "startYear", "runtimeMinutes", "averageRating", "isAdult")
TEXT = ("titleType", "genres", "directors", "writers", "category", "primaryName")
RATING = "averageRating"
# Columns correlated with the rating in the catalog profile (NULL read as 0).
RATING_CORRELATES = ("isAdult", "numVotes", "startYear", "runtimeMinutes")
IMPUTED = ("averageRating", "numVotes", "startYear", "runtimeMinutes")
ENCODED_CATEGORIES = ("titleType", "category", "genres", "directors")
SPLIT_SEED = 1
TEST_SHARE = 0.2
APPROX_MEDIAN_REL_ERROR = 0.001


def catalog(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The title catalog, or some of its columns, from the exports that hold them."""
    return catalog_from_raw(raw_exports(spark, data_dir), columns)


def rating_correlations(cat: DataFrame) -> DataFrame:
    """Pearson r of each numeric column with the rating, NULL read as 0 (no row dropped)."""
    return corr_pairs(cat, [(c, RATING) for c in RATING_CORRELATES], nulls="zero").select(
        F.col("col_a").alias("column_name"), "r"
    )


def profile(cat: DataFrame) -> DataFrame:
    """The catalog's profile report: numeric and text columns, correlations with the rating (NULL as 0)."""
    return profile_table(cat, list(NUMERIC), list(TEXT), target=RATING, key="tconst", approx_rel_error=APPROX_MEDIAN_REL_ERROR)


def imputed(cat: DataFrame) -> DataFrame:
    """tconst and each of rating, votes, start year and runtime with NULL set to the lower median."""
    out, _ = impute_median(cat, list(IMPUTED))
    return out.select("tconst", *[f"{c}_imputed" for c in IMPUTED])


def standardized(imputed_rows: DataFrame) -> DataFrame:
    """Imputed numerics centered and divided by their sample deviation (0 when constant)."""
    cols = [f"{c}_imputed" for c in IMPUTED]
    scaled, _ = standard_scale(imputed_rows, cols, prefix="_z_")
    return scaled.select("tconst", *[F.col(f"_z_{c}_imputed").alias(f"scaled_{c}") for c in IMPUTED])


def encoded_categories(cat: DataFrame) -> DataFrame:
    out, _ = label_encode(cat, list(ENCODED_CATEGORIES), "_idx")
    return out.select("tconst", *[f"{c}_idx" for c in ENCODED_CATEGORIES])


def people_tokens(cat: DataFrame) -> DataFrame:
    """Lower-cased token lists: writers and directors split at commas, the lead name at whitespace."""

    def split_nonempty(c: str, pattern: str) -> Column:
        return F.filter(F.split(F.lower(F.coalesce(F.col(c), F.lit(""))), pattern, -1), lambda t: t != "")

    return cat.select(
        "tconst",
        split_nonempty("writers", ",").alias("writers_tokens"),
        split_nonempty("directors", ",").alias("directors_tokens"),
        split_nonempty("primaryName", r"\s+").alias("name_tokens"),
    )


def keyed_split(df: DataFrame, key: str = "tconst", test_share: float = TEST_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``part`` ('train' or 'test'); reruns, reordering or new rows never move a key."""
    return df.withColumn("part", F.when(split_bucket(F.col(key), seed) < test_share, F.lit("test")).otherwise(F.lit("train")))


# ------------------------------------------------------------- named jobs


def profile_title_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One long profile report of the title catalog's numeric and text columns."""
    # The report runs about ten aggregations over the catalog: build it once.
    return profile(stored_catalog(spark, data_dir, tuple(dict.fromkeys(("tconst", *NUMERIC, *TEXT)))))


def catalog_rating_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each numeric catalog column with the rating, NULL read as 0."""
    return rating_correlations(catalog(spark, data_dir, (RATING, *RATING_CORRELATES)))


def catalog_numeric_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean of each numeric catalog column, skipping missing values."""
    return column_means(catalog(spark, data_dir, NUMERIC), list(NUMERIC))


def catalog_exact_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median of each numeric catalog column."""
    return median_exact(catalog(spark, data_dir, NUMERIC), list(NUMERIC), out_type="bigint")


def catalog_approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of each numeric catalog column from a fixed-size sketch, for very large inputs."""
    return median_approx(catalog(spark, data_dir, NUMERIC), list(NUMERIC), APPROX_MEDIAN_REL_ERROR, out_type="bigint")


def catalog_modes_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value of each numeric catalog column, missing counting as a value."""
    return mode_with_nulls(catalog(spark, data_dir, NUMERIC), list(NUMERIC))


def catalog_modes_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent present value of each numeric catalog column and its count."""
    return mode_non_null(catalog(spark, data_dir, NUMERIC), list(NUMERIC))


def catalog_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation and variance of each numeric catalog column."""
    return dispersion(catalog(spark, data_dir, NUMERIC), list(NUMERIC))


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and interpolated quartiles of each numeric catalog column."""
    return describe_numeric(stored_catalog(spark, data_dir, NUMERIC), list(NUMERIC))


def describe_categorical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct count, most frequent value and its count of each catalog text column."""
    return describe_categorical(catalog(spark, data_dir), list(TEXT))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type and non-null count of every catalog column."""
    return column_info_of(catalog(spark, data_dir))


def stored_catalog(spark: SparkSession, data_dir: str, columns: tuple[str, ...]) -> DataFrame:
    """The catalog's listed columns written once, for jobs that fit on it and then apply the fit."""
    return materialize(catalog(spark, data_dir, columns), "catalog")


def impute_catalog_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rating, votes, start year and runtime with missing values set to the lower median."""
    return imputed(stored_catalog(spark, data_dir, ("tconst", *IMPUTED)))


def standardized_catalog_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The imputed catalog numerics centred and scaled by their sample deviation."""
    return standardized(materialize(imputed(stored_catalog(spark, data_dir, ("tconst", *IMPUTED))), "imputed"))


def label_encoded_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog categories replaced by frequency-ordered integer codes."""
    return encoded_categories(stored_catalog(spark, data_dir, ("tconst", *ENCODED_CATEGORIES)))


def one_hot_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot slot of each catalog title's lead category, the least frequent label dropped."""
    return one_hot_slots(stored_catalog(spark, data_dir, ("tconst", "category")), "category")


def genre_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """(title, genre) pairs of the catalog's genre lists."""
    return multi_label_pairs(catalog(spark, data_dir, ("tconst", "genres")), "tconst", "genres", GENRE_SEPARATOR, "genre")


def tokenized_people_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased token lists of each catalog title's writers, directors and lead name."""
    return people_tokens(catalog(spark, data_dir))


def keyed_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 80/20 train/test assignment of catalog titles by a hash of the title id."""
    return keyed_split(catalog(spark, data_dir, ("tconst",)))
