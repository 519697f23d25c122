"""Merged movie tables (box office + ratings-site catalog + title catalog) and their analyses.

Merge: site movies pair with catalog titles by id (``imdbId = tconst``), and
those pairs with box-office records by exact title text (``title =
primaryTitle``).  Titles repeat on both sides, so the title join fans out; the
wide merge keeps every combination and the final table keeps one survivor per
``imdbId``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.aggregates import group_mean_median
from marquee.operators.cleaning import dedupe_by_key
from marquee.operators.features import label_encode, minmax_scale, population_zscore
from marquee.operators.profiling import column_summary, corr_matrix, corr_pairs, histogram
from marquee.operators.ranking import rank_top, rank_with_ties, top_by_avg
from marquee.operators.joins import join_spreading_nulls, rows_of_top_groups
from marquee.plans import box_office, lens, titles
from marquee.session import materialize
from marquee.sources.files import write_csv, write_csv_single

FINAL_COLUMNS = (
    "title",
    "studio",
    "lifetime_gross",
    "imdbId",
    "imdb_bestRating",
    "imdb_worstRating",
    "imdb_averageRating",
    "contentRating",
    "smallLensRatingCount",
    "smallLensRatingAvg",
    "genres",
    "releaseYear",
    "releaseMonth",
    "numVotes",
    "directors",
    "category",
    "primaryName",
    "runtimeMinutes",
)
ANALYSIS_COLUMNS = (
    "title",
    "studio",
    "lifetime_gross",
    "mediaType",
    "imdb_ratingCount",
    "imdb_bestRating",
    "imdb_worstRating",
    "imdb_averageRating",
    "contentRating",
    "smallLensRatingCount",
    "smallLensRatingAvg",
    "title_lowercase",
    "genres",
    "releaseYear",
    "releaseMonth",
    "primaryTitle",
    "numVotes",
    "directors",
    "category",
    "primaryName",
    "runtimeMinutes",
)
# Categorical analysis columns encoded by frequency, with their feature names.
ENCODED = (
    ("studio", "studio"),
    ("directors", "directors"),
    ("contentRating", "contentRate"),
    ("genres", "genres"),
    ("releaseYear", "rlYr"),
    ("releaseMonth", "rlMnth"),
    ("mediaType", "type"),
    ("primaryName", "primaryName"),
    ("category", "category"),
)
# Numeric analysis columns and their feature names.
NUMERIC = (
    ("runtimeMinutes", "rnTimeMin"),
    ("numVotes", "numVotes"),
    ("imdb_ratingCount", "imdbRtCnt"),
    ("imdb_bestRating", "imdbRtBest"),
    ("imdb_worstRating", "imdbRtWorst"),
    ("imdb_averageRating", "imdbRtAvg"),
    ("smallLensRatingCount", "slRateCnt"),
    ("smallLensRatingAvg", "slRateAvg"),
    ("lifetime_gross", "gross"),
)
FEATURES = (
    "studio",
    "directors",
    "contentRate",
    "rnTimeMin",
    "genres",
    "rlYr",
    "rlMnth",
    "type",
    "primaryName",
    "category",
    "numVotes",
    "imdbRtCnt",
    "imdbRtBest",
    "imdbRtWorst",
    "imdbRtAvg",
    "slRateCnt",
    "slRateAvg",
    "gross",
)
MEASURED = ("rnTimeMin", "numVotes", "imdbRtCnt", "imdbRtBest", "imdbRtWorst", "imdbRtAvg", "slRateCnt", "slRateAvg", "gross")
TOP_STUDIOS = 20
LEADERBOARD_SIZE = 10
HISTOGRAM_BINS = 150
HISTOGRAM_MAX_GROSS = 450_000_000


# ------------------------------------------------------------------ merge


def merge_wide(box: DataFrame, site: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every (box office, site movie, catalog title) combination that matches, all columns.

    The id join runs first: it is selective (site movies are few) and its
    result is what the fan-out title join multiplies.
    """
    cat = catalog.drop("genres")
    by_id = site.withColumnRenamed("title", "title_lowercase").join(cat, F.col("imdbId") == F.col("tconst"), "inner")
    b = box.select(F.col("title").alias("_bo_title"), "studio", "lifetime_gross")
    wide = b.join(by_id, F.col("_bo_title") == F.col("primaryTitle"), "inner")
    site_cols = [c if c != "title" else "title_lowercase" for c in site.columns]
    return wide.select(F.col("_bo_title").alias("title"), "studio", "lifetime_gross", *site_cols, *cat.columns)


def merge_final(wide: DataFrame) -> DataFrame:
    """One row per imdbId: the largest gross (NULL lowest), then the smallest other values."""
    ordered = [("lifetime_gross", "desc")] + [c for c in FINAL_COLUMNS if c not in ("lifetime_gross", "imdbId")]
    return dedupe_by_key(wide.select(*FINAL_COLUMNS), ["imdbId"], ordered)


# Columns of the final table by source, in the order the survivor rule compares them.
FINAL_BOX_OFFICE = ("title", "studio", "lifetime_gross")
FINAL_SITE = (
    "imdbId",
    "imdb_bestRating",
    "imdb_worstRating",
    "imdb_averageRating",
    "contentRating",
    "smallLensRatingCount",
    "smallLensRatingAvg",
    "genres",
    "releaseYear",
    "releaseMonth",
)
FINAL_CATALOG = ("numVotes", "directors", "category", "primaryName", "runtimeMinutes")


def merge_final_from_sources(box: DataFrame, site: DataFrame, catalog: DataFrame) -> DataFrame:
    """The final table without building the fan-out: same rows as ``merge_final(merge_wide(...))``.

    The survivor rule compares box-office columns first (gross descending,
    then title and studio), then site columns; the catalog row is fixed per
    id.  So the survivor pairs the best box-office record of the title with
    the best site record of the id.  Both are chosen by partially aggregated
    ``min`` over structs before joining, so a title or id repeated a million
    times never produces a million pairs.
    """
    best_box = dedupe_by_key(
        box.where(F.col("title").isNotNull()).select(*FINAL_BOX_OFFICE), ["title"], [("lifetime_gross", "desc"), "studio"]
    )
    best_site = dedupe_by_key(site.where(F.col("imdbId").isNotNull()).select(*FINAL_SITE), ["imdbId"], list(FINAL_SITE[1:]))
    titles_by_id = catalog.select(F.col("tconst").alias("_tconst"), F.col("primaryTitle").alias("_primary"), *FINAL_CATALOG)
    joined = best_site.join(titles_by_id, F.col("imdbId") == F.col("_tconst"), "inner").join(
        best_box, F.col("_primary") == F.col("title"), "inner"
    )
    return joined.select(*FINAL_COLUMNS)


def analysis_sides(box: DataFrame, site: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the title join makes the analysis table of: box-office records and films, each different row once."""
    by_id = site.withColumnRenamed("title", "title_lowercase").join(catalog.drop("genres"), F.col("imdbId") == F.col("tconst"))
    films = by_id.select(*[c for c in ANALYSIS_COLUMNS if c not in FINAL_BOX_OFFICE]).distinct()
    return box.select(*FINAL_BOX_OFFICE).distinct(), films


def join_sides(records: DataFrame, films: DataFrame) -> DataFrame:
    return records.join(films, F.col("title") == F.col("primaryTitle"))


def analysis_rows(box: DataFrame, site: DataFrame, catalog: DataFrame) -> DataFrame:
    """The wide merge reduced to the 21 analysis columns, each different row once.

    Duplicates are removed on both sides of the title join.  Its rows then
    differ by themselves, and what the join multiplies is never compared.
    """
    return join_sides(*analysis_sides(box, site, catalog)).select(*ANALYSIS_COLUMNS)


def matched_sides(box: DataFrame, site: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records and films that the analysis table holds, stored, with ``n_rows``: in how many of its rows.

    Records and films of one title all meet, so the table can have far more
    rows than both sides.  Whatever needs one side's columns only is worked
    out there, each row counting ``n_rows`` times.
    """
    records, films = analysis_sides(box, site, catalog)
    records = materialize(records, "analysis-records")
    met = records.groupBy(F.col("title").alias("_title")).agg(F.count("*").alias("n_rows"))
    films = materialize(films.join(met, F.col("primaryTitle") == F.col("_title")).drop("_title"), "analysis-films")
    met = films.groupBy("primaryTitle").agg(F.count("*").alias("n_rows"))
    return materialize(join_sides(records, met).drop("primaryTitle"), "matched-records"), films


def source_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(clean box office, clean site catalog, title catalog) from the raw tables."""
    box = box_office.clean_records(box_office.box_office_lines(spark, data_dir))
    site = lens.catalog_from_tables(lens.site_tables(spark, data_dir), clean=True)
    catalog = titles.catalog_from_raw(titles.raw_exports(spark, data_dir))
    return box, site, catalog


def wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_wide(*source_tables(spark, data_dir))


def final_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_final_from_sources(*source_tables(spark, data_dir))


def analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis_rows(*source_tables(spark, data_dir))


def write_final_table(box: DataFrame, site: DataFrame, catalog: DataFrame, path: str) -> None:
    """Write the final movie table as a CSV folder with header, replacing any previous one."""
    write_csv(merge_final_from_sources(box, site, catalog), path, mode="overwrite")


def write_analysis_table(analysis: DataFrame, path: str) -> None:
    """Write the analysis table as one CSV file with header."""
    write_csv_single(analysis, path)


# --------------------------------------------------------------- features


def _measure(name: str) -> Column:
    """A measured feature from its analysis column, NULL as 0."""
    source = {feature: c for c, feature in NUMERIC}[name]
    return F.coalesce(F.col(source).cast("double"), F.lit(0.0)).alias(name)


def encode_features(analysis: DataFrame) -> DataFrame:
    """Short names, frequency codes for the 9 categoricals, NULL numbers as 0, all features double."""
    return _encoded(analysis, ["title", "title_lowercase"]).select("title", F.col("title_lowercase").alias("title_lc"), *FEATURES)


def _encoded(rows: DataFrame, keep: list[str], n_rows: str | None = None) -> DataFrame:
    """The columns to ``keep``, and the features of those analysis columns that ``rows`` has.

    Release year is encoded from its decimal text (``2011.0``) and release
    month from its integer text, which fixes how equal counts are ordered.
    """
    texts = {"releaseYear": F.col("releaseYear").cast("double").cast("string"), "releaseMonth": F.col("releaseMonth").cast("string")}
    src = rows.withColumns({c: text for c, text in texts.items() if c in rows.columns})
    encoded, _ = label_encode(src, [c for c, _ in ENCODED if c in rows.columns], "_code", n_rows=n_rows)
    codes = [F.col(f"{c}_code").cast("double").alias(name) for c, name in ENCODED if c in rows.columns]
    return encoded.select(*keep, *codes, *[_measure(name) for c, name in NUMERIC if c in rows.columns])


def measured_columns(analysis: DataFrame) -> DataFrame:
    """The titles and nine measured features of the feature table, which need no codes."""
    return analysis.select("title", F.col("title_lowercase").alias("title_lc"), *[_measure(name) for name in MEASURED])


def feature_sides(box: DataFrame, site: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The encoded features of the analysis table's records and of its films, with ``n_rows``."""
    records, films = matched_sides(box, site, catalog)
    return _encoded(records, ["title", "n_rows"], "n_rows"), _encoded(films, ["primaryTitle", "title_lowercase", "n_rows"], "n_rows")


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    records, films = matched_sides(*source_tables(spark, data_dir))
    return encode_features(join_sides(records.drop("n_rows"), films.drop("n_rows")).select(*ANALYSIS_COLUMNS))


def write_feature_table(analysis: DataFrame, path: str) -> None:
    """Write the encoded feature table as one CSV file with header."""
    write_csv_single(encode_features(analysis), path)


# --------------------------------------------------------------- analyses


def complete_month_rows(movies: DataFrame) -> DataFrame:
    """Final-table rows with release month, gross and rating all present."""
    cols = ("releaseMonth", "lifetime_gross", "imdb_averageRating")
    return movies.select(*cols).where(_all_present(cols))


def month_performance(movies: DataFrame) -> DataFrame:
    """Per release month: mean and lower median of gross and of the site rating."""
    rows = materialize(complete_month_rows(movies), "month-rows")
    return group_mean_median(rows, "releaseMonth", ["lifetime_gross", "imdb_averageRating"]).select(
        "releaseMonth",
        "avg_lifetime_gross",
        F.col("median_lifetime_gross").cast("bigint").alias("median_lifetime_gross"),
        F.col("avg_imdb_averageRating").alias("avg_imdb_rating"),
        F.col("median_imdb_averageRating").alias("median_imdb_rating"),
    )


def write_month_performance(movies: DataFrame, table_path: str, rows_path: str) -> None:
    """Write the month table and, for correlation work, the filtered (month, gross, rating) rows."""
    write_csv(month_performance(movies), table_path)
    write_csv(complete_month_rows(movies), rows_path)


def complete_studio_rows(movies: DataFrame) -> DataFrame:
    """Final-table rows with release year, gross, rating and studio all present."""
    cols = ("releaseYear", "lifetime_gross", "imdb_averageRating", "studio")
    return movies.select(*cols).where(_all_present(cols))


def _all_present(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def studio_top_rows(movies: DataFrame) -> DataFrame:
    """All complete rows of the 20 studios with the highest mean gross."""
    return rows_of_top_groups(complete_studio_rows(movies), "studio", "lifetime_gross", TOP_STUDIOS)


def studio_ranking(movies: DataFrame) -> DataFrame:
    """The 20 studios with the highest mean gross: mean, movie count and position."""
    top = top_by_avg(complete_studio_rows(movies), "studio", "lifetime_gross", TOP_STUDIOS)
    return rank_top(top, "avg", TOP_STUDIOS, "row_number", [F.col("studio").asc_nulls_last()], "position").select(
        "studio", F.col("avg").alias("avg_lifetime_gross"), F.col("n").alias("n_movies"), F.col("position").cast("int")
    )


def leaderboards(movies: DataFrame) -> DataFrame:
    """Six top-10 lists of lead actors and actresses by film count, mean gross and mean rating."""
    leads = movies.where(F.col("category").isin("actor", "actress"))
    # Means are ranked exactly: gross is integral, and the cleaned rating has two
    # decimals, so both are summed as integers and divided once.  Equal means
    # then give equal doubles and tie, whatever the order of summation.
    hundredths = F.round(F.col("imdb_averageRating") * 100).cast("bigint")
    per_person = leads.groupBy("category", "primaryName").agg(
        F.count(F.lit(1)).cast("double").alias("count"),
        (F.sum("lifetime_gross").cast("double") / F.count("lifetime_gross")).alias("gross"),
        (F.sum(hundredths).cast("double") / F.count(hundredths) / 100).alias("rating"),
    )
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in ("count", "gross", "rating")])
    lists = per_person.select("category", "primaryName", F.inline(measures)).select(
        F.concat_ws("_", "category", "measure").alias("list_name"), "primaryName", "value", "measure"
    )
    lists = materialize(lists, "leaderboard-values")
    counts = rank_top(lists.where("measure = 'count'"), "value", LEADERBOARD_SIZE, "row_number", [F.col("primaryName").asc_nulls_last()], group="list_name")
    means = rank_with_ties(lists.where("measure <> 'count'"), "list_name", "value", LEADERBOARD_SIZE, dense=["actor_gross"])
    return counts.select("list_name", "primaryName", "value", "rank").unionByName(means.select("list_name", "primaryName", "value", "rank"))


def month_correlations(movies: DataFrame) -> DataFrame:
    """Pearson r among release month, gross and rating over the same complete rows."""
    pairs = [("releaseMonth", "lifetime_gross"), ("releaseMonth", "imdb_averageRating"), ("lifetime_gross", "imdb_averageRating")]
    return corr_pairs(movies, pairs, nulls="listwise")


def genre_stats(movies: DataFrame) -> DataFrame:
    """Per pipe-separated genre label: movies carrying it, mean gross and mean rating."""
    labelled = movies.where(F.col("genres").isNotNull()).select(
        F.explode(F.array_distinct(F.split(F.col("genres"), r"\|", -1))).alias("genre"), "lifetime_gross", "imdb_averageRating"
    )
    return labelled.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.avg("lifetime_gross").alias("avg_lifetime_gross"),
        F.avg("imdb_averageRating").alias("avg_imdb_rating"),
    )


def linear_fit(movies: DataFrame, x: str = "lifetime_gross", y: str = "imdb_averageRating") -> DataFrame:
    """Closed-form least squares of y on x in one aggregate: slope, intercept and R²."""
    rows = movies.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    stats = rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.regr_sxx(yc, xc).alias("sxx"),
        F.regr_syy(yc, xc).alias("syy"),
        F.regr_sxy(yc, xc).alias("sxy"),
        F.avg(xc).alias("mx"),
        F.avg(yc).alias("my"),
    )
    fit_ok = (F.col("n_rows") >= 2) & (F.col("sxx") > 0)
    slope = F.when(fit_ok, F.col("sxy") / F.col("sxx"))
    return stats.select(
        "n_rows",
        slope.alias("slope"),
        F.when(fit_ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(fit_ok & (F.col("syy") > 0), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).alias("r2"),
    )


def title_fanout(box: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per title text on both sides: box-office rows, catalog titles and their product."""
    b = box.where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("n_box_office"))
    c = catalog.groupBy(F.col("primaryTitle").alias("title")).agg(F.count(F.lit(1)).alias("n_titles"))
    return b.join(c, "title", "inner").withColumn("n_pairs", F.col("n_box_office") * F.col("n_titles"))


def unmatched_ids(site: DataFrame, catalog: DataFrame) -> DataFrame:
    """Site movies whose imdbId is NULL or matches no catalog title, with the reason."""
    keys = catalog.select(F.col("tconst").alias("_tconst")).distinct()
    missing = join_spreading_nulls(site, keys, "imdbId", "_tconst", "left_anti")
    return missing.select(
        "movieId", "imdbId", F.when(F.col("imdbId").isNull(), F.lit("null_id")).otherwise(F.lit("no_title")).alias("reason")
    )


def gross_bins(analysis: DataFrame) -> DataFrame:
    """Lifetime gross counted in 150 equal bins over [0, 450 million]."""
    return histogram(analysis, "lifetime_gross", 0, HISTOGRAM_MAX_GROSS, HISTOGRAM_BINS)


def target_correlations(features: DataFrame) -> DataFrame:
    """Pearson r of measured features with gross, and of count features with the two rating means."""
    pairs = [("gross", c) for c in MEASURED]
    for target in ("imdbRtAvg", "slRateAvg"):
        pairs += [(target, c) for c in ("imdbRtCnt", "numVotes", "slRateCnt")]
    return corr_pairs(features, pairs).select(F.col("col_a").alias("target"), F.col("col_b").alias("column_name"), "r")


def feature_summary(box: DataFrame, site: DataFrame, catalog: DataFrame) -> DataFrame:
    """Summary of each column of the feature table, whose rows are counted but not made."""
    records, films = (materialize(side, "feature-side") for side in feature_sides(box, site, catalog))
    of_records, of_films = ([name for name in FEATURES if name in side.columns] for side in (records, films))
    return column_summary(records, of_records, "n_rows").unionByName(column_summary(films, of_films, "n_rows"))


# ------------------------------------------------------------- named jobs


def merge_movie_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final movie table: box office, site catalog and title catalog, one row per title id."""
    return final_table(spark, data_dir)


def merge_movie_sources_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matching (box office, site movie, catalog title) combination with all columns."""
    return wide_table(spark, data_dir)


def prepare_analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis table: the wide merge reduced to 21 columns, duplicates removed."""
    return analysis_table(spark, data_dir)


def encode_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric feature table: frequency-coded categoricals and zero-filled numbers as doubles."""
    return feature_table(spark, data_dir)


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release month: mean and lower median of box-office gross and site rating."""
    return month_performance(final_table(spark, data_dir))


def top_studio_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete movie rows of the 20 studios with the highest mean lifetime gross."""
    return studio_top_rows(final_table(spark, data_dir))


def top_studios_by_mean_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 studios with the highest mean lifetime gross, with movie counts and positions."""
    return studio_ranking(final_table(spark, data_dir))


def performer_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six top-10 lists of lead actors and actresses by film count, mean gross and mean rating."""
    return leaderboards(final_table(spark, data_dir))


def month_gross_rating_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among release month, lifetime gross and site rating."""
    return month_correlations(final_table(spark, data_dir))


def genre_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre of the final table: movies, mean gross and mean site rating."""
    return genre_stats(final_table(spark, data_dir))


def gross_rating_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of the site rating on lifetime gross, with R squared."""
    return linear_fit(final_table(spark, data_dir))


def gross_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime gross of the analysis table in 150 equal bins from 0 to 450 million."""
    return gross_bins(analysis_table(spark, data_dir))


def title_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title shared by box office and catalog: rows on each side and the pairs they form."""
    box = box_office.clean_records(box_office.box_office_lines(spark, data_dir))
    return title_fanout(box, titles.catalog_from_raw(titles.raw_exports(spark, data_dir), ("tconst", "primaryTitle")))


def unmatched_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site movies that cannot join the title catalog, with the reason."""
    site = lens.catalog_from_tables(lens.site_tables(spark, data_dir), clean=True).select("movieId", "imdbId")
    return unmatched_ids(site, titles.catalog_from_raw(titles.raw_exports(spark, data_dir), ("tconst",)))


def feature_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of movie features with gross and of counts with rating means."""
    return target_correlations(measured_columns(analysis_table(spark, data_dir)))


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-pairs Pearson correlations of the 18 encoded movie features, in long form."""
    # The feature table has no NULLs, so all pairs share all rows.  The matrix
    # takes several passes (a size check, means, the Gramian): store the table once.
    features = materialize(feature_table(spark, data_dir).select(*FEATURES), "features")
    return corr_matrix(features, list(FEATURES), nulls="listwise")


def feature_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum, minimum, mean, sample variance and non-zero count of each encoded feature."""
    return feature_summary(*source_tables(spark, data_dir))


def measured_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine measured features with the titles, stored once: scaling fits on them, then applies."""
    return materialize(measured_columns(analysis_table(spark, data_dir)), "measured-features")


def scaled_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The scaled gross of the analysis table's records, and the other scaled features of its films."""
    records, films = matched_sides(*source_tables(spark, data_dir))
    gross, _ = minmax_scale(records.select("title", _measure("gross")), ["gross"])
    of_films = [name for name in MEASURED if name != "gross"]
    rest, _ = minmax_scale(films.select("primaryTitle", F.col("title_lowercase").alias("title_lc"), *[_measure(name) for name in of_films]), of_films)
    return gross, rest


def minmax_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine measured movie features rescaled to the range 0 to 1."""
    return join_sides(*scaled_sides(spark, data_dir)).select("title", "title_lc", *MEASURED)


def population_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine measured movie features as population z-scores."""
    scaled, _ = population_zscore(measured_features(spark, data_dir), list(MEASURED))
    return scaled
