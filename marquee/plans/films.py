"""Views of single films: their full credits, what opened beside them, and the record of their people."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.numbers import lenient_double, lenient_int
from marquee.operators.cleaning import sentinel_to_null
from marquee.operators.joins import join_spreading_nulls
from marquee.plans import movies, titles
from marquee.plans.people import credited_people
from marquee.session import materialize
from marquee.sources.files import TSV_NULL_MARKER, read_table

# A JSON list that holds nothing but strings.  Possessive throughout, so that long texts are read in one go.
_JSON_STRING = r'"[^"\\\x00-\x1F]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1F]*+)*+"[ \t\r\n]*+'
JSON_STRINGS = rf"^[ \t\r\n]*+\[[ \t\r\n]*+(?:{_JSON_STRING}(?:,[ \t\r\n]*+{_JSON_STRING})*+)?+\][ \t\r\n]*+\z"
EXACT_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
NO_GENRE = "(no genres listed)"
RIVAL_DAYS = 7


# ------------------------------------------------------------ title pages


def json_strings(text: Column) -> Column:
    """The strings of a JSON list in its order; NULL if ``text`` is anything but a list of strings."""
    return F.when(text.rlike(JSON_STRINGS), F.from_json(text, "array<string>"))


def pages(exports: dict[str, DataFrame]) -> DataFrame:
    """One row per catalog title with its rating and the names behind all its crew and credits.

    Directors, writers and credits look their names up in one join, and meet
    again in one row per title.
    """
    catalog = titles.catalog_from_raw(exports, ("tconst", "primaryTitle", "startYear"))
    ids = catalog.select("tconst")
    rating = exports["title_ratings"].select("tconst", lenient_double("averageRating").alias("rating"))

    def listed(role: str) -> Column:
        people = F.filter(F.split(role, ",", -1), lambda person: (person != "") & (person != TSV_NULL_MARKER))
        return F.transform(F.array_distinct(people), lambda person, at: F.struct(F.lit(role).alias("role"), at.alias("ordering"), person.alias("nconst")))

    crew = exports["title_crew"].join(ids, "tconst", "left_semi")
    crew = crew.select("tconst", F.inline(F.concat(*[F.coalesce(listed(role), F.array()) for role in ("directors", "writers")])))
    credits = sentinel_to_null(exports["title_principals"].join(ids, "tconst", "left_semi"), TSV_NULL_MARKER)
    credits = credits.select(
        "tconst", F.lit("credits").alias("role"), lenient_int("ordering").alias("ordering"), "nconst", "category", "job", json_strings(F.col("characters")).alias("characters")
    )
    names = sentinel_to_null(exports["name_basics"], TSV_NULL_MARKER).select(F.col("nconst").alias("_person"), F.col("primaryName").alias("name"))
    named = join_spreading_nulls(credits.unionByName(crew, allowMissingColumns=True), names, "nconst", "_person", "left", spread_by="tconst")

    # Structs sort field by field with NULL first, so a flag before a field puts its NULL last.
    late = [F.col("ordering").isNull().alias("unordered"), "ordering", F.col("nconst").isNull().alias("unknown")]
    entry = F.struct(*late, "nconst", "name", "category", "job", "characters")
    lists = named.groupBy("tconst").agg(*[F.sort_array(F.collect_list(F.when(F.col("role") == role, entry))).alias(role) for role in ("directors", "writers", "credits")])

    def fields(role: str, *wanted: str) -> Column:
        kept = F.transform(role, lambda e: F.struct(*[e[f].alias(f) for f in wanted]))
        return F.coalesce(kept, F.array()).alias(role)

    people = [fields(role, "nconst", "name") for role in ("directors", "writers")]
    full = fields("credits", "ordering", "nconst", "name", "category", "job", "characters")
    return catalog.join(rating, "tconst", "left").join(lists, "tconst", "left").select("tconst", "primaryTitle", "startYear", "rating", *people, full)


# ----------------------------------------------------------------- rivals


def release_dates(meta: DataFrame) -> DataFrame:
    """The earliest real release day of each ``imdbId``."""
    day = F.when(F.col("releaseDate").rlike(EXACT_DATE), F.col("releaseDate").try_cast("date"))
    return meta.groupBy("imdbId").agg(F.min(day).alias("release_date")).where("release_date is not null")


def competition(films: DataFrame, days: int = RIVAL_DAYS) -> DataFrame:
    """For each film, the others released at most ``days`` before or after it: how many, their gross, and how many share a genre.

    ``films`` has one row per film: ``imdbId``, ``release_date``, ``lifetime_gross`` and ``genres``.
    Films are never paired.  Each day sums up the days around it, and of
    every genre combination, so the work between films depends on
    the number of different days and combinations only.
    """
    labels = F.array_sort(F.array_distinct(F.filter(F.split("genres", r"\|", -1), lambda g: g != NO_GENRE)))
    films = films.select("imdbId", "release_date", "lifetime_gross", F.coalesce(labels, F.array().cast("array<string>")).alias("labels"))
    near = F.explode(F.transform(F.sequence(F.lit(-days), F.lit(days)), lambda d: F.date_add("release_date", d))).alias("release_date")
    kinds = films.groupBy("release_date", "labels").agg(F.count("*").alias("n"), F.count("lifetime_gross").alias("n_gross"), F.sum("lifetime_gross").alias("gross"))
    around = kinds.select(near, "labels", "n", "n_gross", "gross").groupBy("release_date", "labels").agg(*[F.sum(c).alias(c) for c in ("n", "n_gross", "gross")])
    totals = around.groupBy("release_date").agg(*[F.sum(c).alias(c) for c in ("n", "n_gross", "gross")])
    others = around.select("release_date", F.col("labels").alias("other"), F.col("n").alias("n_alike"))
    alike = kinds.select("release_date", "labels").join(others, "release_date").where(F.arrays_overlap("labels", "other")).groupBy("release_date", "labels").agg(F.sum("n_alike").alias("n_alike"))
    own = F.col("lifetime_gross")
    rest = F.col("n_gross") - F.when(own.isNotNull(), 1).otherwise(0)
    return (
        films.join(totals, "release_date")
        .join(alike, ["release_date", "labels"], "left")
        .select(
            "imdbId",
            "release_date",
            "lifetime_gross",
            (F.col("n") - 1).alias("n_rivals"),
            F.when(rest > 0, F.col("gross") - F.coalesce(own, F.lit(0))).alias("rival_gross"),
            F.coalesce(F.col("n_alike") - 1, F.lit(0)).cast("long").alias("n_genre_rivals"),  # a film with a genre is among those alike
        )
    )


# ----------------------------------------------------------- track record


def track_records(films: DataFrame, credits: DataFrame) -> DataFrame:
    """For each film and person, how many films the person had in earlier years, with their mean rating and gross.

    ``films`` has ``tconst``, ``startYear``, ``rating`` and ``gross``; ``credits``
    the distinct ``tconst`` and ``nconst``.  A person's films are summed up by
    year first, so the running totals go over years and not over films.
    """
    rows = films.where("startYear is not null").join(credits, "tconst")
    totals = ("films", "ratings", "rating", "grosses", "gross")
    years = rows.groupBy("nconst", "startYear").agg(
        F.count("*").alias("films"), F.count("rating").alias("ratings"), F.sum("rating").alias("rating"), F.count("gross").alias("grosses"), F.sum("gross").alias("gross")
    )
    before = Window.partitionBy("nconst").orderBy("startYear").rowsBetween(Window.unboundedPreceding, -1)
    earlier = years.select("nconst", "startYear", *[F.sum(c).over(before).alias(c) for c in totals])
    return rows.select("tconst", "nconst", "startYear").join(earlier, ["nconst", "startYear"]).select(
        "tconst",
        "nconst",
        "startYear",
        F.coalesce("films", F.lit(0)).cast("long").alias("n_earlier"),
        F.try_divide("rating", "ratings").alias("avg_earlier_rating"),
        F.try_divide(F.col("gross").cast("double"), "grosses").alias("avg_earlier_gross"),
    )


# ------------------------------------------------------------- named jobs


def title_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One complete record per rated movie for a film page: title, year, rating, directors, writers and all credits."""
    return pages(titles.raw_exports(spark, data_dir))


def release_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each film of the final table, how many others opened within a week of it, and what those grossed."""
    films = movies.final_table(spark, data_dir).select("imdbId", "lifetime_gross", "genres")
    return competition(materialize(films.join(release_dates(read_table(spark, data_dir, "movie_meta")), "imdbId"), "released-films"))


def talent_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every film and person credited on it, how that person's earlier films were rated and what they grossed."""
    exports = titles.raw_exports(spark, data_dir)
    rating = exports["title_ratings"].select("tconst", lenient_double("averageRating").alias("rating"))
    gross = movies.final_table(spark, data_dir).select(F.col("imdbId").alias("tconst"), F.col("lifetime_gross").alias("gross"))
    films = titles.catalog_from_raw(exports, ("tconst", "startYear")).join(rating, "tconst", "left").join(gross, "tconst", "left")
    return track_records(films, credited_people(exports["title_principals"]))
