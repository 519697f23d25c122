"""Where box-office revenue comes from: films behind the chart records, studio shares and revenue drivers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.plans import movies, titles
from marquee.plans.box_office import box_office_lines, parse_box_office

DRIVERS = ("studio", "releaseYear", "releaseMonth", "contentRating", "genres", "directors", "primaryName")
YEAR_TOLERANCE = 1


def chart_records(lines: DataFrame) -> DataFrame:
    """Distinct (title, studio, lifetime_gross, release_year) of the box-office export."""
    return parse_box_office(lines).select("title", "studio", "lifetime_gross", "release_year").distinct()


def title_key(title: Column) -> Column:
    """A title for comparing: lower case, no outer spaces, single spaces inside."""
    return F.lower(F.regexp_replace(F.trim(title), " +", " "))


def matched_titles(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each record with the number of catalog titles of its name and year, and the best of them.

    Years may differ by one.  The smallest difference wins, then the most
    votes, then the smallest id.  The catalog is reduced to one row for each
    name and year before joining, so a name shared by very many titles is
    never gathered.
    """
    # ``min`` prefers many votes, then small ids; a missing count comes last.
    order = F.struct(F.coalesce(-F.col("numVotes").cast("long"), F.lit(1)).alias("votes"), "tconst")
    named = catalog.where("startYear is not null").groupBy(title_key(F.col("primaryTitle")).alias("key"), F.col("startYear").alias("year")).agg(F.count("*").alias("n"), F.min(order).alias("best"))
    years = F.explode_outer(F.when(F.col("release_year").isNotNull(), F.array(*[F.struct(F.lit(abs(d)).alias("apart"), (F.col("release_year") + d).alias("year")) for d in range(-YEAR_TOLERANCE, YEAR_TOLERANCE + 1)])))
    asked = records.where("title is not null").select("*", title_key(F.col("title")).alias("key"), years.alias("wanted")).select("*", "wanted.*").drop("wanted")
    found = asked.join(named, ["key", "year"], "left")
    best = F.min(F.when(F.col("n").isNotNull(), F.struct("apart", "best")))
    grouped = found.groupBy("title", "studio", "lifetime_gross", "release_year").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_candidates"), best.alias("best"))
    return grouped.select("title", "studio", "lifetime_gross", "release_year", "n_candidates", F.col("best.best.tconst").alias("tconst"))


def market_shares(records: DataFrame) -> DataFrame:
    """Each studio's titles, gross, share and rank in a release year, and its share in the year before."""
    known = records.where("studio is not null and lifetime_gross is not null and release_year is not null")
    studios = known.groupBy("release_year", "studio").agg(F.count("*").alias("n_titles"), F.sum("lifetime_gross").alias("gross"))
    year = Window.partitionBy("release_year")
    total = F.sum("gross").over(year)
    ranked = studios.withColumns({"share": F.when(total != 0, F.col("gross") / total), "rank": F.rank().over(year.orderBy(F.col("gross").desc()))})
    # By value of the year, so that a year without the studio gives NULL.
    before = Window.partitionBy("studio").orderBy("release_year").rangeBetween(-1, -1)
    return ranked.select("release_year", "studio", "n_titles", "gross", "share", "rank", F.max("share").over(before).alias("previous_share"))


def driver_strength(films: DataFrame, drivers: tuple[str, ...] = DRIVERS) -> DataFrame:
    """How much of the variation in lifetime gross lies between the groups that each driver forms.

    All drivers are summed up in one pass over unpivoted rows, in exact
    decimals; the variation within groups is what remains of the squares.
    """
    values = F.inline(F.array(*[F.struct(F.lit(d).alias("factor"), F.col(d).cast("string").alias("value")) for d in drivers]))
    rows = films.where("lifetime_gross is not null").select("lifetime_gross", values).where("value is not null")
    gross = F.col("lifetime_gross").cast("decimal(19,0)")
    groups = rows.groupBy("factor", "value").agg(
        F.count("*").alias("n"), F.sum(gross).alias("sum"), F.sum(gross * gross).alias("squares"), F.min("lifetime_gross").alias("low"), F.max("lifetime_gross").alias("high")
    )

    def spread(squares: Column, total: Column, n: Column, constant: Column) -> Column:
        return F.when(constant, F.lit(0.0)).otherwise(squares.cast("double") - total.cast("double") * total.cast("double") / n)

    within = spread(F.col("squares"), F.col("sum"), F.col("n"), F.col("low") == F.col("high"))
    sums = groups.withColumn("within", within).groupBy("factor").agg(
        F.sum("n").alias("n_rows"), F.count("*").alias("n_groups"), F.sum("within").alias("within"),
        spread(F.sum("squares"), F.sum("sum"), F.sum("n"), F.min("low") == F.max("high")).alias("total"),
    )
    asked = films.sparkSession.createDataFrame([(d,) for d in drivers], "factor string")
    share = F.when(F.col("total") > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - F.col("within") / F.col("total"))))
    joined = asked.join(sums, "factor", "left").select("factor", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_rows", "n_groups")], share.alias("share"))
    free = F.col("n_rows") - F.col("n_groups")
    return joined.withColumn("adjusted_share", F.when(free > 0, 1 - (1 - F.col("share")) * (F.col("n_rows") - 1) / free))


# ------------------------------------------------------------- named jobs


def match_box_office_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each box-office record linked to its film in the title catalog by title and year."""
    catalog = titles.catalog_from_raw(titles.raw_exports(spark, data_dir), ("tconst", "primaryTitle", "startYear", "numVotes"))
    return matched_titles(chart_records(box_office_lines(spark, data_dir)), catalog)


def studio_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each studio's share of the box office per release year, its rank and its share the year before."""
    return market_shares(chart_records(box_office_lines(spark, data_dir)))


def revenue_driver_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the variation in lifetime gross each of seven movie attributes explains."""
    return driver_strength(movies.final_table(spark, data_dir))
