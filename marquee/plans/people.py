"""People credited on titles: who works together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.numbers import lenient_double
from marquee.operators.joins import pairs_within_groups
from marquee.plans import titles
from marquee.session import materialize, scratch_path
from marquee.sources.files import TSV_NULL_MARKER

# People of one title that are paired in one task; larger titles are dealt over several.
PAIR_BLOCK = 64


def credited_people(principals: DataFrame) -> DataFrame:
    """Distinct (``tconst``, ``nconst``) credits, in any category."""
    return principals.where(F.col("nconst") != TSV_NULL_MARKER).select("tconst", "nconst").distinct()


def pairs_within_titles(credits: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """Pairs ``person_a`` < ``person_b`` of people who share at least two titles, one row for each title they share.

    People on a single title can have no such partner and are left out first.
    A title with thousands of people spreads over many tasks.
    """
    busy = credits.groupBy("nconst").count().where("count > 1").select("nconst")
    people = credits.join(busy, "nconst", "left_semi")
    return pairs_within_groups(people, "tconst", "nconst", block).withColumnsRenamed({"a": "person_a", "b": "person_b"})


def collaborators(catalog: DataFrame, principals: DataFrame, ratings: DataFrame, names: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """Pairs of people with two or more common titles: names, number of titles and their mean rating."""
    rated = ratings.select("tconst", lenient_double("averageRating").alias("rating"))
    credits = credited_people(principals).join(catalog.select("tconst"), "tconst", "left_semi")
    shared = pairs_within_titles(credits, block).join(rated, "tconst", "left")
    pairs = shared.groupBy("person_a", "person_b").agg(F.count("*").alias("n_titles"), F.avg("rating").alias("avg_rating")).where("n_titles > 1")
    named = names.select("nconst", F.when(F.col("primaryName") != TSV_NULL_MARKER, F.col("primaryName")).alias("name"))
    for side in ("a", "b"):
        pairs = pairs.join(named.select(F.col("nconst").alias(f"person_{side}"), F.col("name").alias(f"name_{side}")), f"person_{side}", "left")
    return pairs.select("person_a", "person_b", "name_a", "name_b", "n_titles", "avg_rating")


def distances(credits: DataFrame, names: DataFrame) -> DataFrame:
    """How many shared titles lead from the person with the most titles to each other person.

    ``credits`` has the distinct ``tconst`` and ``nconst``.  The search goes
    outwards one link at a time.  It steps from people to their titles and on to
    those titles' people, so that the people of a title are never paired.
    Each step is stored in a folder of its own, which the next ones read.
    """
    spark = credits.sparkSession
    credits = materialize(credits, "title-people")
    people = credits.groupBy("nconst").agg(F.count("*").alias("n_titles"))
    path = scratch_path(spark, "distances")
    reached = people.orderBy(F.col("n_titles").desc(), "nconst").limit(1).select("nconst")
    step = 0
    while True:
        reached.write.parquet(f"{path}/distance={step}")
        last = spark.read.schema("nconst string").parquet(f"{path}/distance={step}")
        known = spark.read.schema("nconst string, distance int").parquet(path)
        if last.isEmpty():
            break
        shared = credits.join(last, "nconst", "left_semi").select("tconst").distinct()
        reached = credits.join(shared, "tconst", "left_semi").select("nconst").distinct().join(known, "nconst", "left_anti")
        step += 1
    named = names.select("nconst", F.when(F.col("primaryName") != TSV_NULL_MARKER, F.col("primaryName")).alias("primaryName"))
    return people.join(known, "nconst", "left").join(named, "nconst", "left").select("nconst", "primaryName", "n_titles", "distance")


# ------------------------------------------------------------- named jobs


def frequent_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of people credited together on two or more rated movies, with how many and their mean rating."""
    exports = titles.raw_exports(spark, data_dir)
    catalog = titles.catalog_from_raw(exports, ("tconst",))
    return collaborators(catalog, exports["title_principals"], exports["title_ratings"], exports["name_basics"])


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degrees of separation between each person credited on a rated movie and the one with the most of them."""
    exports = titles.raw_exports(spark, data_dir)
    catalog = titles.catalog_from_raw(exports, ("tconst",))
    return distances(credited_people(exports["title_principals"]).join(catalog, "tconst", "left_semi"), exports["name_basics"])
