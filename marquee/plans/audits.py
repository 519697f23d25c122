"""Checks across the movie tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.files import TSV_NULL_MARKER, read_table

# (table, column) with references, and the (table, column) that should hold their ids.
LINKS = (
    ("title_ratings", "tconst", "title_basics", "tconst"),
    ("title_crew", "tconst", "title_basics", "tconst"),
    ("title_principals", "tconst", "title_basics", "tconst"),
    ("name_basics", "knownForTitles", "title_basics", "tconst"),
    ("movie_meta", "imdbId", "title_basics", "tconst"),
    ("title_principals", "nconst", "name_basics", "nconst"),
    ("title_crew", "directors", "name_basics", "nconst"),
    ("title_crew", "writers", "name_basics", "nconst"),
    ("lens_ratings", "movieId", "lens_movies", "movieId"),
    ("lens_tags", "movieId", "lens_movies", "movieId"),
)
ID_LISTS = ("knownForTitles", "directors", "writers")


def dangling_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """Per link: its references, those whose id does not exist, and how many different ids those are.

    References are counted per id before the one join that checks all links,
    so an id named very often arrives as one row per task.
    """
    references = ids = None
    for source in dict.fromkeys(link[0] for link in LINKS):
        # Each table is read once, whatever the number of its links.
        links = [link for link in LINKS if link[0] == source]
        named = F.array(*[F.struct(F.lit(c).alias("from_column"), F.lit(target).alias("to_table"), _parts(c).alias("ids")) for _, c, target, _ in links])
        rows = tables[source].select(F.lit(source).alias("from_table"), F.inline(named)).withColumn("id", F.explode("ids")).drop("ids")
        references = rows if references is None else references.unionByName(rows)
    for target, column in dict.fromkeys(link[2:] for link in LINKS):
        rows = tables[target].select(F.lit(target).alias("to_table"), F.col(column).cast("string").alias("id"))
        ids = rows if ids is None else ids.unionByName(rows)
    present = F.col("id").isNotNull() & ~F.col("id").isin("", TSV_NULL_MARKER)
    counted = references.where(present).groupBy("from_table", "from_column", "to_table", "id").agg(F.count("*").alias("n"))
    checked = counted.join(ids.distinct().withColumn("exists", F.lit(True)), ["to_table", "id"], "left")
    missing = F.col("exists").isNull()
    found = checked.groupBy("from_table", "from_column").agg(
        F.sum("n").alias("n_references"), F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("n_dangling"), F.count_if(missing).alias("n_dangling_ids")
    )
    links = ids.sparkSession.createDataFrame([link[:3] for link in LINKS], "from_table string, from_column string, to_table string")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_references", "n_dangling", "n_dangling_ids")]
    return links.join(found, ["from_table", "from_column"], "left").select("from_table", "from_column", "to_table", *counts)


def _parts(column: str) -> F.Column:
    text = F.col(column).cast("string")
    return F.split(text, ",", -1) if column in ID_LISTS else F.array(text)


def dangling_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each link between the movie tables, how many references point to an id that does not exist."""
    return dangling_ids({name: read_table(spark, data_dir, name) for link in LINKS for name in (link[0], link[2])})
