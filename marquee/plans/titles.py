"""Title-database exports: typed views, key audits and the merged title catalog.

The five exports arrive as all-string tab-separated files where ``\\N`` marks a
missing value.  The catalog keeps rated movies and TV movies, one row per
``tconst``, with the title's lead credit (``ordering`` 1) and that person's name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.numbers import lenient_int
from marquee.operators.aggregates import value_counts
from marquee.operators.cleaning import numeric_coercion_report, sentinel_to_null
from marquee.operators.joins import join_spreading_nulls
from marquee.operators.profiling import missing_counts
from marquee.sources.files import TSV_NULL_MARKER, read_table, read_tsv, write_csv

EXPORTS = ("title_basics", "title_ratings", "title_crew", "title_principals", "name_basics")
# Key column of each export, for the uniqueness audit.
EXPORT_KEYS = {
    "title_basics": "tconst",
    "title_ratings": "tconst",
    "title_crew": "tconst",
    "title_principals": "tconst",
    "name_basics": "nconst",
}
# Title types kept in the catalog.
CATALOG_TITLE_TYPES = ("movie", "tvMovie")
LEAD_ORDERING = "1"
CATALOG_COLUMNS = (
    "nconst",
    "tconst",
    "titleType",
    "primaryTitle",
    "originalTitle",
    "genres",
    "numVotes",
    "directors",
    "writers",
    "category",
    "primaryName",
    "startYear",
    "runtimeMinutes",
    "averageRating",
    "isAdult",
)
CATALOG_INT_COLUMNS = ("numVotes", "startYear", "runtimeMinutes", "averageRating", "isAdult")
GENRE_SEPARATOR = r",\s*"


def raw_exports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five exports as delivered (all strings, ``\\N`` still text)."""
    return {name: read_table(spark, data_dir, name) for name in EXPORTS}


def read_exports_tsv(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """The five exports from tab-separated files, ``\\N`` turned into NULL at ingest."""
    return {name: read_tsv(spark, paths[name], TSV_NULL_MARKER) for name in EXPORTS}


def without_markers(exports: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``\\N`` to NULL in every string column of every export."""
    return {name: sentinel_to_null(df, TSV_NULL_MARKER) for name, df in exports.items()}


def title_catalog(
    basics: DataFrame,
    ratings: DataFrame,
    crew: DataFrame,
    principals: DataFrame,
    names: DataFrame,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One typed row per rated movie or TV movie, with crew, lead credit and lead name.

    Inputs have NULL for missing values.  Filters run before the joins: the
    title type and title test prune the largest side, and only ``ordering``
    1 credits (a pushed-down equality) reach the credit join.  The three joins
    on ``tconst`` share one hash partitioning; only the name lookup re-keys,
    with NULL person keys spread rather than sent to one task.
    Keys are unique per export, so no join multiplies rows, and exports that
    hold none of the wanted ``columns`` (default: all) are not joined or read.
    """
    wanted = list(columns or CATALOG_COLUMNS)
    titles = basics.where(F.col("titleType").isin(list(CATALOG_TITLE_TYPES)) & F.col("primaryTitle").isNotNull())
    rated = ratings.where(F.col("averageRating").isNotNull()).select("tconst", "averageRating", "numVotes")
    lead = principals.where(F.col("ordering") == LEAD_ORDERING).select("tconst", "nconst", "category")
    people = names.select(F.col("nconst").alias("_person"), "primaryName")
    joined = titles.join(rated, "tconst", "inner")
    if {"directors", "writers"} & {*wanted}:
        joined = joined.join(crew.select("tconst", "directors", "writers"), "tconst", "left")
    if {"nconst", "category", "primaryName"} & {*wanted}:
        joined = joined.join(lead, "tconst", "left")
    if "primaryName" in wanted:
        # Titles without a lead credit share a NULL person key: spread them.
        joined = join_spreading_nulls(joined, people, "nconst", "_person", "left", spread_by="tconst").drop("_person")
    typed = joined.withColumns({c: lenient_int(c) for c in CATALOG_INT_COLUMNS})
    return typed.select(*wanted)


def catalog_from_raw(exports: dict[str, DataFrame], columns: Sequence[str] | None = None) -> DataFrame:
    """The catalog, or some of its ``columns``, from exports that still carry the ``\\N`` marker.

    The selective filters are applied to the raw columns first, where they
    reach the Parquet scan as pushed-down predicates; after marker conversion
    each column is a CASE expression that a scan cannot evaluate.  The marker
    never equals the kept title types or the lead ordering, so results are
    the same.
    """
    marker = TSV_NULL_MARKER
    raw = dict(exports)
    raw["title_basics"] = raw["title_basics"].where(
        F.col("titleType").isin(list(CATALOG_TITLE_TYPES)) & (F.col("primaryTitle") != marker)
    )
    raw["title_ratings"] = raw["title_ratings"].where(F.col("averageRating") != marker)
    raw["title_principals"] = raw["title_principals"].where(F.col("ordering") == LEAD_ORDERING)
    clean = without_markers(raw)
    return title_catalog(*(clean[n] for n in EXPORTS), columns)


def key_audit(exports: dict[str, DataFrame]) -> DataFrame:
    """Row count beside distinct-key count for each export (plus lead-credit rows for credits)."""
    parts = []
    for name in EXPORTS:
        df = exports[name]
        key = F.col(EXPORT_KEYS[name])
        lead = F.count_if(F.col("ordering") == LEAD_ORDERING) if name == "title_principals" else F.lit(None).cast("bigint")
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("n_rows"),
                (F.count_distinct(key) + F.coalesce(F.max(F.when(key.isNull(), 1).otherwise(0)), F.lit(0))).cast("bigint").alias("n_distinct_keys"),
                lead.alias("n_lead_rows"),
            ).select(F.lit(name).alias("table_name"), F.lit(EXPORT_KEYS[name]).alias("key_column"), "n_rows", "n_distinct_keys", "n_lead_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def typed_titles(basics: DataFrame) -> DataFrame:
    """The title export typed: markers to NULL, numeric text to int, genres to a list."""
    b = sentinel_to_null(basics, TSV_NULL_MARKER)
    return b.select(
        "tconst",
        "titleType",
        "primaryTitle",
        "originalTitle",
        lenient_int("isAdult").alias("isAdult"),
        lenient_int("startYear").alias("startYear"),
        lenient_int("endYear").alias("endYear"),
        lenient_int("runtimeMinutes").alias("runtimeMinutes"),
        F.split(F.col("genres"), GENRE_SEPARATOR, -1).alias("genres"),
    )


def coerced_values(basics: DataFrame) -> DataFrame:
    """One row per title and column: the value as a number where the whole column is numeric, else as text."""
    report = numeric_coercion_report(basics, TSV_NULL_MARKER).collect()  # one row per column
    numeric = {r["column_name"] for r in report if r["is_numeric"]}
    columns = [c for c in basics.columns if c != "tconst"]
    known = sentinel_to_null(basics, TSV_NULL_MARKER, columns)
    number, text = F.lit(None).cast("double"), F.lit(None).cast("string")
    values = [
        F.struct(
            F.lit(c).alias("column_name"),
            (F.trim(F.col(c)).try_cast("double") if c in numeric else number).alias("number_value"),
            (text if c in numeric else F.col(c)).alias("text_value"),
        )
        for c in columns
    ]
    return known.select("tconst", F.inline(F.array(*values)))


def run_title_catalog_job(spark: SparkSession, paths: dict[str, str], output_path: str) -> DataFrame:
    """Read the five TSV exports, audit their keys, build the catalog and write it as CSV.

    Returns the audit (already computed); the catalog is written to
    ``output_path`` as a CSV folder with header, replacing any previous one.
    """
    exports = read_exports_tsv(spark, paths)
    audit = key_audit(exports)
    audit_rows = audit.collect()  # five rows
    catalog = title_catalog(*(exports[n] for n in EXPORTS))
    write_csv(catalog, output_path, mode="overwrite")
    return spark.createDataFrame(audit_rows, audit.schema)


# ------------------------------------------------------------- named jobs


def build_title_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title catalog: one typed row per rated movie or TV movie with crew, lead credit and name."""
    return catalog_from_raw(raw_exports(spark, data_dir))


def titles_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title export with markers as NULL, numeric text as integers and genres as a list."""
    return typed_titles(read_table(spark, data_dir, "title_basics"))


def imdb_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows beside distinct keys for each title-database export, checking key uniqueness."""
    return key_audit(raw_exports(spark, data_dir))


def title_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the title export, values that are NULL, empty or the missing marker."""
    return missing_counts(read_table(spark, data_dir, "title_basics"), markers=("", TSV_NULL_MARKER))


def numeric_column_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the title export, whether every present value is a decimal number."""
    return numeric_coercion_report(read_table(spark, data_dir, "title_basics"), TSV_NULL_MARKER)


def title_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of titles per title type, the missing type kept as its own group."""
    basics = sentinel_to_null(read_table(spark, data_dir, "title_basics").select("titleType"), TSV_NULL_MARKER)
    return value_counts(basics, "titleType", alias="n_titles")


def title_values_coerced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of the title export, as a number in wholly numeric columns and as text in the others."""
    return coerced_values(read_table(spark, data_dir, "title_basics"))
