"""Box-office chart export: CSV parsing, cleaning, distinct-line profile and studio counts.

Each export file starts with the header ``Rank,Title,Studio,Lifetime Gross,Year``.
Titles are double-quoted when they hold a comma or quote; grosses are plain
integers, rarely ``n/a`` or a quoted ``"$1,234,567"`` (kept as NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.fields import field_at, nonempty_field_at, quoted_fields
from marquee.functions.numbers import digits_to_int, digits_to_long
from marquee.operators.aggregates import conditional_counts, distinct_lines_total
from marquee.operators.profiling import mean_over_all_rows
from marquee.sources.files import read_table, write_csv_single

HEADER_FIRST_FIELD = "Rank"
# Studio codes of the majors tracked by the blockbuster count.
MAJOR_STUDIOS = ("WB", "Fox", "Par.")
BLOCKBUSTER_GROSS = 70_000_000


def box_office_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "box_office_lines")


def parse_box_office(lines: DataFrame, col: str = "line") -> DataFrame:
    """Data lines (header and empty lines removed) split into typed fields, repeats kept."""
    fields = quoted_fields(F.col(col))
    parsed = lines.where(F.col(col) != "").select(F.col(col).alias("line"), fields.alias("_f"))
    return parsed.where(field_at(F.col("_f"), 0) != HEADER_FIRST_FIELD).select(
        "line",
        F.size("_f").alias("n_fields"),
        digits_to_int(field_at(F.col("_f"), 0)).alias("chart_rank"),
        nonempty_field_at(F.col("_f"), 1).alias("title"),
        nonempty_field_at(F.col("_f"), 2).alias("studio"),
        digits_to_long(field_at(F.col("_f"), 3)).alias("lifetime_gross"),
        digits_to_int(field_at(F.col("_f"), 4)).alias("release_year"),
        # A record is complete when some field from index 3 on is non-empty.
        F.exists(F.filter(F.col("_f"), lambda f, i: i >= 3), lambda f: f != "").alias("_complete"),
    )


def clean_records(lines: DataFrame) -> DataFrame:
    """Distinct (title, studio, lifetime_gross) of complete data lines; no real row is lost."""
    return (
        parse_box_office(lines)
        .where("_complete")
        .select("title", "studio", "lifetime_gross")
        .distinct()
    )


def distinct_data_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """Distinct data lines with counts, plus a total row counting repeats."""
    data = lines.where((F.col(col) != "") & (F.substring_index(F.col(col), ",", 1) != HEADER_FIRST_FIELD))
    return distinct_lines_total(data.select(F.col(col).alias("line")), "line")


def blockbuster_counts(clean: DataFrame) -> DataFrame:
    """Titles grossing over 70 million for each major studio code, zeros kept."""
    return conditional_counts(clean, "studio", MAJOR_STUDIOS, "lifetime_gross", BLOCKBUSTER_GROSS, "title", "n_titles")


def gross_means(clean: DataFrame) -> DataFrame:
    """Gross summed over all rows and divided by all rows, beside the mean over present grosses."""
    return mean_over_all_rows(clean, "lifetime_gross").select(
        "n_rows",
        F.col("n_values").alias("n_gross"),
        F.col("sum").cast("bigint").alias("gross_sum"),
        "mean_over_all_rows",
        "mean_non_null",
    )


def gross_profile(clean: DataFrame, rel_error: float = 0.001) -> DataFrame:
    """One row profiling lifetime gross: counts, mean over all rows, approximate median, mode, spread.

    The median is within ``rel_error`` rank error (a fixed-size sketch, sized
    well inside the 1% a profile needs, since the sketch can exceed its
    nominal error on small inputs); the mode
    is the most frequent present gross, ties to the smaller value.
    """
    gross = F.col("lifetime_gross")
    stats = clean.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(gross).alias("n_gross"),
        F.try_divide(F.sum(gross).cast("double"), F.count(F.lit(1))).alias("mean_over_all_rows"),
        F.percentile_approx(gross, 0.5, max(1, int(round(1 / rel_error)))).alias("median_approx"),
        F.stddev_samp(gross).alias("stddev"),
        F.var_samp(gross).alias("variance"),
    )
    counts = clean.where(gross.isNotNull()).groupBy(gross).agg(F.count(F.lit(1)).alias("n"))
    best = counts.agg(F.min(F.struct((-F.col("n")).alias("neg_n"), gross.alias("value"))).alias("m")).first()["m"]
    mode, mode_count = (None, 0) if best is None else (best["value"], -best["neg_n"])
    return stats.select(
        "n_rows", "n_gross", "mean_over_all_rows", "median_approx",
        F.lit(mode).cast("bigint").alias("mode"), F.lit(mode_count).cast("bigint").alias("mode_count"), "stddev", "variance",
    )


def blockbuster_labels(clean: DataFrame) -> DataFrame:
    """Each cleaned record with, per major studio, its title when that studio grossed over 70 million."""
    big = F.col("lifetime_gross") > BLOCKBUSTER_GROSS
    return clean.withColumns(
        {f"{studio.rstrip('.')}_over_70m": F.when(big & (F.col("studio") == studio), F.col("title")) for studio in MAJOR_STUDIOS}
    )


def write_clean_box_office(lines: DataFrame, path: str) -> None:
    """Write the cleaned records as one CSV file with header."""
    write_csv_single(clean_records(lines), path)


# ------------------------------------------------------------- named jobs


def clean_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (title, studio, lifetime gross) records of the box-office chart export."""
    return clean_records(box_office_lines(spark, data_dir))


def box_office_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every box-office data line split into typed fields, honouring quoted commas."""
    return parse_box_office(box_office_lines(spark, data_dir)).drop("_complete")


def box_office_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct box-office data lines with their occurrence counts, plus a total row."""
    return distinct_data_lines(box_office_lines(spark, data_dir))


def studio_blockbuster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles grossing over 70 million for each of the studios WB, Fox and Par."""
    return blockbuster_counts(clean_box_office(spark, data_dir))


def gross_mean_over_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-office gross summed and divided by all rows, beside the mean over present grosses."""
    return gross_means(clean_box_office(spark, data_dir))


def box_office_gross_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of box-office gross: counts, means, approximate median, mode and spread."""
    return gross_profile(clean_box_office(spark, data_dir))


def blockbuster_title_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned box-office records labelled, per major studio, with titles grossing over 70 million."""
    return blockbuster_labels(clean_box_office(spark, data_dir))
