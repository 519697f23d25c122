"""Rental listing lines: field-count audits and counts per neighbourhood.

The listing export is comma separated with 16 fields, but the line jobs split
on every comma without honouring quotes and drop trailing empty fields, so a
name holding a quoted comma shows up as a 17-field ("long") record.  That
behaviour is the audit's definition and is kept on purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.fields import field_at, nonempty_field_at, plain_fields
from marquee.functions.numbers import digits_to_long
from marquee.operators.aggregates import record_shape_counts
from marquee.sources.files import read_table

EXPECTED_FIELDS = 16
GROUP_FIELD = 4
NEIGHBOURHOOD_FIELD = 5
ROOM_TYPE_FIELD = 8
PRICE_FIELD = 9
# A field and the comma before it; a quote left open runs to the end of the line.
QUOTE_AWARE_FIELD = r',((?:[^,"]++|"[^"]*+(?:"|\z))*+)'


def listing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_lines")


def parse_listing_fields(lines: DataFrame, col: str = "line") -> DataFrame:
    """Each line with its field count and the neighbourhood group and neighbourhood fields."""
    fields = plain_fields(F.col(col))
    return lines.select(
        F.col(col).alias("line"),
        F.size(fields).alias("n_fields"),
        field_at(fields, GROUP_FIELD).alias("neighbourhood_group"),
        field_at(fields, NEIGHBOURHOOD_FIELD).alias("neighbourhood"),
    )


def neighborhood_counts(lines: DataFrame) -> DataFrame:
    """Lines with exactly 16 fields, counted per (neighbourhood group, neighbourhood)."""
    return (
        parse_listing_fields(lines)
        .where(F.col("n_fields") == EXPECTED_FIELDS)
        .groupBy("neighbourhood_group", "neighbourhood")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def listing_prices(lines: DataFrame) -> DataFrame:
    """Listings with their mean and lower median price per neighbourhood and room type.

    Only commas outside quotes separate fields.  The median is read off the
    counts of each price, so no task gathers a group's listings.
    """
    fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(QUOTE_AWARE_FIELD), 1),
        lambda f: F.when(f.rlike(r'(?s)^".*"\z') & (F.length(f) > 1), F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f),
    )
    split = lines.select("line").distinct().select(fields.alias("f")).where((F.size("f") == EXPECTED_FIELDS) & (F.get("f", F.lit(0)) != "id"))
    names = {"neighbourhood_group": GROUP_FIELD, "neighbourhood": NEIGHBOURHOOD_FIELD, "room_type": ROOM_TYPE_FIELD}
    rows = split.select(*[nonempty_field_at(F.col("f"), i).alias(n) for n, i in names.items()], digits_to_long(F.get("f", F.lit(PRICE_FIELD))).alias("price"))
    counts = rows.where("price is not null").groupBy(*names, "price").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*names)
    upto = F.sum("n").over(group.orderBy("price"))
    ranked = counts.withColumns({"upto": upto, "total": F.sum("n").over(group)})
    return ranked.groupBy(*names).agg(
        F.sum("n").alias("n_listings"),
        (F.sum(F.col("price") * F.col("n")) / F.sum("n")).alias("avg_price"),
        F.min(F.when(2 * F.col("upto") >= F.col("total"), F.col("price"))).alias("median_price"),
    )


# ------------------------------------------------------------- named jobs


def neighbourhood_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of listings with their mean and median price per neighbourhood and room type."""
    return listing_prices(listing_lines(spark, data_dir))


def neighborhood_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed (16-field) listing lines counted per neighbourhood group and neighbourhood."""
    return neighborhood_counts(listing_lines(spark, data_dir))


def listing_record_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row audit of listing lines: total, short, well-formed and long records."""
    return record_shape_counts(listing_lines(spark, data_dir), EXPECTED_FIELDS)


def listing_fields_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing line with its field count and neighbourhood fields, split on every comma."""
    return parse_listing_fields(listing_lines(spark, data_dir))
