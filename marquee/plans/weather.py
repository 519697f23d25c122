"""Fixed-width weather observations: parsing, yearly maxima, summaries and audits.

Layout (zero-based character positions): year ``[15,19)``, signed air
temperature in tenths of a degree ``[37,42)``, quality code ``[42,43)``.
``+9999`` marks a missing temperature (``-9999`` is an ordinary reading) and
only quality codes 0, 1, 4, 5 and 9 are trusted.  Malformed lines parse to
NULL fields and are skipped, never an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.fields import fixed_field
from marquee.sources.files import read_table, write_key_value

YEAR = (15, 19)
TEMPERATURE = (37, 42)
QUALITY = (42, 43)
# Temperature text that means "no reading".
MISSING_TEMPERATURE = 9999
# Quality codes of trusted readings.
TRUSTED_QUALITY = (0, 1, 4, 5, 9)


def weather_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_lines")


def parse_readings(lines: DataFrame, col: str = "line") -> DataFrame:
    """Each line with its year, temperature, quality and a never-NULL validity flag."""
    line = F.col(col)
    year = fixed_field(line, *YEAR, r"^[0-9]{4}$").cast("int")
    temperature = fixed_field(line, *TEMPERATURE, r"^[+-][0-9]{4}$").cast("int")
    quality = fixed_field(line, *QUALITY, r"^[0-9]$").cast("int")
    parsed = lines.select(line.alias("line"), year.alias("year"), temperature.alias("temperature"), quality.alias("quality"))
    valid = (
        F.col("year").isNotNull()
        & F.col("temperature").isNotNull()
        & F.col("quality").isNotNull()
        & (F.col("temperature") != MISSING_TEMPERATURE)
        & F.col("quality").isin(list(TRUSTED_QUALITY))
    )
    return parsed.withColumn("is_valid", F.coalesce(valid, F.lit(False)))


def valid_readings(lines: DataFrame) -> DataFrame:
    """(year, temperature) of trusted, present readings only."""
    return parse_readings(lines).where("is_valid").select("year", "temperature")


def max_temperature(lines: DataFrame) -> DataFrame:
    """Highest valid temperature per year, unscaled tenths of a degree."""
    return valid_readings(lines).groupBy("year").agg(F.max("temperature").alias("max_temperature"))


def yearly_summary(lines: DataFrame) -> DataFrame:
    """Per year: number of valid readings, minimum, maximum and mean temperature."""
    return valid_readings(lines).groupBy("year").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("mean_temperature"),
    )


def quality_audit(lines: DataFrame, col: str = "line") -> DataFrame:
    """Per year (NULL when unreadable): lines that are valid, missing, of bad quality or unreadable.

    Classes are checked in that order of precedence: unreadable (too short, or
    temperature or quality not well formed), missing (+9999), bad quality, valid.
    """
    p = parse_readings(lines, col)
    unreadable = (F.length("line") < QUALITY[1]) | F.col("temperature").isNull() | F.col("quality").isNull()
    missing = ~unreadable & (F.col("temperature") == MISSING_TEMPERATURE)
    bad = ~unreadable & ~missing & ~F.col("quality").isin(list(TRUSTED_QUALITY))
    good = ~unreadable & ~missing & ~bad
    return p.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(good).alias("n_valid"),
        F.count_if(missing).alias("n_missing"),
        F.count_if(bad).alias("n_bad_quality"),
        F.count_if(unreadable).alias("n_unreadable"),
    )


def write_yearly_maximum(lines: DataFrame, path: str) -> None:
    """Write ``year<TAB>max`` lines sorted by year, the classic text output of the job."""
    write_key_value(max_temperature(lines), "year", "max_temperature", path)


# ------------------------------------------------------------- named jobs


def max_temperature_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest trusted temperature per year (tenths of a degree) from the fixed-width weather lines."""
    return max_temperature(weather_lines(spark, data_dir))


def weather_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: number of trusted readings and their minimum, maximum and mean temperature."""
    return yearly_summary(weather_lines(spark, data_dir))


def weather_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: weather lines that are valid, missing, of untrusted quality or unreadable."""
    return quality_audit(weather_lines(spark, data_dir))


def weather_readings_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weather line with its year, temperature and quality fields and a validity flag."""
    return parse_readings(weather_lines(spark, data_dir))
