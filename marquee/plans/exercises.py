"""Table exercises over delimited files exposed to SQL: driver timesheets and comma-laid weather.

Both inputs are small header CSV or comma text files.  ``register_tables``
exposes them as named views so the same results can be written as SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.reference_sql import reference_sql
from marquee.plans.weather import MISSING_TEMPERATURE, TRUSTED_QUALITY
from marquee.sources.files import read_csv_typed, read_table, register_tables

DRIVERS_SCHEMA = "driverId int, name string, ssn string, location string, certified string, wage_plan string"
TIMESHEET_SCHEMA = "driverId int, week int, hours_logged int, miles_logged int"


def read_driver_tables(spark: SparkSession, drivers_path: str, timesheet_path: str) -> tuple[DataFrame, DataFrame]:
    """The driver list and weekly timesheet from header CSV files, with declared schemas."""
    return read_csv_typed(spark, drivers_path, DRIVERS_SCHEMA), read_csv_typed(spark, timesheet_path, TIMESHEET_SCHEMA)


def timesheet_totals(drivers: DataFrame, timesheet: DataFrame) -> DataFrame:
    """Per driver: weeks logged, total hours and miles, beside the driver's attributes.

    The timesheet is aggregated per driver before the join; drivers without
    timesheet rows keep NULL totals.
    """
    totals = timesheet.groupBy("driverId").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.sum("hours_logged").alias("total_hours"),
        F.sum("miles_logged").alias("total_miles"),
    )
    return drivers.join(totals, "driverId", "left")


def timesheet_totals_sql(spark: SparkSession, drivers: DataFrame, timesheet: DataFrame) -> DataFrame:
    """The same totals written as SQL over registered views."""
    register_tables(spark, {"drivers_info": drivers, "timesheet_drivers": timesheet})
    return spark.sql(reference_sql("driver_timesheet_totals"))


def comma_weather_readings(lines: DataFrame, col: str = "line") -> DataFrame:
    """Comma-laid weather records (station, year, raw, temperature, quality, ...) to (year, temperature).

    Only trusted, present readings are kept; malformed records are skipped.
    """
    fields = F.split(F.col(col), ",", -1)
    year = F.get(fields, 1)
    temp = F.get(fields, 3)
    quality = F.get(fields, 4)
    parsed = lines.select(
        F.when(year.rlike(r"^[0-9]{4}\z"), year.cast("int")).alias("year"),
        F.when(temp.rlike(r"^[+-][0-9]{4}\z"), temp.cast("int")).alias("temperature"),
        F.when(quality.rlike(r"^[0-9]\z"), quality.cast("int")).alias("quality"),
    )
    return parsed.where(
        F.col("year").isNotNull()
        & F.col("temperature").isNotNull()
        & (F.col("temperature") != MISSING_TEMPERATURE)
        & F.col("quality").isin(list(TRUSTED_QUALITY))
    ).select("year", "temperature")


def comma_weather_summary(lines: DataFrame) -> DataFrame:
    """Per year of the comma layout: readings, minimum, maximum and mean temperature."""
    return comma_weather_readings(lines).groupBy("year").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("mean_temperature"),
    )


# ------------------------------------------------------------- named jobs


def driver_timesheet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks, hours and miles logged by each driver, beside the driver's attributes."""
    return timesheet_totals(read_table(spark, data_dir, "drivers_info"), read_table(spark, data_dir, "timesheet_drivers"))


def weather_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, minimum, maximum and mean of trusted readings per year, from comma-laid records."""
    return comma_weather_summary(read_table(spark, data_dir, "weather_csv_lines"))
