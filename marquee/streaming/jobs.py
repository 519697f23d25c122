"""Streaming versions of the incremental jobs: weather maxima, rating statistics, upserts, dedup, ingest.

Each job reads its input as a file stream, keeps its result current batch by
batch with checkpointed progress and state, and can be stopped and restarted
at any point without losing or double counting an event.  ``base`` names the
job's folder (checkpoint and tables); a job restarted with the same ``base``
resumes where it stopped.  The functions drain everything available and
return the current result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.lens import RATINGS_SCHEMA, TAGS_SCHEMA
from marquee.plans.weather import valid_readings
from marquee.streaming.runner import (
    FILES_PER_BATCH,
    current_table,
    job_paths,
    query_name,
    run_available,
    run_keyed_aggregation,
    table_stream,
    use_disk_backed_state,
)

SECONDS_PER_DAY = 86_400


def stream_max_temperature(
    spark: SparkSession, source: str, base: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH, fmt: str = "parquet"
) -> DataFrame:
    """Yearly maximum of valid weather readings, updated per micro-batch of new line files.

    ``fmt`` is ``parquet`` for tables with a ``line`` column or ``text`` for raw
    line files (whose column is renamed to ``line``).
    """
    use_disk_backed_state(spark)
    table, checkpoint = job_paths(spark, "max-temperature", base)
    schema = "line string" if fmt == "parquet" else "value string"
    lines = table_stream(spark, source, schema, max_files_per_trigger, fmt)
    if fmt != "parquet":
        lines = lines.withColumnRenamed("value", "line")
    maxima = valid_readings(lines).groupBy("year").agg(F.max("temperature").alias("max_temperature"))
    run_keyed_aggregation(maxima, table, checkpoint, "max_temperature")
    return current_table(spark, table, ["year"], "year int, max_temperature int")


def stream_movie_rating_stats(
    spark: SparkSession, source: str, base: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Per movie: ratings given and their mean, kept current as rating files arrive."""
    use_disk_backed_state(spark)
    table, checkpoint = job_paths(spark, "movie-rating-stats", base)
    events = table_stream(spark, source, RATINGS_SCHEMA, max_files_per_trigger)
    stats = events.groupBy("movieId").agg(F.count("rating").alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    run_keyed_aggregation(stats, table, checkpoint, "movie_rating_stats")
    return current_table(spark, table, ["movieId"], "movieId bigint, n_ratings bigint, avg_rating double")


def stream_daily_rating_counts(
    spark: SparkSession, source: str, base: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Per movie and UTC day of the rating time: rows, ratings and mean rating.

    Late events, however late, update their own day: the state is keyed by
    (movie, day) with no watermark, so no day is ever closed.  The day comes
    from integer arithmetic on Unix seconds and so ignores the session time zone.
    """
    use_disk_backed_state(spark)
    table, checkpoint = job_paths(spark, "daily-rating-counts", base)
    events = table_stream(spark, source, RATINGS_SCHEMA, max_files_per_trigger)
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / SECONDS_PER_DAY).cast("int"))
    counts = events.groupBy("movieId", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )
    run_keyed_aggregation(counts, table, checkpoint, "daily_rating_counts")
    return current_table(spark, table, ["movieId", "day"], "movieId bigint, day date, n_rows bigint, n_ratings bigint, avg_rating double")


def stream_latest_ratings(
    spark: SparkSession, source: str, base: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Upsert rating events into each user's current rating per movie.

    The state per (user, movie) keeps the maximum of (timestamp, rating
    present, rating), so an event older than the stored one never replaces
    it and an exact repeat changes nothing but the event count.
    """
    use_disk_backed_state(spark)
    table, checkpoint = job_paths(spark, "latest-ratings", base)
    events = table_stream(spark, source, RATINGS_SCHEMA, max_files_per_trigger)
    best = F.max(F.struct(F.col("timestamp"), F.col("rating").isNotNull().alias("has_rating"), F.col("rating")))
    latest = events.groupBy("userId", "movieId").agg(best.alias("b"), F.count(F.lit(1)).alias("n_events")).select(
        "userId", "movieId", F.col("b.rating").alias("rating"), F.col("b.timestamp").alias("timestamp"), "n_events"
    )
    run_keyed_aggregation(latest, table, checkpoint, "latest_ratings")
    return current_table(
        spark, table, ["userId", "movieId"], "userId bigint, movieId bigint, rating double, timestamp bigint, n_events bigint"
    )


def stream_tag_dedup(
    spark: SparkSession, source: str, base: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Append only the first occurrence of each tag event (all four fields equal) to the output.

    Seen events are kept in the state store; the file sink's metadata log
    makes each written file count exactly once across restarts.
    """
    use_disk_backed_state(spark)
    table, checkpoint = job_paths(spark, "tag-dedup", base)
    events = table_stream(spark, source, TAGS_SCHEMA, max_files_per_trigger)
    first = events.dropDuplicates(["userId", "movieId", "tag", "timestamp"])
    query = (
        first.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName(query_name("tag_dedup"))
        .start()
    )
    run_available(query)
    return spark.read.schema(TAGS_SCHEMA).parquet(table)


def ingest_rating_files(
    spark: SparkSession, source: str, base: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH
) -> tuple[DataFrame, DataFrame]:
    """Ingest new rating files: distinct rows with a rating to the clean table, the rest to quarantine.

    Only files not yet ingested are read (the stream's offset log).  Rows are
    de-duplicated across all batches on all four columns; each batch writes
    its accepted and rejected rows under its own batch folder in the two
    tables, overwritten on replay, so a restart adds nothing twice.
    Returns (clean, quarantine).
    """
    use_disk_backed_state(spark)
    root, checkpoint = job_paths(spark, "ratings-ingest", base)
    clean_path, quarantine_path = f"{root}/clean", f"{root}/quarantine"
    events = table_stream(spark, source, RATINGS_SCHEMA, max_files_per_trigger)
    distinct = events.dropDuplicates(["userId", "movieId", "rating", "timestamp"])

    def write(batch: DataFrame, batch_id: int) -> None:
        # Two outputs from one micro-batch: keep it so the stateful step runs once.
        batch.persist()
        try:
            batch.where(F.col("rating").isNotNull()).write.mode("overwrite").parquet(f"{clean_path}/batch_id={batch_id}")
            batch.where(F.col("rating").isNull()).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    query = (
        distinct.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .queryName(query_name("ratings_ingest"))
        .start()
    )
    run_available(query)
    clean = spark.read.schema(f"{RATINGS_SCHEMA}, batch_id bigint").parquet(clean_path).drop("batch_id")
    quarantine = spark.read.schema(f"{RATINGS_SCHEMA}, batch_id bigint").parquet(quarantine_path).drop("batch_id")
    return clean, quarantine


# ------------------------------------------------------------- named jobs


def _table(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def streaming_max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly maximum temperature kept current as weather line files stream in."""
    return stream_max_temperature(spark, _table(data_dir, "weather_lines"))


def streaming_movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie rating count and mean kept current as rating files stream in."""
    return stream_movie_rating_stats(spark, _table(data_dir, "lens_ratings"))


def streaming_daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per movie and UTC day from a rating stream, late events included."""
    return stream_daily_rating_counts(spark, _table(data_dir, "lens_ratings"))


def streaming_tag_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct tag event written once from a tag stream, across batches and restarts."""
    return stream_tag_dedup(spark, _table(data_dir, "lens_tags"))


def ratings_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating files ingested as they arrive into a clean table, rows without a rating quarantined."""
    return ingest_rating_files(spark, _table(data_dir, "lens_ratings"))[0]


def latest_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating events upserted into each user's current rating of each movie."""
    return stream_latest_ratings(spark, _table(data_dir, "lens_ratings"))
