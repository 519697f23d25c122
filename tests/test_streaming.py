"""Streaming jobs: results after a stop and restart equal the batch answer over all input.

Input rows are made up here and written as several files; the stream reads
one file per micro-batch, stops after the first files, and resumes from its
checkpoint when the remaining files arrive.
"""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from marquee.plans import lens, weather
from marquee.streaming import jobs, runner
from tests.compare import assert_same_rows

RATINGS = "userId bigint, movieId bigint, rating double, timestamp bigint"
TAGS = "userId bigint, movieId bigint, tag string, timestamp bigint"


def _ratings(n: int = 600, seed: int = 1) -> list[tuple]:
    """Made-up rating events: a hot movie, repeats, re-ratings, late and NULL ratings."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        movie = 7 if rnd.random() < 0.3 else rnd.randint(1, 40)
        ts = 820_000_000 + i * 3_600 - (rnd.randint(0, 300) * 86_400 if rnd.random() < 0.05 else 0)
        rating = None if rnd.random() < 0.03 else rnd.randint(1, 10) / 2
        rows.append((rnd.randint(1, 30), movie, rating, ts))
    rows += rows[:20]
    rows += [(u, m, 5.0 if r != 5.0 else 4.5, t) for u, m, r, t in rows[30:40]]
    return rows


def _write_parts(spark, rows, schema, folder, parts):
    size = (len(rows) + parts - 1) // parts
    for p in range(parts):
        chunk = rows[p * size : (p + 1) * size]
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{p}")


def _run_in_two_steps(spark, scratch, rows, schema, run):
    """Stream the first two of four files, stop, add the rest, resume; return the final result."""
    staging, source, base = f"{scratch}/staging", f"{scratch}/source", f"{scratch}/job"
    _write_parts(spark, rows, schema, staging, 4)

    def publish(p):
        spark.read.parquet(f"{staging}/part{p}").coalesce(1).write.mode("append").parquet(source)

    publish(0)
    publish(1)
    run(spark, source, base, 1)
    publish(2)
    publish(3)
    return run(spark, source, base, 1)


def test_movie_rating_stats_resume(spark, scratch):
    rows = _ratings()
    got = _run_in_two_steps(spark, scratch, rows, RATINGS, jobs.stream_movie_rating_stats)
    expected = lens.rating_stats(spark.createDataFrame(rows, RATINGS))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_daily_counts_accept_late_events(spark, scratch):
    rows = _ratings(seed=2)
    got = _run_in_two_steps(spark, scratch, rows, RATINGS, jobs.stream_daily_rating_counts)
    df = spark.createDataFrame(rows, RATINGS)
    expected = df.groupBy("movieId", F.to_date(F.timestamp_seconds("timestamp")).alias("day")).agg(
        F.count(F.lit(1)), F.count("rating"), F.avg("rating")
    )
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_latest_ratings_upsert_resume(spark, scratch):
    rows = _ratings(seed=3)
    got = _run_in_two_steps(spark, scratch, rows, RATINGS, jobs.stream_latest_ratings)
    expected = lens.latest_ratings(spark.createDataFrame(rows, RATINGS))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_tag_dedup_writes_each_event_once(spark, scratch):
    # Made-up tag events with repeats, case variants, empty and NULL tags.
    base = [(1, 7, "dark comedy", 10), (1, 7, "Dark Comedy", 10), (2, 7, None, 11), (3, 5, "", 12), (4, 5, "java", 13)]
    rows = base * 3 + [(2, 7, None, 11)]
    random.Random(4).shuffle(rows)
    got = _run_in_two_steps(spark, scratch, rows, TAGS, jobs.stream_tag_dedup)
    assert_same_rows([tuple(r) for r in got.collect()], base)


def test_ingest_quarantines_and_never_duplicates(spark, scratch):
    rows = _ratings(seed=5)
    clean, quarantine = _run_in_two_steps(spark, scratch, rows, RATINGS, jobs.ingest_rating_files)
    distinct = set(rows)
    assert_same_rows([tuple(r) for r in clean.collect()], [r for r in distinct if r[2] is not None])
    assert_same_rows([tuple(r) for r in quarantine.collect()], [r for r in distinct if r[2] is None])


def test_max_temperature_stream_over_text_files(spark, scratch, data_root):
    lines = [r[0] for r in spark.read.parquet(f"{data_root}/odd/weather_lines.parquet").collect()]
    folder = f"{scratch}/lines"
    for p in range(3):
        spark.createDataFrame([(x,) for x in lines[p::3]], "value string").coalesce(1).write.mode("overwrite").text(f"{folder}/p{p}")
    source = f"{scratch}/source"
    for p in range(3):
        spark.read.text(f"{folder}/p{p}").coalesce(1).write.mode("append").text(source)
    got = jobs.stream_max_temperature(spark, source, f"{scratch}/job", 1, fmt="text")
    expected = weather.max_temperature(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_a_stream_starts_on_an_empty_folder(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    stream = runner.table_stream(spark, f"{scratch}/landing", "line string")
    assert stream.isStreaming and stream.columns == ["line"]
