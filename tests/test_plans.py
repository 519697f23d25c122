"""Physical-plan properties that keep the jobs scalable: no Python in the hot path, pushed filters,
single scans for multi-statistic audits, partial top-k before single-partition rankings."""

from __future__ import annotations

import pytest

from marquee.jobs import JOBS
from marquee.operators import aggregates, cleaning
from marquee.plans import listings, movies


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
STREAMING = {n for n in JOBS if n.startswith("streaming_") or n in ("ratings_incremental_ingest", "latest_user_ratings")}


def test_catalog_filters_reach_the_scan(spark, data_root):
    plan = JOBS["build_title_catalog"](spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(ordering,1)" in plan
    assert "In(titleType, [movie,tvMovie])" in plan


@pytest.mark.parametrize(
    ("name", "unread"),
    [("catalog_numeric_means", "title_principals"), ("catalog_numeric_means", "title_crew"), ("keyed_train_test_split", "name_basics"), ("unmatched_movie_ids", "lens_ratings"), ("unmatched_movie_ids", "title_principals")],
)
def test_exports_without_a_wanted_column_are_not_read(spark, data_root, name, unread):
    assert not any(unread in path for path in JOBS[name](spark, f"{data_root}/sf0.001").inputFiles())


def test_rankings_limit_before_the_single_partition(spark, data_root):
    df = movies.performer_leaderboards(spark, f"{data_root}/sf0.001")
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_shape_audit_is_one_scan(spark, data_root):
    lines = listings.listing_lines(spark, f"{data_root}/sf0.001")
    plan = _plan(aggregates.record_shape_counts(lines))
    assert plan.count("Scan parquet") == 1


def test_survivor_dedup_aggregates_instead_of_windowing(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 2, "b")], "k string, g int, t string")
    plan = _plan(cleaning.dedupe_by_key(df, ["k"], [("g", "desc")]))
    assert "Window" not in plan
    assert "partial_min" in plan


@pytest.mark.parametrize("profile", ["missing", "describe", "means"])
def test_column_profiles_scan_once(spark, data_root, profile):
    from marquee.operators import profiling

    basics = spark.read.parquet(f"{data_root}/sf0.001/title_basics.parquet")
    if profile == "missing":
        df = profiling.missing_counts(basics)
    else:
        typed = basics.selectExpr("try_cast(startYear AS int) AS y", "try_cast(runtimeMinutes AS int) AS r")
        df = profiling.describe_numeric(typed, ["y", "r"]) if profile == "describe" else profiling.column_means(typed, ["y", "r"])
    assert _plan(df).count("Scan parquet") == 1
