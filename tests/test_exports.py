"""Every written table reads back as the rows of its job."""

from __future__ import annotations

import math
import glob

import pytest

from marquee.jobs import JOBS
from marquee.operators.profiling import column_summary
from marquee.plans import box_office, movies
from marquee.sources.files import read_csv_typed
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def sources(spark, data_root):
    return movies.source_tables(spark, f"{data_root}/odd")


def assert_written(spark, path, rows, files=None):
    got = read_csv_typed(spark, path, rows.schema)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in rows.collect()])
    assert files is None or len(glob.glob(f"{path}/part-*")) == files


def test_clean_box_office(spark, data_root, scratch):
    box_office.write_clean_box_office(box_office.box_office_lines(spark, f"{data_root}/odd"), f"{scratch}/box")
    assert_written(spark, f"{scratch}/box", JOBS["clean_box_office"](spark, f"{data_root}/odd"), files=1)


def test_final_table(spark, data_root, scratch, sources):
    movies.write_final_table(*sources, f"{scratch}/final")
    assert_written(spark, f"{scratch}/final", JOBS["merge_movie_sources"](spark, f"{data_root}/odd"))


def test_analysis_and_feature_tables(spark, data_root, scratch, sources):
    analysis = movies.analysis_rows(*sources)
    movies.write_analysis_table(analysis, f"{scratch}/analysis")
    assert_written(spark, f"{scratch}/analysis", JOBS["prepare_analysis_table"](spark, f"{data_root}/odd"), files=1)
    movies.write_feature_table(analysis, f"{scratch}/features")
    assert_written(spark, f"{scratch}/features", JOBS["encode_feature_table"](spark, f"{data_root}/odd"), files=1)


def test_month_performance(spark, data_root, scratch, sources):
    final = movies.merge_final_from_sources(*sources)
    movies.write_month_performance(final, f"{scratch}/months", f"{scratch}/rows")
    assert_written(spark, f"{scratch}/months", JOBS["monthly_performance"](spark, f"{data_root}/odd"))
    assert_written(spark, f"{scratch}/rows", movies.complete_month_rows(final))


def test_analysis_rows_compare_nothing_after_the_title_join(spark, data_root):
    plan = movies.analysis_table(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    above = plan.split("= primaryTitle")[0]
    assert "Join Inner" in above and "Aggregate" not in above


def test_feature_table_shuffles_nothing_after_the_title_join(spark, data_root):
    plan = movies.feature_table(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    above = plan.split("= primaryTitle")[0]
    assert "Join LeftOuter" in above and "rightHint=(strategy=broadcast)" in above and "Aggregate" not in above
    assert plan.count("Relation [") == len(movies.ENCODED) + 2


def test_feature_summary_counts_joined_rows_without_making_them(spark):
    box = spark.createDataFrame([("A", f"S{i % 3}", i * 1000) for i in range(40)] + [("B", None, None), ("C", "S9", 5)], "title string, studio string, lifetime_gross bigint")
    site = spark.createDataFrame(
        [(f"t{i}", f"a {i}", "movie", i, 10, 1, i / 7, "R" if i % 2 else None, i, 3.5, "Drama", 2000 + i % 4, 1 + i % 5) for i in range(30)],
        "imdbId string, title string, mediaType string, imdb_ratingCount int, imdb_bestRating int, imdb_worstRating int, imdb_averageRating double, contentRating string, "
        "smallLensRatingCount bigint, smallLensRatingAvg double, genres string, releaseYear int, releaseMonth int",
    )
    catalog = spark.createDataFrame(
        [(f"t{i}", "ABD"[i % 3], "Drama", i * 10, f"n{i % 6}", "actor", f"N{i % 7}", None if i % 4 else 90) for i in range(30)],
        "tconst string, primaryTitle string, genres string, numVotes int, directors string, category string, primaryName string, runtimeMinutes int",
    )
    summary = movies.feature_summary(box, site, catalog)
    assert "Join" not in summary._jdf.queryExecution().executedPlan().toString()
    rows = movies.encode_features(movies.analysis_rows(box, site, catalog))
    assert rows.count() == 10 * 40 + 10
    expected = {r["column_name"]: r for r in column_summary(rows, list(movies.FEATURES)).collect()}
    got = {r["column_name"]: r for r in summary.collect()}
    assert got.keys() == expected.keys()
    for name, row in got.items():
        assert row["n_nonzero"] == expected[name]["n_nonzero"]
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(row[1:5], expected[name][1:5], strict=True))
