"""Readers and writers: round trips through TSV, CSV and text files."""

from __future__ import annotations

import glob
import os

import pytest

from marquee.plans import lens, titles, weather
from marquee.sources import read_csv_inferred, read_csv_strings, read_csv_typed, read_lines, read_tsv, write_csv, write_csv_single
from tests.compare import assert_same_rows


def _write_tsv(df, path):
    """Write a string table as one tab-separated file with header, NULLs as the \\N marker."""
    pdf = df.toPandas()
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pdf.to_csv(path, sep="\t", index=False, na_rep="\\N", quoting=3, escapechar=None)


def test_title_catalog_job_from_tsv(spark, scratch, data_root):
    folder = f"{data_root}/sf0.001"
    paths = {}
    for name in titles.EXPORTS:
        paths[name] = f"{scratch}/tsv/{name}.tsv"
        _write_tsv(spark.read.parquet(f"{folder}/{name}.parquet"), paths[name])
    out = f"{scratch}/catalog"
    audit = titles.run_title_catalog_job(spark, paths, out)
    assert {r["table_name"] for r in audit.collect()} == set(titles.EXPORTS)
    written = read_csv_strings(spark, out)
    expected = titles.build_title_catalog(spark, folder)
    as_text = [tuple(None if v is None else str(v) for v in r) for r in expected.collect()]
    assert_same_rows([tuple(r) for r in written.collect()], as_text)


def test_tsv_marker_becomes_null(spark, scratch):
    path = f"{scratch}/t.tsv"
    # Made-up export rows: an unbalanced quote in a title and the missing-value marker.
    with open(path, "w") as f:
        f.write('tconst\ttitle\truntime\ntt1\t"Quote\t90\ntt2\t\\N\t\\N\n')
    rows = [tuple(r) for r in read_tsv(spark, path).collect()]
    assert rows == [("tt1", '"Quote', "90"), ("tt2", None, None)]


def test_read_lines_skips_each_header(spark, scratch):
    for i in range(2):
        with open(f"{scratch}/part{i}.txt", "w") as f:
            f.write("Rank,Title\n1,A\n1,A\n")
    assert read_lines(spark, scratch).count() == 6
    assert sorted(r[0] for r in read_lines(spark, scratch, skip_header=True).collect()) == ["1,A"] * 4


def test_yearly_maximum_text_output_is_sorted(spark, scratch, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/weather_lines.parquet")
    out = f"{scratch}/max"
    weather.write_yearly_maximum(lines, out)
    text = [r[0] for r in spark.read.text(out).collect()]
    years = [int(t.split("\t")[0]) for t in text]
    assert years == sorted(years)
    expected = {r["year"]: r["max_temperature"] for r in weather.max_temperature(lines).collect()}
    assert {int(t.split("\t")[0]): int(t.split("\t")[1]) for t in text} == expected


def test_single_csv_file(spark, scratch, data_root):
    tables = lens.site_tables(spark, f"{data_root}/sf0.001")
    out = f"{scratch}/catalog"
    write_csv_single(lens.catalog_from_tables(tables), out)
    assert len(glob.glob(f"{out}/part-*.csv")) == 1
    back = spark.read.option("header", True).csv(out)
    assert back.count() == tables["movie_meta"].count()


def test_site_catalog_job_from_csv(spark, scratch, data_root):
    folder = f"{data_root}/sf0.001"
    paths = {}
    for name in ("movie_meta", "lens_movies", "lens_ratings", "lens_tags"):
        paths[name] = f"{scratch}/csv/{name}"
        spark.read.parquet(f"{folder}/{name}.parquet").write.option("header", True).option("escape", '"').csv(paths[name])
    out = f"{scratch}/site"
    lens.run_site_catalog_job(spark, paths, out)
    written = spark.read.option("header", True).option("escape", '"').csv(out)
    expected = lens.lens_catalog_clean(spark, folder)
    as_text = [tuple(None if v is None else str(v) for v in r) for r in expected.collect()]
    assert_same_rows([tuple(r) for r in written.collect()], as_text)


def test_command_line_writes_a_job_result(spark, scratch, data_root):
    from marquee.jobs import main

    out = f"{scratch}/maxima"
    main(["max_temperature_by_year", f"{data_root}/sf0.001", out, "--format", "csv"])
    written = spark.read.option("header", True).schema("year int, max_temperature int").csv(out)
    expected = weather.max_temperature_by_year(spark, f"{data_root}/sf0.001")
    assert_same_rows([tuple(r) for r in written.collect()], [tuple(r) for r in expected.collect()])


def test_command_line_lists_every_job(capsys):
    from marquee.jobs import JOBS, main

    main(["--list"])
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(JOBS) and all(len(line.split(None, 1)) == 2 for line in listed)


def test_raw_exports_to_monthly_performance(spark, scratch, data_root):
    from marquee.plans import box_office, movies

    folder = f"{data_root}/sf0.001"
    for name in titles.EXPORTS:
        _write_tsv(spark.read.parquet(f"{folder}/{name}.parquet"), f"{scratch}/{name}.tsv")
    site_paths = {}
    for name in ("movie_meta", "lens_movies", "lens_ratings", "lens_tags"):
        site_paths[name] = f"{scratch}/{name}.csv"
        spark.read.parquet(f"{folder}/{name}.parquet").write.option("header", True).option("escape", '"').csv(site_paths[name])
    lines = spark.read.parquet(f"{folder}/box_office_lines.parquet").withColumnRenamed("line", "value")
    lines.coalesce(1).write.text(f"{scratch}/box_office")
    exports = {name: read_tsv(spark, f"{scratch}/{name}.tsv") for name in titles.EXPORTS}
    catalog = titles.title_catalog(*(exports[n] for n in titles.EXPORTS))
    site = lens.catalog_from_tables(lens.read_site_csvs(spark, site_paths))
    chart = box_office.clean_records(read_lines(spark, f"{scratch}/box_office/"))
    final = movies.merge_final_from_sources(chart, site, catalog)
    expected = movies.monthly_performance(spark, folder)
    assert_same_rows([tuple(r) for r in movies.month_performance(final).collect()], [tuple(r) for r in expected.collect()])


def test_csv_keeps_every_text_apart(spark, scratch):
    # Made-up texts: outer spaces, empty and missing values, quotes, commas and arrays.
    texts = [" Heat ", "", None, 'a "b", c', '"', ",", "x", "it\\'s"]
    df = spark.createDataFrame([(str(k), t, [t, "y"]) for k, t in enumerate(texts)], "k string, t string, a array<string>")
    write_csv_single(df, f"{scratch}/texts")
    back = {r["k"]: r for r in read_csv_strings(spark, f"{scratch}/texts").collect()}
    assert [back[str(k)]["t"] for k in range(len(texts))] == texts
    assert back["0"]["a"] == '[" Heat ","y"]'


@pytest.mark.parametrize("write", [write_csv, write_csv_single])
def test_line_breaks_survive_a_csv_round_trip(spark, scratch, write):
    rows = [(1, "two\nlines", 1.5), (2, 'a "quoted,\n\nword"', None), (3, "", 2.0), (4, None, 3.0), (5, " plain ", 4.0)]
    write(spark.createDataFrame(rows, "id int, text string, x double"), f"{scratch}/lines")
    assert sorted(tuple(r) for r in read_csv_inferred(spark, f"{scratch}/lines").collect()) == rows
    assert sorted(r["text"] or "" for r in read_csv_strings(spark, f"{scratch}/lines").collect()) == sorted(t or "" for _, t, _ in rows)


def test_large_files_without_line_breaks_can_be_split(spark, scratch):
    write_csv_single(spark.range(1000), f"{scratch}/long")
    assert read_csv_typed(spark, f"{scratch}/long", "id long", multi_line=False).count() == 1000
