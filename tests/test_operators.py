"""Operators on small rows built here, including malformed ones, checked against hand results or brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.functions.fields import plain_fields, quoted_fields
from marquee.functions.numbers import lenient_int
from marquee.operators import aggregates, cleaning, features, models, profiling, ranking
from marquee.plans import box_office, listings, movies, weather
from tests.compare import assert_same_rows


def test_lenient_int(spark):
    rows = [("6.9",), ("-6.9",), (" 12 ",), ("90 min",), ("Drama",), ("1e3",), ("99999999999",), (None,), ("",), ("+5",)]
    got = [r[0] for r in spark.createDataFrame(rows, "x string").select(lenient_int("x")).collect()]
    assert got == [6, -6, 12, None, None, 1000, None, None, None, 5]


def test_quoted_fields(spark):
    # Made-up chart lines: quoted commas, doubled quotes, a quoted money value, empty fields.
    lines = ['1,"Heat, The",WB,100,1995', '2,"Say ""Hi""",Fox,"$1,234,567",2001', "", ",a", "a,", '3,"open,x']
    got = [r[0] for r in spark.createDataFrame([(x,) for x in lines], "line string").select(quoted_fields("line")).collect()]
    assert got[0] == ["1", "Heat, The", "WB", "100", "1995"]
    assert got[1] == ["2", 'Say "Hi"', "Fox", "$1,234,567", "2001"]
    assert got[2] == [""]
    assert got[3] == ["", "a"]
    assert got[4] == ["a", ""]
    assert got[5] == ["3", '"open', "x"]


def test_plain_field_counts(spark):
    lines = ["a,b,,", ",,,", "", ",a", "a", '1,"x,y",z']
    got = [r[0] for r in spark.createDataFrame([(x,) for x in lines], "line string").select(F.size(plain_fields("line"))).collect()]
    assert got == [2, 0, 1, 2, 1, 4]


def _weather_line(year="1950", temp="+0022", quality="1", tail=""):
    # Made-up fixed-width observation: station, year, date and time, filler, temperature, quality.
    return "0" * 15 + year + "05150700" + "X" * 10 + temp + quality + "99999" + tail


def test_weather_parsing(spark):
    good = _weather_line()
    assert good[15:19] == "1950" and good[37:42] == "+0022" and good[42] == "1"
    lines = [
        good,
        _weather_line(temp="-9999"),
        _weather_line(temp="+9999"),
        _weather_line(quality="2"),
        _weather_line(temp="+00x2"),
        good[:40],
        "",
        _weather_line(year="19a0"),
        _weather_line(temp="+0111", tail="EXTRA TRAILING DATA"),
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    parsed = [tuple(r) for r in weather.parse_readings(df).select("year", "temperature", "quality", "is_valid").collect()]
    assert parsed == [
        (1950, 22, 1, True),
        (1950, -9999, 1, True),
        (1950, 9999, 1, False),
        (1950, 22, 2, False),
        (1950, None, 1, False),
        (1950, None, None, False),
        (None, None, None, False),
        (None, 22, 1, False),
        (1950, 111, 1, True),
    ]
    assert [tuple(r) for r in weather.max_temperature(df).collect()] == [(1950, 111)]
    audit = weather.quality_audit(df).collect()
    by_year = {r["year"]: r for r in audit}
    assert by_year[1950]["n_lines"] == 7 and by_year[1950]["n_valid"] == 3
    assert by_year[1950]["n_missing"] == 1 and by_year[1950]["n_bad_quality"] == 1 and by_year[1950]["n_unreadable"] == 2
    assert by_year[None]["n_unreadable"] == 1 and by_year[None]["n_valid"] == 1
    assert sum(r["n_lines"] for r in audit) == len(lines)


def test_listing_shapes_sum_to_total(spark):
    header = ",".join(f"f{i}" for i in range(16))
    good = "1,n,2,h,G,N,1,2,room,5,1,0,,,1,365"
    lines = [header, good, good, '1,"a, b",2,h,G,N,1,2,room,5,1,0,,,1,365', "1,2,3", "", ",,,,", good.rsplit(",", 1)[0] + ","]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    shapes = aggregates.record_shape_counts(df).first()
    assert shapes["n_short"] + shapes["n_good"] + shapes["n_long"] == shapes["n_lines"] == len(lines)
    assert (shapes["n_good"], shapes["n_long"]) == (3, 1)
    counts = listings.neighborhood_counts(df).collect()
    assert sum(r["n_lines"] for r in counts) == shapes["n_good"]
    assert {(r[0], r[1]): r[2] for r in counts} == {("f4", "f5"): 1, ("G", "N"): 2}


def test_clean_box_office_keeps_every_real_row(spark):
    # Made-up chart export: header, quoted title, repeats, short and blank lines, odd grosses.
    lines = [
        "Rank,Title,Studio,Lifetime Gross,Year",
        '1,"Heat, The",WB,100,1995',
        '1,"Heat, The",WB,100,1995',
        "2,Solo,Fox,n/a,2001",
        '3,Gold,Par.,"$1,234,567",2001',
        "4,Short,Uni.",
        "5,Blank Year,BV,,",
        "",
        "6,First Real,WB,80000000,1999",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [tuple(r) for r in box_office.clean_records(df).collect()]
    assert_same_rows(got, [("Heat, The", "WB", 100), ("Solo", "Fox", None), ("Gold", "Par.", None), ("First Real", "WB", 80000000)])
    counts = {r[0]: r[1] for r in box_office.blockbuster_counts(box_office.clean_records(df)).collect()}
    assert counts == {"WB": 1, "Fox": 0, "Par.": 0}
    distinct = box_office.distinct_data_lines(df).collect()
    total = [r for r in distinct if r["is_total"]][0]["n"]
    assert total == sum(r["n"] for r in distinct if not r["is_total"]) == 7


def test_dedupe_by_key_matches_sort(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["hot"] * 8 + ["a", "b", None]), rnd.choice([None, 1, 2, 3]), rnd.choice(["x", "y", None])) for _ in range(400)]
    df = spark.createDataFrame(rows, "k string, g int, t string").repartition(7)
    got = cleaning.dedupe_by_key(df, ["k"], [("g", "desc"), "t"]).collect()

    def order(r):
        return (r[1] is None, -(r[1] or 0), r[2] is None, r[2] or "")

    expected = {}
    for r in rows:
        if r[0] not in expected or order(r) < order(expected[r[0]]):
            expected[r[0]] = r
    assert_same_rows([tuple(r) for r in got], list(expected.values()))


def test_frequency_codes_are_a_distributed_ranking(spark):
    rnd = random.Random(3)
    values = [rnd.choice("abcdefghij") * rnd.randint(1, 3) for _ in range(3000)] + [None] * 50
    df = spark.createDataFrame([(v, v and v.upper()) for v in values], "c1 string, c2 string").repartition(9)
    encoded, codes = features.label_encode(df, ["c1", "c2"])
    for col in ("c1", "c2"):
        counts = {}
        for v in (r[col] for r in df.collect()):
            if v is not None:
                counts[v] = counts.get(v, 0) + 1
        ranked = sorted(counts, key=lambda v: (-counts[v], v))
        expected = {v: float(i) for i, v in enumerate(ranked)}
        got = {r[0]: r[1] for r in encoded.select(col, f"{col}_idx").distinct().collect()}
        assert got.pop(None) == float(len(ranked))
        assert got == expected


def test_label_codes_come_to_the_rows(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("a", None), (None, 2)], "c1 string, c2 int")
    expected = [("a", 1, 0.0, 1.0), ("a", None, 0.0, 2.0), ("b", 2, 1.0, 0.0), (None, 2, 2.0, 0.0)]
    encoded, codes = features.label_encode(df, ["c1", "c2"])
    assert_same_rows([tuple(r) for r in encoded.collect()], expected)
    assert "hashpartitioning" not in encoded._jdf.queryExecution().executedPlan().toString()
    shuffled, _ = features.label_encode(df, ["c1", "c2"], codes=codes, broadcast_labels=1)
    assert_same_rows([tuple(r) for r in shuffled.collect()], expected)


def test_histogram_edges(spark):
    vals = [0, 2_999_999, 3_000_000, 449_999_999, 450_000_000, 450_000_001, -1, None]
    df = spark.createDataFrame([(v,) for v in vals], "lifetime_gross bigint")
    rows = movies.gross_bins(df).collect()
    assert len(rows) == 150
    n = {r["bin"]: r["n"] for r in rows}
    assert n[0] == 2 and n[1] == 1 and n[149] == 2 and sum(n.values()) == 5
    assert rows[0]["lower"] == 0.0 and rows[0]["upper"] == 3_000_000.0


def test_keyword_and_token_counts(spark):
    # Made-up tag lines.
    tags = ["Dec 25 release", "decadent", "Chicago-skyline", "java:engineers", "DEC dec", None, "", "hack athon"]
    df = spark.createDataFrame([(t,) for t in tags], "tag string")
    kw = {r[0]: r[1] for r in aggregates.keyword_line_counts(df, ["hackathon", "dec", "chicago"], "tag").collect()}
    assert kw == {"hackathon": 0, "dec": 3, "chicago": 1}
    tok = {r[0]: r[1] for r in aggregates.token_line_counts(df, "tag", ["hackathon", "dec"]).collect()}
    assert tok["dec"] == 2 and tok["hackathon"] == 0 and tok["decadent"] == 1 and tok["skyline"] == 1 and "" not in tok
    empty = spark.createDataFrame([], "tag string")
    assert {r[1] for r in aggregates.keyword_line_counts(empty, ["a", "b"], "tag").collect()} == {0}


def test_modes_and_medians(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, None), (2, 5), (None, 5), (None, 7), (None, 7)], "a int, b int")
    with_nulls = {r[0]: tuple(r[1:]) for r in profiling.mode_with_nulls(df, ["a", "b"]).collect()}
    assert with_nulls == {"a": (None, True, 3), "b": (None, True, 3)}
    non_null = {r[0]: tuple(r[1:]) for r in profiling.mode_non_null(df, ["a", "b"]).collect()}
    assert non_null == {"a": (1, 2), "b": (5, 2)}
    quarters = spark.createDataFrame([(1,), (2,), (3,), (4,)], "v int")
    assert profiling.median_exact(quarters, ["v"]).first()["median"] == 2
    desc = profiling.describe_numeric(quarters, ["v"]).first()
    assert desc["q50"] == 2.5 and desc["q25"] == 1.75


def test_guarded_correlation_and_fit(spark):
    rnd = np.random.default_rng(5)
    x = rnd.normal(size=200)
    y = 3 * x + rnd.normal(size=200)
    df = spark.createDataFrame([(float(a), float(b), 1.0) for a, b in zip(x, y)], "x double, y double, c double")
    r = {(p[0], p[1]): p[3] for p in profiling.corr_pairs(df, [("x", "y"), ("x", "c")]).collect()}
    assert math.isclose(r[("x", "y")], np.corrcoef(x, y)[0, 1], rel_tol=1e-9)
    assert r[("x", "c")] is None
    fit = movies.linear_fit(df, "x", "y").first()
    slope, intercept = np.polyfit(x, y, 1)
    assert math.isclose(fit["slope"], slope, rel_tol=1e-9) and math.isclose(fit["intercept"], intercept, rel_tol=1e-7, abs_tol=1e-9)
    assert math.isclose(fit["r2"], np.corrcoef(x, y)[0, 1] ** 2, rel_tol=1e-9)


def test_ranks_and_top_groups(spark):
    df = spark.createDataFrame([("a", 3.0), ("b", 3.0), ("c", 2.0), ("d", 1.0), ("e", None)], "k string, v double")
    rank = {r["k"]: r["rank"] for r in ranking.rank_top(df, "v", 3, "rank").collect()}
    assert rank == {"a": 1, "b": 1, "c": 3}
    dense = {r["k"]: r["rank"] for r in ranking.rank_top(df, "v", 2, "dense_rank").collect()}
    assert dense == {"a": 1, "b": 1, "c": 2}
    rows = spark.createDataFrame([("s1", 10), ("s1", 30), ("s2", 5), ("s3", 20), ("s3", 20)], "studio string, g long")
    kept = sorted(r["studio"] for r in movies.rows_of_top_groups(rows, "studio", "g", 2).collect())
    assert kept == ["s1", "s1", "s3", "s3"]


def test_scalers(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, c double")
    z, _ = features.population_zscore(df, ["x", "c"])
    got = [(round(r["x"], 6), r["c"]) for r in z.collect()]
    assert got == [(-1.224745, 0.0), (0.0, 0.0), (1.224745, 0.0)]
    mm, _ = features.minmax_scale(df, ["x", "c"])
    assert [(r["x"], r["c"]) for r in mm.collect()] == [(0.0, 0.0), (0.5, 0.0), (1.0, 0.0)]


def test_keyed_split_is_stable(spark):
    keys = [f"tt{i:08d}" for i in range(4000)]
    df = spark.createDataFrame([(k,) for k in keys], "tconst string")
    train, test = models.train_test_split(df, (0.8, 0.2), key="tconst", seed=1)
    t1 = {r[0] for r in test.collect()}
    assert t1.isdisjoint({r[0] for r in train.collect()}) and len(t1) + train.count() == len(keys)
    assert abs(len(t1) / len(keys) - 0.2) <= max(0.01, 3 / math.sqrt(len(keys)))
    more = spark.createDataFrame([(k,) for k in reversed(keys + ["tt99999999"])], "tconst string")
    t2 = {r[0] for r in models.train_test_split(more, (0.8, 0.2), key="tconst", seed=1)[1].collect()}
    assert t1 == t2 - {"tt99999999"}


def test_kmeans_fixed_point_and_silhouette(spark):
    rnd = np.random.default_rng(11)
    centers = np.array([[0, 0], [5, 5], [0, 5]])
    pts = np.vstack([c + rnd.normal(scale=0.3, size=(60, 2)) for c in centers])
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pts], "x double, y double")
    clustered, means = models.kmeans_cluster(df, ["x", "y"], k=3, seed=1)
    got = clustered.toPandas()
    X, lab = got[["x", "y"]].values, got["cluster"].values
    cents = {c: X[lab == c].mean(axis=0) for c in np.unique(lab)}
    own = np.array([((X[i] - cents[lab[i]]) ** 2).sum() for i in range(len(X))])
    best = np.min(np.stack([((X - m) ** 2).sum(1) for m in cents.values()], 1), 1)
    assert (own <= best + 1e-9).all() and len(cents) == 3
    quality = {r["cluster"]: r for r in models.cluster_quality(clustered, ["x", "y"]).collect()}
    D = ((X[:, None, :] - X[None, :, :]) ** 2).sum(2)
    s = []
    for i in range(len(X)):
        same = lab == lab[i]
        same[i] = False
        a = D[i, same].mean()
        b = min(D[i, lab == c].mean() for c in cents if c != lab[i])
        s.append((b - a) / max(a, b))
    assert math.isclose(quality[None]["silhouette"], float(np.mean(s)), rel_tol=1e-9)
    assert quality[None]["n_rows"] == len(X)


def test_kmeans_fits_on_the_joined_tables_not_on_their_product(spark):
    rnd = np.random.default_rng(3)
    left = spark.createDataFrame([("a" if i < 300 else f"t{i}", float(x)) for i, x in enumerate(rnd.random(330))] + [(None, 0.5)], "t string, x double")
    right = spark.createDataFrame([("a" if i < 2000 else f"t{i % 400}", float(y)) for i, y in enumerate(rnd.random(2400))] + [(None, 0.5)], "t string, y double")
    bundles = models.joined_bundles(left, right, "t", ["x"], "y")
    rows = left.join(right, "t")
    assert bundles.selectExpr("sum(size(points) * size(values))").first()[0] == rows.count() > 600_000
    assert bundles.count() < 50
    got = models.kmeans_cluster(rows, ["x", "y"], k=5, seed=1, bundles=bundles)[0].toPandas()
    X, lab = got[["x", "y"]].values, got["cluster"].values
    means = np.stack([X[lab == c].mean(axis=0) for c in range(lab.max() + 1)])
    distances = ((X[:, None, :] - means[None]) ** 2).sum(2)
    assert len(means) == 5 and (distances[np.arange(len(X)), lab] <= distances.min(1) + 1e-9).all()


def test_cluster_quality_scores_rows_in_one_pass(spark):
    df = spark.createDataFrame([(0.0, 0), (0.2, 0), (1.0, 1), (5.0, 3)], "x double, cluster int")
    quality = models.cluster_quality(df, ["x"])
    assert quality._jdf.queryExecution().executedPlan().toString().count("Scan ExistingRDD") == 1
    got = {r["cluster"]: (r["n_rows"], r["silhouette"]) for r in quality.collect()}
    a, b = 1 - 0.04 / 1.0, 1 - 0.04 / 0.64
    assert {c: n for c, (n, _) in got.items()} == {0: 2, 1: 1, 3: 1, None: 4}
    assert np.allclose([got[c][1] for c in (0, 1, 3, None)], [(a + b) / 2, 0, 0, (a + b) / 4])


def test_rows_can_count_several_times(spark):
    rows = [("b", 3.0, 2), ("a", 1.5, 2), ("c", None, 5), (None, 0.0, 1), ("a", 1e9, 1), ("d", -4.0, 3)]
    once = spark.createDataFrame(rows, "c string, x double, n_rows bigint")
    repeated = once.select("c", "x", F.explode(F.array_repeat(F.lit(1), F.col("n_rows").cast("int"))))
    codes = [{tuple(r) for r in features.frequency_codes(df, ["c"], n).collect()} for df, n in ((once, "n_rows"), (repeated, None))]
    assert codes[0] == codes[1]
    got, expected = (profiling.column_summary(df, ["x"], n).first() for df, n in ((once, "n_rows"), (repeated, None)))
    assert got["n_nonzero"] == expected["n_nonzero"] == 8
    assert np.allclose(got[1:5], expected[1:5], rtol=1e-12)
    nothing = profiling.column_summary(once.where("false"), ["x"], "n_rows").first()
    assert tuple(nothing) == tuple(profiling.column_summary(once.where("false"), ["x"]).first()) == ("x", None, None, None, None, 0)


def test_missing_counts_and_coercion(spark):
    df = spark.createDataFrame([("1", r"\N"), ("", "2.5"), (None, " 3 "), ("x", "1e2")], "a string, b string")
    missing = {r[0]: r[1] for r in profiling.missing_counts(df).collect()}
    assert missing == {"a": 2, "b": 1}
    report = {r[0]: tuple(r[1:]) for r in cleaning.numeric_coercion_report(df).collect()}
    assert report == {"a": (3, 2, False), "b": (3, 0, True)}


def test_unpivoted_describe_categorical(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "t string")
    row = profiling.describe_categorical(df, ["t"]).first()
    assert (row["count"], row["n_distinct"], row["top"], row["freq"]) == (4, 2, "a", 2)


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_results_survive_repartitioning(spark, data_root, n_partitions):
    lines = spark.read.parquet(f"{data_root}/odd/listing_lines.parquet")
    base = aggregates.record_shape_counts(lines).first()
    again = aggregates.record_shape_counts(lines.repartition(n_partitions)).first()
    assert base == again


def test_generic_line_parsers(spark):
    from marquee.functions.fields import parse_delimited, parse_fixed_width, parse_quoted

    df = spark.createDataFrame([("ab12,x",), ('"q,1",,z',), ("",)], "line string")
    fixed = parse_fixed_width(df, {"tag": (0, 2, r"^[a-z]+$", "string"), "num": (2, 4, r"^[0-9]+$", "int")}).collect()
    assert [(r["tag"], r["num"]) for r in fixed] == [("ab", 12), (None, None), (None, None)]
    plain = parse_delimited(df, {"second": 1}).collect()
    assert [(r["n_fields"], r["second"]) for r in plain] == [(2, "x"), (4, "1\""), (1, None)]
    quoted = parse_quoted(df, ["a", "b", "c"]).collect()
    assert [(r["n_fields"], r["a"], r["b"], r["c"]) for r in quoted] == [(2, "ab12", "x", None), (3, "q,1", None, "z"), (1, None, None, None)]


def test_ml_encoders(spark):
    df = spark.createDataFrame([("a", "x, y"), ("a", "y"), ("b", None), ("c", "x")], "cat string, genres string")
    encoded, _ = features.one_hot_encode(df, ["cat"])
    sizes = {r["cat"]: (r["cat_vec"].size, list(r["cat_vec"].indices)) for r in encoded.collect()}
    assert sizes["a"] == (2, [0]) and sizes["c"][1] == []
    binarized, model = features.multi_label_binarize(df, "genres")
    vocab = model.vocabulary
    rows = {r["cat"] + str(i): sorted(vocab[j] for j in r["genres_vec"].indices) for i, r in enumerate(binarized.collect())}
    assert rows == {"a0": ["x", "y"], "a1": ["y"], "b2": [], "c3": ["x"]}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_final_table_equals_survivors_of_the_fanout(spark, data_root, folder):
    box, site, catalog = movies.source_tables(spark, f"{data_root}/{folder}")
    direct = movies.merge_final_from_sources(box, site, catalog)
    via_wide = movies.merge_final(movies.merge_wide(box, site, catalog))
    assert_same_rows([tuple(r) for r in direct.collect()], [tuple(r) for r in via_wide.collect()])


def test_long_fractions_truncate_and_line_ends_are_not_ignored(spark):
    texts = ["6.99999999996", "-6.99999999996", ".5", "-.9", "1e3", "2.9e0", "99999999999", "12\r", "+7."]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "x string").select(lenient_int("x")).collect()]
    assert got == [6, -6, 0, 0, 1000, 2, None, None, 7]
    line = spark.createDataFrame([("a,b,,\r",)], "line string")
    assert line.select(F.size(plain_fields(F.col("line")))).head()[0] == 4


def test_totals_of_empty_tables(spark):
    empty = spark.createDataFrame([], "line string")
    assert [tuple(r) for r in aggregates.distinct_lines_total(empty).collect()] == [(True, None, 0)]
    assert tuple(aggregates.key_cardinality(empty, ["line"]).head()) == (0, 0)


def test_every_token_has_a_vector(spark):
    rows = [("a", ["x", "y"], []), ("b", ["z"], []), ("c", [], [])]
    df = spark.createDataFrame(rows, "k string, t array<string>, none array<string>")
    out = {r["k"]: r for r in features.word2vec_embed(df, ["t", "none"], size=3).collect()}
    assert any(out["a"]["t_vec"]) and any(out["b"]["t_vec"]) and out["c"]["t_vec"] == [0.0] * 3
    assert all(r["none_vec"] == [0.0] * 3 for r in out.values())


def test_ranks_keep_thousands_of_ties(spark):
    rows = [("r", f"p{k}", 5.0) for k in range(3000)] + [("r", "next", 4.0), ("d", "one", 9.0), ("d", "two", 9.0), ("d", "three", 8.0), ("d", "none", None)]
    df = spark.createDataFrame(rows, "list string, name string, v double")
    got = ranking.rank_with_ties(df, "list", "v", 10, dense=["d"]).collect()
    assert sum(r["list"] == "r" and r["rank"] == 1 for r in got) == 3000
    assert {r["name"]: r["rank"] for r in got if r["list"] == "d"} == {"one": 1, "two": 1, "three": 2, "none": 3}
    assert not any(r["name"] == "next" for r in got)


def test_numeric_conversion_decides_per_column(spark):
    rows = [("1.5", "7", "a", "\\N"), (" 2 ", "\\N", "3", "\\N"), (None, "-1e2", "4", None)]
    df = spark.createDataFrame(rows, "x string, y string, t string, gone string")
    got = cleaning.coerce_numeric(df)
    assert [f.dataType.simpleString() for f in got.schema] == ["double", "double", "string", "double"]
    assert [tuple(r) for r in got.collect()] == [(1.5, 7.0, "a", None), (2.0, None, "3", None), (None, -100.0, "4", None)]


def test_lenient_casts_truncate_and_never_fail(spark):
    df = spark.createDataFrame([("6.99999999996", "9e18", "x1", 2.9), ("-6.9", "12", " 1.5 ", float("nan"))], "i string, b string, d string, f double")
    got = cleaning.cast_lenient(df, {"i": "int", "b": "bigint", "d": "double", "f": "int"})
    assert [tuple(r) for r in got.collect()] == [(6, 9 * 10**18, None, 2), (-6, 12, 1.5, None)]
