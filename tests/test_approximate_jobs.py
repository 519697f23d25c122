"""Jobs without an exact answer, checked against brute force on the dirty tables: error bounds and laws."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from marquee.plans import box_office, catalog_stats, lens


@pytest.fixture(scope="module")
def odd(data_root) -> str:
    return f"{data_root}/odd"


def _rank_ok(values, v, rel=0.01) -> bool:
    vals = np.sort(np.asarray(values, dtype=float))
    n = len(vals)
    positions = np.where(vals == v)[0] + 1
    return any(abs(p - math.ceil(n / 2)) <= rel * n for p in positions)


def test_sketches_of_movies_with_few_raters_are_small(spark):
    rows = [(m, u) for m in range(50) for u in range(m % 4)] + [(99, None), (99, None)]
    got = lens.distinct_raters(spark.createDataFrame(rows, "movieId long, userId long"))
    assert {tuple(r) for r in got.collect()} == {(m, m % 4, m % 4) for m in range(50) if m % 4} | {(99, 2, 1)}
    # Sketches that grow, instead of a full-sized one in each row of a hash table.
    assert "ObjectHashAggregate" in got._jdf.queryExecution().executedPlan().toString()


def test_distinct_raters_within_bounds(spark, odd):
    got = lens.approx_distinct_raters(spark, odd).toPandas()
    ratings = pd.read_parquet(f"{odd}/lens_ratings.parquet")
    exact = ratings.groupby("movieId").agg(n_rows=("userId", "size"), ex=("userId", "nunique")).reset_index()
    m = got.merge(exact, on="movieId", suffixes=("", "_exact"))
    assert len(m) == len(exact) == len(got)
    assert (m.n_rows == m.n_rows_exact).all()
    err = (m.approx_users - m.ex).abs()
    assert (err <= np.maximum(2, 0.05 * m.ex)).mean() >= 0.95
    assert (err <= 0.15 * m.ex + 2).all() and (m.approx_users >= 1).all()


def test_catalog_approx_medians_rank_bound(spark, odd):
    cat = catalog_stats.catalog(spark, odd).toPandas()
    for row in catalog_stats.catalog_approx_medians(spark, odd).collect():
        values = cat[row["column_name"]].dropna()
        if len(values) == 0:
            assert row["median"] is None
        else:
            assert _rank_ok(values, row["median"]), row


def test_box_office_gross_profile(spark, odd):
    clean = box_office.clean_box_office(spark, odd).toPandas()
    got = box_office.box_office_gross_profile(spark, odd).first()
    gross = clean["lifetime_gross"].dropna().astype(float)
    assert got["n_rows"] == len(clean) and got["n_gross"] == len(gross)
    assert math.isclose(got["mean_over_all_rows"], gross.sum() / len(clean), rel_tol=1e-12)
    assert math.isclose(got["stddev"], gross.std(ddof=1), rel_tol=1e-9)
    counts = gross.value_counts()
    top = counts.max()
    assert got["mode_count"] == top and got["mode"] == min(counts[counts == top].index)
    assert _rank_ok(gross, got["median_approx"])


def test_site_catalog_numeric_profile(spark, odd):
    ingested = lens.lens_catalog_ingest(spark, odd).toPandas()
    for row in lens.site_catalog_numeric_profile(spark, odd).collect():
        values = ingested[row["column_name"]].dropna().astype(float)
        assert row["n_values"] == len(values)
        assert math.isclose(row["mean"], values.mean(), rel_tol=1e-9)
        assert math.isclose(row["stddev"], values.std(ddof=1), rel_tol=1e-9)
        assert _rank_ok(values, row["median_approx"])


def test_catalog_profile_agrees_with_parts(spark, odd):
    report = catalog_stats.profile_title_catalog(spark, odd).toPandas()
    means = {r["column_name"]: r["mean"] for r in catalog_stats.catalog_numeric_means(spark, odd).collect()}
    got = report[(report.statistic == "mean")].set_index("column_name")["value"].to_dict()
    assert got.keys() == means.keys()
    assert all(math.isclose(got[c], means[c], rel_tol=1e-12) for c in means if means[c] is not None)
    assert set(report.section) == {"center", "mode", "spread", "correlation", "text", "keys"}


def test_movie_clusters_are_a_fixed_point_and_quality_matches_brute_force(spark, odd):
    from marquee.operators.models import cluster_quality
    from marquee.plans import modeling, movies

    clustered = modeling.kmeans_movie_clusters(spark, odd).toPandas()
    cols = list(movies.MEASURED)
    X, lab = clustered[cols].values, clustered["cluster"].values
    centers = {c: X[lab == c].mean(axis=0) for c in np.unique(lab)}
    assert 1 <= len(centers) <= 10 and set(centers) <= set(range(10))
    own = ((X - np.stack([centers[c] for c in lab])) ** 2).sum(1)
    nearest = np.min(np.stack([((X - m) ** 2).sum(1) for m in centers.values()], 1), 1)
    assert (own <= nearest + 1e-9).all()
    quality = {r["cluster"]: r for r in cluster_quality(spark.createDataFrame(clustered), cols).collect()}
    D = ((X[:, None, :] - X[None, :, :]) ** 2).sum(2)
    s = np.zeros(len(X))
    for i in range(len(X)):
        same = lab == lab[i]
        same[i] = False
        if not same.any():
            continue
        a = D[i, same].mean()
        b = min(D[i, lab == c].mean() for c in centers if c != lab[i])
        s[i] = 0.0 if max(a, b) == 0 else (b - a) / max(a, b)
    assert math.isclose(quality[None]["silhouette"], float(s.mean()), rel_tol=1e-6, abs_tol=1e-9)
    for c in centers:
        assert quality[c]["n_rows"] == int((lab == c).sum())
        assert math.isclose(quality[c]["silhouette"], float(s[lab == c].mean()), rel_tol=1e-6, abs_tol=1e-9)


def test_name_embeddings_are_token_means(spark, odd):
    from marquee.plans import modeling

    emb = modeling.word2vec_people_embeddings(spark, odd).toPandas()
    tokens = catalog_stats.tokenized_people_lists(spark, odd).toPandas().set_index("tconst")
    assert set(emb.column_name) <= {"writers", "directors", "name"}
    assert emb.groupby(["tconst", "column_name"]).size().max() == 1
    assert (emb.embedding.map(len) == 50).all()
    # Titles with the same token list get the same vector; an empty list gets zeros.
    for column, group in emb.groupby("column_name"):
        lists = tokens.loc[group.tconst, f"{column}_tokens"].map(tuple).values
        seen = {}
        for key, vec in zip(lists, group.embedding):
            if key in seen:
                assert np.allclose(seen[key], vec)
            seen[key] = vec
            if len(key) == 0:
                assert not np.any(vec)
