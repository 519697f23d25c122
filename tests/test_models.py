"""Rating models at a scale with enough labelled titles: laws of the held-out report and saved models."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegressionModel

from marquee.operators.features import training_tasks
from marquee.plans import catalog_stats, modeling


@pytest.fixture(scope="module")
def catalog(spark, data_root):
    return catalog_stats.stored_catalog(spark, f"{data_root}/sf0.1", tuple(catalog_stats.catalog(spark, f"{data_root}/sf0.1").columns))


@pytest.mark.parametrize("estimator", ["linear", "random_forest"])
def test_rating_model_beats_the_mean(spark, catalog, scratch, estimator):
    metrics, features, model = modeling.rating_model(catalog, estimator, model_path=f"{scratch}/model")
    row = metrics.first()
    labelled = catalog.where("averageRating IS NOT NULL").count()
    assert labelled >= 5000
    assert row["n_train"] + row["n_test"] == labelled
    assert row["rmse"] < row["baseline_rmse"]
    if estimator == "linear":
        test = modeling.train_test_split(modeling.model_rows(catalog), key="tconst")[1]
        labels = [r["label"] for r in test.select("label").collect()]
        mean = sum(labels) / len(labels)
        rmsd = math.sqrt(sum((y - mean) ** 2 for y in labels) / len(labels))
        assert math.isclose(row["r2"], 1 - (row["rmse"] / rmsd) ** 2, rel_tol=1e-9)
        reloaded = PipelineModel.load(f"{scratch}/model/features")
        regressor = LinearRegressionModel.load(f"{scratch}/model/regressor")
        scored = regressor.transform(reloaded.transform(modeling.model_rows(catalog).limit(5)))
        assert scored.where("prediction IS NOT NULL").count() == 5


def test_training_tasks_follow_the_rows_with_tokens(spark):
    rows = spark.range(100).selectExpr("if(id < 90, array('a'), array()) as tokens")
    assert [training_tasks(rows, "tokens", per) for per in (1, 5, 1000)] == [90, 18, 8]
    assert training_tasks(rows.limit(0), "tokens") == 0
