"""Forecast a film's lifetime gross from what is known before its release.

The films are split by year before anything is learned: those of the latest
years, about a fifth, test the model, and all earlier ones train it.  Ratings,
votes and their counts come after a release and are never used.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, Imputer, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.models import regression_metrics, split_bucket
from marquee.plans import movies
from marquee.session import materialize

TEST_SHARE = 0.2  # the test years hold at least this share of the films
CATEGORIES = ("studio", "contentRating", "category", "primaryName", "director", "genre", "month")
BUCKETS = 1024  # hashed categories; bounds the model whatever the number of people and studios
PENALTIES = (0.01, 0.1, 1.0, 10.0)  # in units of the spread of gross; the one that suits unseen training films best is taken


@dataclass
class Forecast:
    """A fitted ``model`` (save it with ``model.save(path)``), the ``mean`` gross of its training films and the test films."""

    model: PipelineModel | None
    mean: float | None
    tested: DataFrame


def known_before_release(films: DataFrame) -> DataFrame:
    """The model's inputs: the first director and genre, studio, lead, content rating, month and runtime."""
    first = lambda c, separator: F.split(F.col(c), separator)[0]
    inputs = {
        "director": first("directors", ","),
        "genre": first("genres", r"\|"),
        "month": F.col("releaseMonth").cast("string"),
        "runtime": F.col("runtimeMinutes").cast("double"),
        "year": F.col("releaseYear").cast("double"),
    }
    return films.withColumns(inputs | {c: F.coalesce(inputs.get(c, F.col(c)), F.lit("")) for c in CATEGORIES})


def fit_forecast(films: DataFrame, seed: int = 1) -> Forecast:
    """Fit a penalised linear model on the films before the test years, every stage of it on those alone."""
    films = materialize(known_before_release(films.where("lifetime_gross is not null and releaseYear is not null")), "forecast-films")
    years = films.groupBy("releaseYear").count().orderBy(F.desc("releaseYear")).collect()  # one row per year
    total, seen, split = sum(r["count"] for r in years), 0, None
    for row in years:
        seen += row["count"]
        if seen >= TEST_SHARE * total:
            split = row["releaseYear"]
            break
    train = films.where(F.col("releaseYear") < F.lit(split)).withColumn("label", F.col("lifetime_gross").cast("double"))
    mean = train.agg(F.avg("label")).head()[0]
    if mean is None:
        return Forecast(None, None, films.limit(0))
    numbers = ["year"] if train.where("runtime is not null").isEmpty() else ["year", "runtime"]
    inputs = Pipeline(
        stages=[
            Imputer(inputCols=numbers, outputCols=[f"{c}_known" for c in numbers]),
            VectorAssembler(inputCols=[f"{c}_known" for c in numbers], outputCol="numbers"),
            StandardScaler(inputCol="numbers", outputCol="scaled", withMean=True),
            FeatureHasher(inputCols=list(CATEGORIES), outputCol="categories", numFeatures=BUCKETS),
            VectorAssembler(inputCols=["scaled", "categories"], outputCol="features"),
        ]
    ).fit(train)
    regression = _fit_regression(inputs.transform(train).select("imdbId", "features", "label"), seed)
    model = PipelineModel([*inputs.stages, regression])
    return Forecast(model, mean, films.where(F.col("releaseYear") >= F.lit(split)))


def _fit_regression(train: DataFrame, seed: int) -> LinearRegressionModel:
    """The linear model whose penalty suits a fifth of the training films best when fitted on the others."""
    train = materialize(train.withColumn("draw", split_bucket(F.col("imdbId"), seed)), "forecast-inputs")
    fitted, checked = train.where("draw >= 0.2"), train.where("draw < 0.2")
    spread = train.agg(F.stddev_pop("label")).head()[0] or 1.0
    regressions = [LinearRegression(predictionCol="forecast", regParam=p * spread) for p in PENALTIES]
    best = regressions[-1]
    if not fitted.isEmpty() and not checked.isEmpty():
        error = lambda r: r.fit(fitted).transform(checked).agg(F.avg((F.col("forecast") - F.col("label")) ** 2)).head()[0]
        best = min(regressions, key=error)
    return best.fit(train)


def forecasts(fitted: Forecast) -> DataFrame:
    """Predicted gross of the test films, never negative, beside the mean of the training films."""
    if fitted.model is None:
        scored = fitted.tested.withColumn("forecast", F.lit(None).cast("double"))
    else:
        scored = fitted.model.transform(fitted.tested)
    predicted: Column = F.greatest(F.lit(0.0), "forecast").alias("predicted_gross")
    return scored.select("imdbId", "releaseYear", "lifetime_gross", predicted, F.lit(fitted.mean).cast("double").alias("baseline_gross"))


def forecast_errors(predictions: DataFrame) -> DataFrame:
    """Root mean squared error of the forecasts beside that of the training mean."""
    baseline = F.sqrt(F.avg((F.col("lifetime_gross") - F.col("baseline_gross")) ** 2)).alias("baseline_rmse")
    scored = predictions.select("lifetime_gross", F.col("predicted_gross").alias("prediction"), "baseline_gross")
    return regression_metrics(scored, baseline, label="lifetime_gross").select(F.col("n").alias("n_test"), "rmse", "baseline_rmse")


# ------------------------------------------------------------- named jobs


def gross_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted lifetime gross of recent films, learned from the films of earlier years."""
    predictions = forecasts(fit_forecast(movies.final_table(spark, data_dir)))
    logging.getLogger(__name__).info("test error of the forecast: %s", forecast_errors(predictions).head().asDict())
    return predictions


def gross_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of the gross forecast, beside that of the mean gross of earlier films."""
    return forecast_errors(forecasts(fit_forecast(movies.final_table(spark, data_dir))))
