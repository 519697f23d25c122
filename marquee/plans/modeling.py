"""Models over the movie tables: rating prediction, name embeddings and movie clusters.

Rating prediction follows the catalog: the label is the integer title rating;
features are imputed and standardized numerics, the lead credit's category
one-hot encoded, genre indicators and 50-dimensional Word2Vec embeddings of
the writer, director and lead-name token lists.  Titles are split 80/20 by a
hash of ``tconst`` before anything is fitted, and every feature stage is fitted
on training rows only, so the held-out error is honest.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer, Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.features import bucketed_tokens, training_tasks, word2vec_embed, word2vec_stage
from marquee.operators.models import (
    cluster_quality,
    fit_pipeline,
    joined_bundles,
    kmeans_cluster,
    linear_regression,
    random_forest_regression,
    regression_metrics,
    train_test_split,
)
from marquee.plans import movies
from marquee.plans.catalog_stats import SPLIT_SEED, catalog, people_tokens
from marquee.plans.titles import GENRE_SEPARATOR
from marquee.session import materialize

NUMERIC_INPUTS = ("numVotes", "startYear", "runtimeMinutes")
TOKEN_COLUMNS = ("writers_tokens", "directors_tokens", "name_tokens")
EMBEDDING_SIZE = 50
KMEANS_K = 10
KMEANS_SEED = 1


def model_rows(cat: DataFrame) -> DataFrame:
    """Labelled catalog rows with every model input column, checkpointed for repeated fitting."""
    labelled = cat.where(F.col("averageRating").isNotNull())
    tokens = people_tokens(labelled)
    rows = labelled.join(tokens, "tconst").select(
        "tconst",
        F.col("averageRating").cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_INPUTS],
        F.coalesce(F.col("category"), F.lit("unknown")).alias("category"),
        F.coalesce(F.split(F.col("genres"), GENRE_SEPARATOR, -1), F.array().cast("array<string>")).alias("genre_list"),
        *[bucketed_tokens(F.col(c)).alias(c) for c in TOKEN_COLUMNS],
    )
    return materialize(rows)


def feature_stages(train: DataFrame) -> list:
    """Feature stages to be fitted on training rows; a token column without any token has nothing to add."""
    imputed = [f"{c}_imp" for c in NUMERIC_INPUTS]
    stages = [
        Imputer(strategy="median", inputCols=list(NUMERIC_INPUTS), outputCols=imputed),
        VectorAssembler(inputCols=imputed, outputCol="numeric_raw"),
        StandardScaler(inputCol="numeric_raw", outputCol="numeric", withMean=True, withStd=True),
        StringIndexer(inputCol="category", outputCol="category_idx", stringOrderType="frequencyDesc", handleInvalid="keep"),
        OneHotEncoder(inputCols=["category_idx"], outputCols=["category_vec"], dropLast=True, handleInvalid="keep"),
        CountVectorizer(inputCol="genre_list", outputCol="genre_vec", binary=True, vocabSize=2**31 - 1),
    ]
    vectors = ["numeric", "category_vec", "genre_vec"]
    for c in TOKEN_COLUMNS:
        if tasks := training_tasks(train, c):
            stages.append(word2vec_stage(c, f"{c}_vec", tasks, EMBEDDING_SIZE, SPLIT_SEED))
            vectors.append(f"{c}_vec")
    stages.append(VectorAssembler(inputCols=vectors, outputCol="features"))
    return stages


def rating_model(cat: DataFrame, estimator: str, model_path: str | None = None) -> tuple[DataFrame, object, object]:
    """Held-out error of a rating model; returns (metrics row, feature pipeline, regressor).

    With ``model_path`` the fitted feature pipeline and regressor are also saved
    (``<model_path>/features``, ``<model_path>/regressor``) for scoring new rows.
    """
    rows = model_rows(cat)
    train, test = train_test_split(rows, (0.8, 0.2), key="tconst", seed=SPLIT_SEED)
    features = fit_pipeline(feature_stages(train), train)
    train_x, test_x = features.transform(train), features.transform(test)
    if estimator == "random_forest":
        predictions, model = random_forest_regression(train_x, test_x, seed=SPLIT_SEED)
    elif estimator == "linear":
        predictions, model = linear_regression(train_x, test_x)
    else:
        raise ValueError(f"unknown estimator {estimator!r}")
    train_stats = train.agg(F.count(F.lit(1)).alias("n_train"), F.avg("label").alias("train_mean")).first()
    train_mean = train_stats["train_mean"]
    baseline = F.sqrt(F.avg((F.col("label") - F.lit(train_mean)) * (F.col("label") - F.lit(train_mean))))
    metrics = regression_metrics(predictions, baseline.alias("baseline_rmse")).select(
        F.lit(estimator).alias("model"),
        F.lit(train_stats["n_train"]).cast("bigint").alias("n_train"),
        F.col("n").alias("n_test"),
        "rmse",
        "r2",
        "baseline_rmse",
    )
    if model_path:
        features.write().overwrite().save(f"{model_path.rstrip('/')}/features")
        model.write().overwrite().save(f"{model_path.rstrip('/')}/regressor")
    return metrics, features, model


def people_embeddings(cat: DataFrame) -> DataFrame:
    """Per title and token column, the mean Word2Vec vector (50 values) of its tokens; zeros for an empty list."""
    rows = materialize(people_tokens(cat))
    embedded = word2vec_embed(rows, TOKEN_COLUMNS, EMBEDDING_SIZE, SPLIT_SEED)
    named = [F.struct(F.lit(c.removesuffix("_tokens")).alias("column_name"), F.col(f"{c}_vec").alias("embedding")) for c in TOKEN_COLUMNS]
    return embedded.select("tconst", F.inline(F.array(*named)))


def movie_clusters(records: DataFrame, films: DataFrame) -> DataFrame:
    """Cluster id (0..9) for each analysis movie from its nine scaled measures, given by the table's two sides."""
    *of_films, gross = movies.MEASURED
    scaled = movies.join_sides(records, films).select("title", "title_lc", *movies.MEASURED)
    bundles = joined_bundles(films.withColumnRenamed("primaryTitle", "title"), records, "title", of_films, gross)
    clustered, _ = kmeans_cluster(scaled, list(movies.MEASURED), KMEANS_K, KMEANS_SEED, bundles=bundles)
    return clustered


# ------------------------------------------------------------- named jobs


def rating_model_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of a random-forest prediction of the title rating."""
    return rating_model(catalog(spark, data_dir), "random_forest")[0]


def rating_model_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of a least-squares prediction of the title rating."""
    return rating_model(catalog(spark, data_dir), "linear")[0]


def word2vec_people_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-dimensional learned embeddings of the writer, director and lead-name token lists."""
    return people_embeddings(catalog(spark, data_dir))


def kmeans_movie_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis-table movies grouped into at most 10 clusters of similar scaled measures."""
    return movie_clusters(*movies.scaled_sides(spark, data_dir))


def kmeans_cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette and size of each movie cluster and overall."""
    return cluster_quality(kmeans_movie_clusters(spark, data_dir), list(movies.MEASURED))
