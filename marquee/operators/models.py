"""Model fitting and evaluation on Spark ML: splits, regressors, metrics, k-means, silhouette.

Everything distributed stays distributed: regressors and k-means are
``pyspark.ml`` estimators; metrics are one aggregate; cluster statistics are
at most k rows, applied to the data as literals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import materialize


def split_bucket(key: Column, seed: int = 1) -> Column:
    """A number in [0, 1) from the MD5 of ``seed:key``; it depends on the key and seed only."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(float(16**13))


def train_test_split(
    df: DataFrame, weights: tuple[float, float] = (0.8, 0.2), key: str | None = None, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Disjoint, complete split; with ``key`` the assignment is a pure function of key and seed."""
    test_share = weights[1] / (weights[0] + weights[1])
    if key is None:
        train, test = df.randomSplit(list(weights), seed)
        return train, test
    b = split_bucket(F.col(key), seed)
    return df.where(b >= test_share), df.where(b < test_share)


def regression_metrics(predictions: DataFrame, *more: Column, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """RMSE and R² (about the evaluated labels' own mean), and any ``more`` aggregates, in one pass."""
    err = F.col(label) - F.col(prediction)
    return predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.when(F.var_pop(label) > 0, 1 - F.sum(err * err) / (F.var_pop(label) * F.count(F.lit(1)))).alias("r2"),
        *more,
    )


def random_forest_regression(
    train: DataFrame, test: DataFrame, features: str = "features", label: str = "label", seed: int = 1, num_trees: int = 20, max_depth: int = 5
) -> tuple[DataFrame, object]:
    """Random forest with the given size; returns test predictions and the fitted model."""
    model = RandomForestRegressor(featuresCol=features, labelCol=label, numTrees=num_trees, maxDepth=max_depth, seed=seed).fit(train)
    return model.transform(test), model


def linear_regression(train: DataFrame, test: DataFrame, features: str = "features", label: str = "label") -> tuple[DataFrame, object]:
    """Unregularized least squares with intercept; returns test predictions and the model."""
    model = LinearRegression(featuresCol=features, labelCol=label, regParam=0.0, elasticNetParam=0.0, fitIntercept=True).fit(train)
    return model.transform(test), model


def fit_pipeline(stages: Sequence, train: DataFrame) -> PipelineModel:
    return Pipeline(stages=list(stages)).fit(train)


# ------------------------------------------------------------------ k-means


def _nearest(cols: Sequence[str], centers: np.ndarray) -> Column:
    """Index of the nearest center by squared Euclidean distance; ties to the smaller index."""
    distances = [_squared_distance(cols, center) for center in centers]
    return F.array_position(F.array(*distances), F.least(*distances) if len(distances) > 1 else distances[0]) - 1


def _squared_distance(cols: Sequence[str], center: Sequence[float]) -> Column:
    first, *rest = [(F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(cols, center, strict=True)]
    return sum(rest, first)


POINTS_PER_BUNDLE = 128
VALUES_PER_BUNDLE = 1024
SLICES_PER_BUNDLE = 4
BUNDLES_AT_ONCE = 256


def joined_bundles(left: DataFrame, right: DataFrame, key: str, cols: Sequence[str], value: str) -> DataFrame:
    """The points that two tables make when joined on ``key``, without making them: ``cols`` of the left, ``value`` of the right.

    A bundle has some rows of either table with the same key, and stands for
    each of its ``points`` with each of its ``values`` as last coordinate.
    Keys with many rows get several bundles.
    """

    def parts(df: DataFrame, item: Column, name: str, order: str, size: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(key).orderBy(order))
        placed = df.where(F.col(key).isNotNull()).select(key, item.alias(name), F.floor((place - 1) / size).alias("_part"))
        return placed.groupBy(key, "_part").agg(F.collect_list(name).alias(name)).drop("_part")

    points = parts(left, F.array(*[F.col(c).cast("double") for c in cols]), "points", cols[0], POINTS_PER_BUNDLE)
    values = parts(right, F.col(value).cast("double"), "values", value, VALUES_PER_BUNDLE)
    return points.join(values, key).select("points", "values")


def kmeans_cluster(
    df: DataFrame, cols: Sequence[str], k: int = 10, seed: int = 1, out: str = "cluster", bundles: DataFrame | None = None
) -> tuple[DataFrame, dict[int, list[float]]]:
    """k-means (Spark ML, k-means|| start) refined by Lloyd steps to an exact fixed point.

    Where the rows of ``df`` come from a join that multiplies them, ``bundles``
    gives the same points as ``joined_bundles`` (the last of ``cols`` being its
    value).  Fitting then takes time for the joined tables, not for their
    product.  Spark's fit starts from the bundles' points with means of a few
    neighbouring values, which are the values themselves in small bundles.

    After it, the centers are replaced by the means of all rows nearest to
    them, until no row would come closer to a center by changing cluster (by
    more than 1e-9, squared).  Every step lowers the total distance, so this
    ends without a limit on steps.  Empty clusters disappear, so at most k are used.
    """
    cols = list(cols)
    if bundles is None:
        *shared, last = [F.col(c).cast("double") for c in cols]
        bundles = df.select(F.array(F.array(*shared).cast("array<double>")).alias("points"), F.array(last).alias("values"))
    bundles = materialize(bundles.select("points", F.sort_array("values").alias("values")), "point-bundles")
    model = KMeans(k=k, seed=seed, featuresCol="_point", weightCol="_weight", maxIter=100, tol=0.0).fit(_summary_points(bundles))
    centers = np.array(model.clusterCenters())
    while True:
        means, largest = _means_of_nearest(bundles, centers)
        if len(means) == len(centers):
            # No distance between a row and a center is above twice the largest norm, which bounds what a row gains by changing.
            shift = np.sqrt(((means - centers) ** 2).sum(1).max())
            if shift <= max(1e-10 / max(largest, 1e-300), 1e-13 * largest):
                break
        centers = means
    return df.withColumn(out, _nearest(cols, means).cast("int")), {i: mean.tolist() for i, mean in enumerate(means)}


def _summary_points(bundles: DataFrame) -> DataFrame:
    """Each bundle's points with the means of a few slices of its values, weighted by the slices' lengths."""
    length = F.ceil(F.size("values") / SLICES_PER_BUNDLE).cast("int")
    slices = F.transform(F.sequence(F.lit(1), F.size("values"), length), lambda i: F.slice("values", i, length))
    means = F.transform(slices, lambda s: F.struct(F.aggregate(s, F.lit(0.0), lambda total, x: total + x) / F.size(s), F.size(s).cast("double")))
    spread = bundles.select(F.explode("points").alias("_shared"), means.alias("_means")).select("_shared", F.inline("_means").alias("_mean", "_weight"))
    return spread.select(array_to_vector(F.concat("_shared", F.array("_mean"))).alias("_point"), "_weight")


def _means_of_nearest(bundles: DataFrame, centers: np.ndarray) -> tuple[np.ndarray, float]:
    """The mean of the points nearest to each center, without centers that have none, and the points' largest norm."""
    rows = bundles.mapInArrow(_sums_of_nearest(centers), "n array<bigint>, sums array<double>, largest double").collect()  # one row a task
    n = np.sum([r["n"] for r in rows], 0)
    sums = np.sum([r["sums"] for r in rows], 0).reshape(centers.shape)
    return sums[n > 0] / n[n > 0, None], max(r["largest"] for r in rows)


def _sums_of_nearest(centers: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count and sum up a task's points by nearest center.

    For a point whose other coordinates are given, the nearest center depends
    on the last coordinate alone, and moves up through the centers in order of
    theirs.  So each center gets a run of the bundle's sorted values.
    """
    order = np.lexsort((np.arange(len(centers)), centers[:, -1]))
    shared, last = centers[order, :-1], centers[order, -1]
    k = len(centers)

    def bounds(points: np.ndarray) -> np.ndarray:
        """From which value on the nearest center is the second, the third and so on, or one after it."""
        fixed = np.stack([((points - c) ** 2).sum(1) for c in shared]) + (last**2)[:, None]
        beaten = np.full((k, len(points)), -np.inf)  # from which value on a center is nearer than all those before the current one
        found = np.empty((k - 1, len(points)))
        for c in range(1, k):
            for b in range(c, k):
                more, gap = fixed[b] - fixed[c - 1], 2 * (last[b] - last[c - 1])
                crossing = more / gap if gap > 0 else np.where(more < 0, -np.inf, np.inf)
                np.maximum(beaten[b], crossing, out=beaten[b])
            found[c - 1] = beaten[c:].min(0)
        return found

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, largest = np.zeros(k, np.int64), np.zeros(centers.shape), 0.0
        for whole in batches:
            for at in range(0, whole.num_rows, BUNDLES_AT_ONCE):
                batch = whole.slice(at, BUNDLES_AT_ONCE)
                lists, numbers = batch.column("points"), batch.column("values")
                n_points, n_values = (pc.list_value_length(x).to_numpy(zero_copy_only=False) for x in (lists, numbers))
                points = lists.flatten().flatten().to_numpy(zero_copy_only=False).reshape(n_points.sum(), -1)
                values = numbers.flatten().to_numpy(zero_copy_only=False)
                ends = np.repeat(np.cumsum(n_values), n_points)
                starts = ends - np.repeat(n_values, n_points)
                cuts = np.vstack([starts, *[_first_from(values, starts, ends, bound) for bound in bounds(points)], ends])
                counts = np.diff(cuts, axis=0)
                totals = np.concatenate([[0.0], np.cumsum(values)])
                n[order] += counts.sum(1)
                sums[order, :-1] += counts @ points
                sums[order, -1] += np.diff(totals[cuts], axis=0).sum(1)
                largest = max(largest, float(np.sqrt((points**2).sum(1).max() + (values**2).max())))
        yield pa.RecordBatch.from_pydict({"n": [n.tolist()], "sums": [sums.ravel().tolist()], "largest": [largest]})

    return add_up


def _first_from(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each range of ``values``, sorted within it, the first place whose value is not below the range's bound, or its end."""
    low, high = starts.copy(), ends.copy()
    while (searching := low < high).any():
        middle = (low + high) // 2
        below = searching & (values[np.minimum(middle, len(values) - 1)] < bounds)
        low = np.where(below, middle + 1, low)
        high = np.where(searching & ~below, middle, high)
    return low


def cluster_quality(df: DataFrame, cols: Sequence[str], cluster: str = "cluster") -> DataFrame:
    """Silhouette (squared Euclidean) per cluster and overall, with cluster sizes.

    Mean distances to a cluster follow from its size n, coordinate sums S and
    sum of squared norms Q: the total distance from x is n|x|² - 2x·S + Q.
    Those statistics are at most k rows, so every row's a and b are computed
    in one pass without pairing rows.  Both passes run in batches and leave a
    few sums for each task.
    """
    points = df.select(F.col(cluster).cast("int").alias("cluster"), *[F.col(c).cast("double").alias(c) for c in cols])
    width = len(cols)
    sums = points.mapInArrow(_cluster_sums(width), "cluster int, n bigint, sums array<double>, squares double")
    total = [F.sum(F.col("sums")[i]) for i in range(width)]
    stats = sums.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*total).alias("sums"), F.sum("squares").alias("squares")).orderBy("cluster").collect()  # at most k rows
    if len(stats) < 2:
        rows = [(r["cluster"], r["n"], None) for r in stats] + [(None, sum(r["n"] for r in stats), None)]
        return df.sparkSession.createDataFrame(rows, "cluster int, n_rows bigint, silhouette double")
    ids, n, squares = (np.array([r[c] for r in stats]) for c in ("cluster", "n", "squares"))
    scores = points.mapInArrow(_silhouette_sums(ids, n, np.array([r["sums"] for r in stats]), squares), "cluster int, n bigint, score double")
    # Each cluster's sums also count for the overall row, whose cluster is NULL.
    both = scores.select(F.explode(F.array("cluster", F.lit(None))).alias("cluster"), "n", "score")
    return both.groupBy("cluster").agg(F.sum("n").alias("n_rows"), (F.sum("score") / F.sum("n")).alias("silhouette"))


def _labelled_points(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The clusters of a batch's rows, and their points."""
    labels, *coordinates = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
    return labels, np.column_stack(coordinates)


def _cluster_sums(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's row count, coordinate sums and sum of squared norms for each cluster."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            labels, points = _labelled_points(batch)
            rows = np.column_stack([np.ones(len(points)), points, (points**2).sum(1)])
            ids = np.unique(labels)
            for c, total in zip(ids.tolist(), (labels == ids[:, None]).astype(float) @ rows, strict=True):
                found[c] = found.get(c, 0.0) + total
        columns = {"cluster": list(found), "n": [int(v[0]) for v in found.values()], "sums": [v[1:-1].tolist() for v in found.values()], "squares": [v[-1] for v in found.values()]}
        yield pa.RecordBatch.from_pydict(columns, pa.schema({"cluster": pa.int32(), "n": pa.int64(), "sums": pa.list_(pa.float64()), "squares": pa.float64()}))

    return add_up


def _silhouette_sums(ids: np.ndarray, n: np.ndarray, sums: np.ndarray, squares: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's row count and sum of silhouette scores for each cluster."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, scores = np.zeros(len(ids), np.int64), np.zeros(len(ids))
        for batch in batches:
            labels, points = _labelled_points(batch)
            own, rows = np.searchsorted(ids, labels), np.arange(len(labels))
            totals = (points**2).sum(1)[:, None] * n - 2 * points @ sums.T + squares
            a = totals[rows, own] / np.maximum(n[own] - 1, 1)
            means = totals / n
            means[rows, own] = np.inf
            b = means.min(1)
            larger = np.maximum(a, b)
            alone = (n[own] <= 1) | (larger == 0)
            score = np.where(alone, 0.0, (b - a) / np.where(alone, 1.0, larger))
            counts += np.bincount(own, minlength=len(ids))
            scores += np.bincount(own, score, len(ids))
        seen = counts > 0
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(ids[seen], pa.int32()), "n": counts[seen], "score": scores[seen]})

    return add_up
