"""Feature engineering: imputation, scaling, label and one-hot encoding, tokens, embeddings.

Fitted operators return the transformed DataFrame together with the fitted
state (a small dict or DataFrame) so the same state can score held-out rows.
Scaling statistics are a single aggregate row brought to the driver and
applied as literals -- bounded, and free of cross joins.  Category codes are
computed as a distributed table and joined back, so a column with millions of
distinct values never passes through the driver or a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import join_spreading_nulls
from marquee.operators.quantiles import fit_medians
from marquee.operators.ranking import numbered_rows
from marquee.session import materialize

# --------------------------------------------------------------- imputation


def impute_median(
    df: DataFrame, cols: Sequence[str], medians: dict[str, float | None] | None = None, suffix: str = "_imputed"
) -> tuple[DataFrame, dict[str, float | None]]:
    """Add ``<c>_imputed`` (double): the value, or the column's lower median where missing."""
    medians = medians if medians is not None else fit_medians(df, cols)
    out = df.withColumns(
        {f"{c}{suffix}": F.coalesce(F.col(c).cast("double"), F.lit(medians[c]).cast("double")) for c in cols}
    )
    return out, medians


# ------------------------------------------------------------------ scaling


def fit_moments(df: DataFrame, cols: Sequence[str]) -> dict[str, dict[str, float | None]]:
    """Mean, sample and population deviation, minimum and maximum per column (one aggregate row)."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"), F.stddev_pop(x).alias(f"p{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    return {
        c: {"mean": row[f"m{i}"], "std": row[f"s{i}"], "std_pop": row[f"p{i}"], "min": row[f"lo{i}"], "max": row[f"hi{i}"]}
        for i, c in enumerate(cols)
    }


def _scaled(c: str, center: float | None, scale: float | None) -> Column:
    if center is None or scale is None or scale == 0:
        return F.when(F.col(c).isNotNull(), F.lit(0.0))
    return (F.col(c).cast("double") - F.lit(center)) / F.lit(scale)


def standard_scale(
    df: DataFrame, cols: Sequence[str], prefix: str = "scaled_", stats: dict | None = None
) -> tuple[DataFrame, dict]:
    """Center on the mean and divide by the sample deviation; a constant column scales to 0."""
    stats = stats if stats is not None else fit_moments(df, cols)
    return df.withColumns({f"{prefix}{c}": _scaled(c, stats[c]["mean"], stats[c]["std"]) for c in cols}), stats


def minmax_scale(df: DataFrame, cols: Sequence[str], stats: dict | None = None) -> tuple[DataFrame, dict]:
    """Rescale to [0, 1] in place; a constant column scales to 0."""
    stats = stats if stats is not None else fit_moments(df, cols)
    exprs = {}
    for c in cols:
        lo, hi = stats[c]["min"], stats[c]["max"]
        exprs[c] = _scaled(c, lo, None if lo is None or hi is None else hi - lo)
    return df.withColumns(exprs), stats


def population_zscore(df: DataFrame, cols: Sequence[str], stats: dict | None = None) -> tuple[DataFrame, dict]:
    """Center and divide by the population deviation, in place (equals min-max then z-score)."""
    stats = stats if stats is not None else fit_moments(df, cols)
    return df.withColumns({c: _scaled(c, stats[c]["mean"], stats[c]["std_pop"]) for c in cols}), stats


# ---------------------------------------------------------- label encoding

BROADCAST_LABELS = 1_000_000  # a column's codes take some 100 bytes a label in every executor

def frequency_codes(df: DataFrame, cols: Sequence[str], n_rows: str | None = None) -> DataFrame:
    """Code tables for several categorical columns: (column_name, value, n, code, n_labels).

    Within a column, non-null values are numbered 0, 1, ... by descending row
    count, ties by ascending text (code-point order), by one distributed sort
    for all columns.  The column ``n_rows``, if named, says how many rows each
    row counts for.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    counts = (
        df.select(F.inline(pairs), (F.col(n_rows) if n_rows else F.lit(1)).cast("bigint").alias("_rows"))
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.sum("_rows").alias("n"))
    )
    order = [F.col("column_name"), F.col("n").desc(), F.col("value")]
    numbered = numbered_rows(counts, order, "_gidx", "frequency-codes")
    starts = numbered.groupBy("column_name").agg(F.min("_gidx").alias("_start"), F.count(F.lit(1)).alias("n_labels"))
    return numbered.join(F.broadcast(starts), "column_name").select(
        "column_name", "value", "n", (F.col("_gidx") - F.col("_start")).alias("code"), "n_labels"
    )


def label_counts(codes: DataFrame) -> dict[str, int]:
    """Number of labels per column of a code table (one small row per column)."""
    return {r["column_name"]: int(r["n_labels"]) for r in codes.groupBy("column_name").agg(F.max("n_labels").alias("n_labels")).collect()}


def label_encode(
    df: DataFrame,
    cols: Sequence[str],
    suffix: str = "_idx",
    codes: DataFrame | None = None,
    broadcast_labels: int = BROADCAST_LABELS,
    n_rows: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add ``<c><suffix>`` (double) per column: its frequency code; NULL gets the label count.

    Values unseen in ``codes`` (when applying fitted codes to new rows) also get
    the label count.  The codes of a column with up to ``broadcast_labels``
    labels are brought to the rows, which then stay where they are; only a
    column with more labels shuffles them.  ``df`` is read twice if no codes are given;
    ``n_rows`` is then as for ``frequency_codes``.
    """
    codes = materialize(codes if codes is not None else frequency_codes(df, cols, n_rows), "label-codes")
    n_labels = label_counts(codes)
    out = df.withColumn("_row", F.monotonically_increasing_id())
    for i, c in enumerate(cols):
        labels = codes.where(F.col("column_name") == c).select(F.col("value").alias("_label"), F.col("code").alias(f"_code{i}"))
        keyed = out.withColumn("_key", F.col(f"`{c}`").cast("string"))
        if n_labels.get(c, 0) <= broadcast_labels:
            found = keyed.join(F.broadcast(labels), F.col("_key") == F.col("_label"), "left")
        else:
            found = join_spreading_nulls(keyed, labels, "_key", "_label", "left", spread_by="_row")
        out = found.drop("_key", "_label")
    encoded = [F.coalesce(F.col(f"_code{i}"), F.lit(n_labels.get(c, 0))).cast("double").alias(f"{c}{suffix}") for i, c in enumerate(cols)]
    return out.select(*[F.col(f"`{c}`") for c in df.columns], *encoded), codes


def one_hot_slots(df: DataFrame, col: str, fill: str = "unknown") -> DataFrame:
    """One-hot encoding of one category with the last (least frequent) label dropped, flattened.

    Adds the filled category, ``n_slots`` (labels minus one) and ``active_slot``
    (the label's code, NULL for the last label, whose vector is all zeros).
    """
    filled = df.withColumn(col, F.coalesce(F.col(col), F.lit(fill)))
    encoded, codes = label_encode(filled, [col], "_code")
    n_slots = label_counts(codes).get(col, 0) - 1
    return encoded.withColumns(
        {
            "n_slots": F.lit(n_slots).cast("int"),
            "active_slot": F.when(F.col(f"{col}_code") < n_slots, F.col(f"{col}_code").cast("int")),
        }
    ).drop(f"{col}_code")


def one_hot_encode(
    df: DataFrame, cols: Sequence[str], handle_invalid: str = "error", drop_last: bool = True, suffix: str = "_vec"
) -> tuple[DataFrame, PipelineModel]:
    """Category to indicator vector with Spark ML (frequency-ordered index, then one-hot).

    With ``handle_invalid='keep'`` NULL and unseen labels get their own index
    and slot.  Suited to categories of modest cardinality; the fitted
    vocabulary is held by the model.
    """
    stages = []
    for c in cols:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_index", stringOrderType="frequencyDesc", handleInvalid=handle_invalid))
    stages.append(
        OneHotEncoder(
            inputCols=[f"{c}_index" for c in cols], outputCols=[f"{c}{suffix}" for c in cols], dropLast=drop_last, handleInvalid=handle_invalid
        )
    )
    model = Pipeline(stages=stages).fit(df)
    return model.transform(df), model


def multi_label_binarize(df: DataFrame, col: str, pattern: str = r",\s*", out: str | None = None) -> tuple[DataFrame, object]:
    """A delimited label list to a 0/1 vector over the fitted labels (NULL list gives all zeros)."""
    labels = F.coalesce(F.array_distinct(F.split(F.col(col), pattern, -1)), F.array().cast("array<string>"))
    src = df.withColumn(f"{col}_labels", labels)
    model = CountVectorizer(inputCol=f"{col}_labels", outputCol=out or f"{col}_vec", binary=True, vocabSize=2**31 - 1).fit(src)
    return model.transform(src), model


def multi_label_pairs(df: DataFrame, key: str, col: str, pattern: str = r",\s*", out: str = "label") -> DataFrame:
    """(key, label) pairs of a delimited multi-label column, each pair once; NULL gives none."""
    labels = F.array_distinct(F.split(F.col(col), pattern, -1))
    return df.where(F.col(col).isNotNull()).select(key, F.explode(labels).alias(out)).distinct()


# ---------------------------------------------------------------- tokens


def tokenize(df: DataFrame, cols: Sequence[str], pattern: str = r"\s+", suffix: str = "_tokens") -> DataFrame:
    """Lower-case and split each column into a token array, dropping empty tokens; NULL gives []."""
    return df.withColumns(
        {
            f"{c}{suffix}": F.filter(F.split(F.lower(F.coalesce(F.col(c), F.lit(""))), pattern, -1), lambda t: t != "")
            for c in cols
        }
    )


TOKEN_BUCKETS = 1 << 18  # embeddings hold a vector for each bucket, whatever the number of different tokens
LEAST_TRAINING_TASKS = 8
ROWS_PER_TRAINING_TASK = 100_000


def bucketed_tokens(tokens: Column, buckets: int = TOKEN_BUCKETS) -> Column:
    """Each token's hash bucket as text, so that a vocabulary has a fixed largest size and no token is left out."""
    return F.transform(tokens, lambda t: F.pmod(F.xxhash64(t), F.lit(buckets)).cast("string"))


def training_tasks(df: DataFrame, col: str, rows_per_task: int = ROWS_PER_TRAINING_TASK) -> int:
    """How many tasks should train on a column of token arrays: more for more rows, none if there is no token."""
    rows = df.where(F.size(col) > 0).count()
    return max(LEAST_TRAINING_TASKS, -(-rows // rows_per_task)) if rows else 0


def word2vec_stage(col: str, out: str, tasks: int, size: int = 50, seed: int = 1) -> Word2Vec:
    """A Word2Vec estimator over bucketed tokens; each row gets the mean of its token vectors."""
    return Word2Vec(vectorSize=size, seed=seed, minCount=1, inputCol=col, outputCol=out, numPartitions=tasks)


def word2vec_embed(
    df: DataFrame, cols: Sequence[str], size: int = 50, seed: int = 1, suffix: str = "_vec", buckets: int = TOKEN_BUCKETS, rows_per_task: int = ROWS_PER_TRAINING_TASK
) -> DataFrame:
    """Add ``<c><suffix>``, an array of ``size`` values, for each column of token arrays.

    One model is trained per column on all its tokens, with a task for every
    ``rows_per_task`` rows.  Tokens share ``buckets`` vectors: raise that for
    vocabularies of more than some hundred thousand, as the driver's memory
    allows.  Empty lists get zeros, also when the whole column has no token to learn from.
    """
    out = df
    for c in cols:
        vector = f"{c}{suffix}"
        if tasks := training_tasks(df, c, rows_per_task):
            bucketed = df.withColumn("_buckets", bucketed_tokens(F.col(c), buckets))
            model = word2vec_stage("_buckets", "_vector", tasks, size, seed).fit(bucketed)
            learned = model.transform(out.withColumn("_buckets", bucketed_tokens(F.col(c), buckets)))
            out = learned.withColumn(vector, vector_to_array("_vector")).drop("_buckets", "_vector")
        else:
            out = out.withColumn(vector, F.array_repeat(F.lit(0.0), size))
    return out
