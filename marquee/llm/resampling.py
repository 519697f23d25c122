"""Importance resampling: draw documents so that their word runs are spread like those of a target corpus.

1. Every run of 1 to 3 words is a feature, hashed to a bucket by its CRC-32.
2. Buckets are counted over all documents and over all target texts.  A
   bucket's gain is the logarithm of how much likelier the target makes it.
3. A document's weight is the sum of its features' gains.  Adding repeatable
   Gumbel noise and taking the highest scores draws without replacement, in
   proportion to the likelihood ratio.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.feature_hash import run_checksums, words_of
from marquee.llm.text_bytes import runs_of_texts, utf8_bytes
from marquee.session import materialize

BUCKETS = 10_000
LONGEST = 3  # words in a feature
PIECE = 1 << 18  # bytes of text taken at a time


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its features, weight and score, and its rank if it is drawn.

    Of the documents with at least ``min_words`` words, ``percent`` of a
    hundred are drawn, rounded down: those with the highest scores, ties to
    the smaller id.  Returns ``doc_id``, ``n_features``, ``weight``,
    ``score`` and ``rank`` (1, 2, ...; null if not drawn).

    Null or empty texts have no features and weigh 0.  A row without an id
    has no score and is never drawn.  Repeated rows count one by one.  An
    empty target makes rare features gain.  Other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    # Stored, as the sort below reads its input twice.
    weighed = materialize(_weighed(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")), gains), "weighed-documents")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    return _ranked(weighed.withColumn("score", F.col("weight") + noise), percent, min_words)


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all ``texts`` fall in each bucket; the fixed number of buckets is what reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            data, offsets = utf8_bytes(batch.column(0))
            for first, last in runs_of_texts(offsets, PIECE):
                piece = data[offsets[first] : offsets[last]]
                for sums, _ in run_checksums(piece, offsets[first : last + 1] - offsets[first], LONGEST):
                    total += np.bincount(sums % BUCKETS, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(F.col(text_col).cast("string")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-likelihood ratio of target to source for each bucket, one count added to each."""
    s_all, t_all = float(source.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def _weighed(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every row."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_bytes(batch.column(1))
            words, features, weight = (np.zeros(len(batch), np.int64) for _ in range(3))
            for first, last in runs_of_texts(offsets, PIECE):
                piece, bounds = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
                words[first:last] = np.bincount(words_of(piece, bounds)[3], minlength=last - first)
                for sums, text in run_checksums(piece, bounds, LONGEST):
                    features[first:last] += np.bincount(text, minlength=last - first)
                    np.add.at(weight, first + text, gains[sums % BUCKETS])
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (words, features, weight))], ["doc_id", "n_words", "n_features", "weight"])

    return docs.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def _ranked(scored: DataFrame, percent: int, min_words: int) -> DataFrame:
    """Number the drawn documents by falling score: sorted ranges count their rows and add what lies before them."""
    able = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    part = F.spark_partition_id()
    placed = materialize(
        scored.orderBy(F.when(able, F.col("score")).desc_nulls_last(), "doc_id").select(
            "*", able.alias("able"), part.alias("part"), (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias("place")
        ),
        "scored-documents",
    )
    # One row per range.
    sizes = placed.groupBy("part").agg(F.count("*").alias("rows"), F.count_if("able").alias("able_rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    drawn = percent * (sizes.agg(F.sum("able_rows")).head()[0] or 0) // 100
    rank = F.col("start") + F.col("place") + 1
    return placed.join(F.broadcast(starts), "part").select("doc_id", "n_features", "weight", "score", F.when(F.col("able") & (rank <= drawn), rank).alias("rank"))
