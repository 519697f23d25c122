"""Language identification with string kernels over character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.sampling import stratified_sample

GRAMS = (1, 2, 3)  # n-gram lengths whose presence is compared
BITS = 16  # n-grams are hashed to this many bits
UNKNOWN = "und"


@dataclass
class KernelClassifier:
    """One-versus-rest kernel ridge regression on the span of some landmark texts.

    The kernel of two texts is the number of n-grams present in both, over the
    geometric mean of how many each has.  ``landmarks`` has a column for each
    landmark text and a row for each n-gram bucket in ``buckets``.
    """

    labels: list[str]
    buckets: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, present: np.ndarray, labels: list[str], landmarks: int, ridge: float = 0.1) -> KernelClassifier:
        """Learn from the n-gram presence of some texts, a row each, and their labels."""
        names = sorted(set(labels))
        # Every language gets its share of landmarks: the texts are taken in turn.
        turn = pd.Series(labels).groupby(labels).cumcount().to_numpy()
        chosen = np.argsort(turn, kind="stable")[:landmarks]
        buckets = np.flatnonzero(present[chosen].any(axis=0))
        columns = present[chosen][:, buckets].T / np.sqrt(np.maximum(1, present[chosen].sum(axis=1)))
        model = cls(names, buckets, columns.astype(np.float32), np.empty(0))
        kernel = model.kernel(present)
        values, vectors = np.linalg.eigh(kernel[chosen].astype(float))
        sound = values > 1e-6 * values.max()
        whiten = vectors[:, sound] / np.sqrt(values[sound])
        features = kernel @ whiten
        wanted = np.where(np.array(labels)[:, None] == np.array(names), 1.0, -1.0)
        solved = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ wanted)
        model.weights = whiten @ solved
        return model

    def kernel(self, present: np.ndarray) -> np.ndarray:
        norm = np.sqrt(np.maximum(1, present.sum(axis=1)))[:, None]
        return present[:, self.buckets].astype(np.float32) @ self.landmarks / norm

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Best label of each text, and its share among all labels' exponentiated scores."""
        scores = self.kernel(np.array([gram_presence(t) for t in texts])) @ self.weights
        shares = np.exp(4 * (scores - scores.max(axis=1, keepdims=True)))
        return [self.labels[k] for k in scores.argmax(axis=1)], 1 / shares.sum(axis=1)


def gram_presence(text: str) -> np.ndarray:
    """Which hashed n-grams occur in the whole text, case folded."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    present = np.zeros(1 << BITS, bool)
    codes = np.zeros(len(points), np.uint32)
    for n in range(1, max(GRAMS) + 1):
        if len(points) < n:
            break
        codes = codes[: len(points) - n + 1] * np.uint32(0x01000193) + points[n - 1 :] + np.uint32(1)
        if n in GRAMS:
            present[(codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)] = True
    return present


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 500, landmarks: int = 96) -> KernelClassifier | None:
    """Learn from a sample of about ``per_language`` texts each, of any length.

    Only the presence of their n-grams, 8 KB for each text, and their first 100 characters come to the driver.
    Rows with null or empty text or null language are left out; with none left there is no model.
    """

    @F.pandas_udf("binary")
    def presence(texts: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(gram_presence(text)).tobytes() for text in texts], dtype=object)

    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).alias("lang")).where("text <> '' and lang is not null")
    # Drawn by hash before the texts are read, so that only those of the sample are.
    drawn = rows.select("lang", F.substring("text", 1, 100).alias("start"), F.xxhash64("text").alias("draw"), presence("text").alias("present"))
    sample = stratified_sample(drawn, "lang", F.col("draw"), per_language).toPandas()
    if sample.empty:
        return None
    sample = sample.sort_values(["lang", "start", "draw"])
    bits = np.frombuffer(b"".join(sample["present"]), np.uint8).reshape(len(sample), -1)
    return KernelClassifier.fit(np.unpackbits(bits, axis=1).view(bool), sample["lang"].tolist(), landmarks)


def identify_languages(docs: DataFrame, model: KernelClassifier | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, from the whole text alone.

    Null texts, texts without a letter, and all texts if there is no model, are ``und`` with score 0.
    Columns of those names are replaced.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=texts.index)
            known = [k for k, text in texts.items() if model and text and any(map(str.isalpha, text))]
            for at in range(0, len(known), 64):  # bounds the dense matrices
                part = known[at : at + 64]
                labels, scores = model.predict([texts[k] for k in part])
                out.loc[part, "lang_pred"], out.loc[part, "score"] = labels, scores
            yield out

    found = docs.withColumn("__found", predict(F.col(text_col).cast("string")))
    return found.withColumns({"lang_pred": F.col("__found.lang_pred"), "score": F.col("__found.score")}).drop("__found")
