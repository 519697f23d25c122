"""Toxicity scores from a weighted lexicon, matched by Aho-Corasick in folded text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.sampling import stratified_sample
from marquee.session import materialize

# Cyrillic and Greek letters that look like Latin ones, and the Latin letters.
HOMOGLYPHS = dict(zip("авекмнорстухіјѕԁһαεικνορτυχ", "abekmhopctyxijsdhaeiknoptux", strict=True))
# Digits and signs that stand for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
# Harmless phrases around words that are often insults.
EXCEPTIONS = ("class clown", "clown fish", "trash bag", "trash bin", "trash can")
STEMS = (4, 5, 7)  # word beginnings of these lengths count as terms too
_WORD = re.compile(r"[^\W\d_]{3,}")
_FOREIGN = re.compile("[" + "".join(HOMOGLYPHS) + "]")


def fold(text: str) -> str:
    """Lower case, with digits, signs and look-alike letters as the Latin letters they resemble.

    Each character folds alike in every text, so a word is the same term whatever stands around it.
    """
    text = text.lower()
    for sign, letter in SUBSTITUTES.items():
        text = text.replace(sign, letter)
    if _FOREIGN.search(text):
        for sign, letter in HOMOGLYPHS.items():
            text = text.replace(sign, letter)
    return text


@dataclass
class Lexicon:
    """Weighted terms; a term ending in ``*`` stands for all words that begin so."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    shift: float = 0.0

    def matcher(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            stem = term.rstrip("*")
            whole, part = automaton.get(stem, (0, 0.0, 0.0))[1:]
            automaton.add_word(stem, (len(stem), whole, weight) if term.endswith("*") else (len(stem), weight, part))
        for phrase in self.exceptions:
            if phrase not in automaton:
                automaton.add_word(phrase, (len(phrase), None, None))
        if len(automaton):
            automaton.make_automaton()
        return automaton

    def density(self, text: str | None, matcher: ahocorasick.Automaton) -> float:
        """Weight of all matches over the square root of the text's length in words."""
        if not text or not len(matcher):
            return 0.0
        text = fold(text)
        best: dict[int, float] = {}
        harmless = []
        for last, (length, whole, part) in matcher.iter(text):
            start = last - length + 1
            if start and text[start - 1].isalpha():
                continue
            if whole is None:
                harmless.append((start, last))
                continue
            ends = last + 1 == len(text) or not text[last + 1].isalpha()
            weight = max(part, whole) if ends else part
            best[start] = max(best.get(start, 0.0), weight)
        total = sum(w for at, w in best.items() if not any(a <= at <= b for a, b in harmless))
        return total / (1 + text.count(" ")) ** 0.5

    def probability(self, density: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * _scaled(density) + self.shift, -30, 30)))


def fit_lexicon(
    docs: DataFrame, labels: DataFrame, each: int = 8000, terms: int | None = None, exceptions: tuple[str, ...] = EXCEPTIONS, id_col: str = "doc_id", text_col: str = "text"
) -> Lexicon:
    """Learn terms, weights and the scale of scores from labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); at most about ``each``
    documents per class are used.  A term's weight is the log ratio of its
    document shares in the two classes.  It is kept if toxic documents have
    it more often than chance allows for the number of terms tried; with
    ``terms``, only so many of the most telling are.  Without documents of both classes the lexicon is empty
    and every score is below a half.
    """
    usable = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = stratified_sample(usable, "toxic", F.xxhash64("doc_id"), each)
    # At most four times ``each`` pairs of numbers: small enough to send to every executor.
    sample = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    counted = sample.mapInPandas(_count_terms, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    totals = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        return Lexicon({}, exceptions, 1.0, -5.0)
    share = bad / (bad + good)
    seen = materialize(counted.where("toxic + clean >= 2 and toxic > 0"), "toxic-terms")
    tried = max(2, seen.count())
    both, p = F.col("toxic") + F.col("clean"), F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = both * (p * F.log(p / share) + F.when(p < 1, (1 - p) * F.log((1 - p) / (1 - share))).otherwise(0.0))
    weight = F.log((F.col("toxic") + 0.5) / (bad + 1)) - F.log((F.col("clean") + 0.5) / (good + 1))
    rated = seen.select("term", "toxic", weight.alias("weight"), surprise.alias("surprise")).where(f"weight > 1.5 and surprise > {np.log(tried)}")
    ranked = rated.orderBy(F.desc("surprise"), "term")
    found = (ranked.limit(terms) if terms else ranked).collect()
    words = {r["term"]: r["toxic"] for r in found if not r["term"].endswith("*")}
    # A beginning that is mostly one listed word's says nothing about other words.
    begins = {r["term"]: r["toxic"] for r in found if r["term"].endswith("*")}
    spare = {stem for word, toxic in words.items() for n in STEMS if toxic > 0.5 * begins.get(stem := word[:n] + "*", np.inf)}
    lexicon = Lexicon({r["term"]: r["weight"] for r in found if r["term"] not in spare}, exceptions)
    fitted = sample.select("toxic", _density_udf(lexicon)("text").alias("density")).toPandas()
    share = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    weight = fitted["toxic"].map({0: share[0] / good, 1: share[1] / bad}).to_numpy(float)  # as common as among all labels
    lexicon.slope, lexicon.shift = _logistic(_scaled(fitted["density"].to_numpy()), fitted["toxic"].to_numpy(float), weight)
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """Add ``score_col``, 0 to 1, to ``docs``, from the whole text alone; null and empty texts score as texts without a match."""
    density = _density_udf(lexicon)(F.col(text_col).cast("string"))
    # The same as Lexicon.probability, on the JVM.
    power = -(F.lit(float(lexicon.slope)) * F.log(F.lit(_FLOOR) + density) + F.lit(float(lexicon.shift)))
    return docs.withColumn(score_col, 1 / (1 + F.exp(F.greatest(F.lit(-30.0), F.least(F.lit(30.0), power)))))


_FLOOR = 0.01


def _scaled(density: np.ndarray) -> np.ndarray:
    return np.log(_FLOOR + density)


def _density_udf(lexicon: Lexicon):
    @F.pandas_udf("double")
    def density(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = lexicon.matcher()
        for texts in batches:
            yield pd.Series([lexicon.density(text, matcher) for text in texts], dtype=float)

    return density


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of each class that have a term, summed up per partition."""
    counts = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            found = set(_WORD.findall(fold(text or "")))
            stems = {word[:n] + "*" for word in found for n in STEMS if len(word) > n}
            counts[toxic].update(found | stems)
    terms = sorted(counts[0].keys() | counts[1].keys())
    for at in range(0, len(terms), 50_000):
        part = terms[at : at + 50_000]
        yield pd.DataFrame({"term": pd.Series(part, dtype=object), "toxic": [counts[1][t] for t in part], "clean": [counts[0][t] for t in part]})


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 50, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and shift of a one-variable logistic regression, by Newton's method."""
    both = np.column_stack([x, np.ones_like(x)])
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(both @ w, -30, 30)))
        slope = both.T @ (weight * (y - p)) - ridge * w
        curve = (both * (weight * p * (1 - p))[:, None]).T @ both + ridge * np.eye(2)
        step = np.linalg.solve(curve, slope)
        w += step * min(1.0, 5.0 / max(1e-9, np.abs(step).max()))
    return float(w[0]), float(w[1])
