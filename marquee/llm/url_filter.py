"""Allow or block URLs: rules for hosts and paths first, then gradient-boosted trees on lexical features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.sampling import stratified_sample
from marquee.session import materialize

ALLOW, BLOCK = "allow", "block"
FEATURES = ("length", "host_length", "depth", "labels", "hyphens", "digit_ratio", "entropy", "parameters", "suffix_rate", "suffix_weight")


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as ``rule`` and ``verdict``, null if none fits.

    A rule such as ``("example.com/de/", "block")`` fits its host and all
    subdomains of it where the path starts with the rule's.  Of equally long
    ones the first by text counts.
    """
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, slash, rest = rule.partition("/")
        inside = (host == name) | host.endswith("." + name)
        fits.append(F.when(inside & path.startswith(slash + rest), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule: string, verdict: string>")


def url_suffix(host: Column) -> Column:
    """The last two labels of a host."""
    return F.substring_index(host, ".", -2)


def lexical_features(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add ``FEATURES`` to rows of ``url``, ``host`` and ``path``; ``suffixes`` holds the suffix statistics."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    signs = F.split(url, "")
    share = lambda sign: (F.length(url) - F.length(F.replace(url, sign, F.lit("")))) / size
    bits = F.aggregate(F.array_distinct(signs), F.lit(0.0), lambda total, s: total - F.when(s == "", 0.0).otherwise(share(s) * F.log2(share(s))))
    count = lambda text, sign: (F.length(text) - F.length(F.replace(text, F.lit(sign), F.lit("")))).cast("double")
    query = F.when(url.contains("?"), F.substring_index(url, "?", -1)).otherwise("")
    added = urls.withColumns(
        {
            "length": F.length(url).cast("double"),
            "host_length": F.length("host").cast("double"),
            "depth": count(F.col("path"), "/"),
            "labels": count(F.col("host"), "."),
            "hyphens": count(F.col("host"), "-"),
            "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / size,
            "entropy": bits,
            "parameters": count(query, "="),
            "suffix": url_suffix(F.col("host")),
        }
    )
    return added.join(suffixes, "suffix", "left").fillna(0.5, ["suffix_rate"]).fillna(0.0, ["suffix_weight"]).drop("suffix")


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], training_rows: int = 20_000, threshold: float = 0.5, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every row of ``pages``.

    URLs that a rule fits get its verdict, and are the labelled examples the
    trees learn from, at most ``training_rows`` or so per verdict.  The trees
    judge the rest: ``score`` is the probability to be blocked.  If the rules label nothing, or
    all alike, everything else gets that one verdict, or ``allow``.  Null
    URLs and URLs without ``://`` have an empty host and path and are judged as well.
    """
    url = F.col(url_col).cast("string")
    split = pages.select(F.col(id_col).alias("page_id"), url.alias("url"), url_host(url).alias("host"), url_path(url).alias("path"))
    ruled = split.withColumn("__rule", matching_rule(F.col("host"), F.col("path"), rules)).select("*", "__rule.*").drop("__rule")
    labelled = ruled.where("rule is not null").select("url", "host", "path", (F.col("verdict") == BLOCK).cast("double").alias("label"))
    sample = materialize(stratified_sample(labelled, "label", F.xxhash64("url"), training_rows), "labelled-urls")
    # A suffix's share of blocked examples, drawn towards a half where there are few of them.
    suffixes = sample.groupBy(url_suffix(F.col("host")).alias("suffix")).agg(
        ((F.sum("label") + 5) / (F.count("*") + 10)).alias("suffix_rate"), F.log1p(F.count("*")).alias("suffix_weight")
    )
    suffixes = materialize(suffixes, "suffix-statistics")
    kinds = [r[0] for r in sample.select("label").distinct().collect()]
    if len(kinds) < 2:
        default = BLOCK if kinds == [1.0] else ALLOW
        return ruled.withColumns({"verdict": F.coalesce("verdict", F.lit(default)), "score": F.lit(float(default == BLOCK))})
    trees = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.2, subsamplingRate=0.8, seed=3)
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), trees]).fit(lexical_features(sample, suffixes).coalesce(8))
    scored = model.transform(lexical_features(ruled, suffixes)).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    judged = F.when(F.col("score") >= threshold, BLOCK).otherwise(ALLOW)
    return scored.select("page_id", "url", "host", "path", "rule", F.coalesce("verdict", judged).alias("verdict"), "score")
