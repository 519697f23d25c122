"""The corpus operators applied to whole tables: functions of the session and the folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import exact_dedup, language, mixing, near_dedup, nearest, packing, repeated_text, resampling, toxicity, url_filter, vector_codes

SEQUENCE_TOKENS = 4096
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _remainder(column: str, divisor: int) -> F.Column:
    return F.crc32(F.col(column).cast("string")) % divisor


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the labelled ones is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(_remainder("doc_id", 4) == 2, F.lit(False))
    model = language.fit_languages(docs.where(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep or block each page by its URL."""
    judged = url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labelled ones is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(_remainder("doc_id", 5) == 0, F.lit(False))
    lexicon = toxicity.fit_lexicon(docs, _table(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), lexicon)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens go in sequences of 4096."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer, SEQUENCE_TOKENS)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, the one with the largest id."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"), keep="largest")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies, by four-word shingles."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"), shingle=4)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times the corpus."""
    docs = _table(spark, data_dir, "documents")
    mixed = mixing.mix_sources(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "repeats")


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five percent of the documents, drawn so that their words are spread like those of the benchmark texts."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector as 16 one-byte codes, with its error, the error of its label and a digest of the codebooks."""
    coded, books = vector_codes.compress_vectors(_table(spark, data_dir, "embeddings"))
    summed = vector_codes.with_group_total(coded, "label", "error", "label_error")
    return summed.select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 50 bytes and more that an earlier one has."""
    left = repeated_text.remove_repeats(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
