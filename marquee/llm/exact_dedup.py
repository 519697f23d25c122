"""Exact duplicates: group by a 128-bit content hash and compare the bytes inside each group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT_DUPLICATES_SQL = """
select d.doc_id, g.keep_id, g.group_size, d.doc_id is not distinct from g.keep_id as kept,
       sha256(coalesce(d.text, '')) as text_sha256
from documents d
join (select coalesce(text, '') as text, {keep}(doc_id) as keep_id, count(*) as group_size
      from documents group by 1) g
  on coalesce(d.text, '') = g.text
"""


def exact_duplicates(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the copy that stays of its text.

    Texts are equal when every byte is; null counts as empty.  ``keep`` says
    whether the ``smallest`` or the ``largest`` id stays.  Returns ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.  Rows that
    repeat the id and text of the copy that stays are all marked kept, as
    nothing tells them apart; ``drop_exact_duplicates`` leaves one of them.  A null id
    stays only if the whole group has none.  Other columns are not read.
    """
    text = _text(text_col)
    hashed = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), _hash(text).alias("hash"), F.sha2(text, 256).alias("text_sha256"))
    # The text is part of the key, so Spark compares bytes within a hash; the digest then tells such texts apart.
    groups = hashed.groupBy("hash", "text_sha256", "text").agg(_kept_id("doc_id", keep).alias("keep_id"), F.count("*").alias("group_size"))
    rows = hashed.select("doc_id", "hash", "text_sha256")
    joined = rows.join(groups.drop("text"), ["hash", "text_sha256"])
    return joined.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one for each different text, with all their columns.

    Null and empty texts are one text.  Of rows with the same id and text an arbitrary one stays.
    """
    text = _text(text_col)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    pick = F.min_by if keep == "smallest" else F.max_by
    # Rows without an id come last in either order.
    rank = F.struct(F.col(id_col).isNull() if keep == "smallest" else F.col(id_col).isNotNull(), F.col(id_col))
    kept = docs.groupBy(_hash(text).alias("__hash"), text.alias("__text")).agg(pick(row, rank).alias("__row"))
    return kept.select("__row.*")


def _text(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def _hash(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _kept_id(name: str, keep: str) -> Column:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    return F.min(name) if keep == "smallest" else F.max(name)
