"""Fixity audit of web archives: compare hash trees of two replicas and descend to what differs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import materialize

RANGE = 1 << 18  # bytes of a file under one leaf of its tree
FANOUT = 16
LEVELS = 4  # levels of ranges; the highest covers a gigabyte per node

KEY = ["file", "node"]


def warc_records(pages: DataFrame, per_file: int = 1000, id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> DataFrame:
    """Lay pages out as WARC response records: ``file``, ``offset``, ``record_id`` and ``record`` (its bytes).

    Ranges of ``per_file`` ids share a file, in order of id.  Null URLs and
    bodies are empty.  Rows without an id go to files of their own by content.
    """
    body = F.encode(F.coalesce(F.col(body_col).cast("string"), F.lit("")), "UTF-8")
    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    number = F.col(id_col).cast("long")
    spare = F.concat(F.lit("unnumbered-"), F.substring(F.md5(F.concat(url, body.cast("string"))), 1, 4))
    file = F.coalesce(F.concat(F.lit("pages-"), F.lpad(F.floor(number / per_file).cast("string"), 9, "0")), spare)
    head = F.concat_ws("\r\n", F.lit("WARC/1.1\r\nWARC-Type: response"), F.concat(F.lit("WARC-Target-URI: "), url), F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")), F.lit("\r\n"))
    record = F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))
    laid = pages.select(F.concat(file, F.lit(".warc")).alias("file"), number.alias("record_id"), record.alias("record"))
    before = Window.partitionBy("file").orderBy("record_id", F.md5("record")).rowsBetween(Window.unboundedPreceding, -1)
    return laid.select("file", F.coalesce(F.sum(F.octet_length("record").cast("long")).over(before), F.lit(0)).alias("offset"), "record_id", "record")


def audit_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records that differ between two replicas, each given as ``file``, ``offset``, ``record_id`` and ``record``.

    Every record is hashed once.  Per file, digests of records are hashed by
    ranges of offsets, and those by ranges of ranges, up to a root.  Only below
    roots, then nodes, that differ are the next smaller ranges compared.
    Returns ``file``, ``offset``, ``record_id``, ``status`` (``changed``,
    ``missing`` from the second replica, or ``added`` to it) and both
    digests.  Records that stand at one offset are compared as a group, so a
    repeated record that one replica has less often is ``missing`` or
    ``added``.  Equal replicas, also empty ones, give no rows.  A null record is
    hashed as an empty one; rows without file or offset are not part of an archive and
    are left out.  Other columns are not read.
    """
    leaves = [materialize(_digests(replica), "record-digests") for replica in (first, second)]
    trees = [materialize(_tree(leaf), "hash-tree") for leaf in leaves]
    suspects = _differing(*[tree.where(F.col("level") == LEVELS - 1) for tree in trees])
    for level in range(LEVELS - 2, -1, -1):
        below = [_under(tree.where(F.col("level") == level), suspects, F.floor(F.col("node") / FANOUT)) for tree in trees]
        suspects = _differing(*below)
    a, b = (_under(leaf, suspects, F.floor(F.col("offset") / RANGE)).select("file", "offset", "record_id", "digest") for leaf in leaves)
    only_a, only_b = _without(a, b), _without(b, a)
    theirs = only_b.withColumnsRenamed({"record_id": "id_b", "digest": "digest_second"})
    joined = only_a.withColumnsRenamed({"record_id": "id_a", "digest": "digest_first"}).join(theirs, ["file", "offset", "place"], "full")
    status = F.when(F.col("digest_second").isNull(), "missing").when(F.col("digest_first").isNull(), "added").otherwise("changed")
    return joined.select("file", "offset", F.coalesce("id_a", "id_b").alias("record_id"), status.alias("status"), "digest_first", "digest_second")


def _without(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Records that ``others`` lacks, or has fewer times, numbered at each offset as ``place``."""
    same = ["file", "offset", "digest"]
    copy = F.row_number().over(Window.partitionBy(*same).orderBy("record_id"))
    left = rows.withColumn("copy", copy).join(others.withColumn("copy", copy).select(*same, "copy"), [*same, "copy"], "left_anti")
    return left.withColumn("place", F.row_number().over(Window.partitionBy("file", "offset").orderBy("digest", "copy"))).drop("copy")


def _digests(replica: DataFrame) -> DataFrame:
    digest = F.sha2(F.coalesce("record", F.lit(b"")), 256)
    return replica.where("file is not null and offset is not null").select("file", F.col("offset").cast("long").alias("offset"), "record_id", digest.alias("digest"))


def _tree(leaves: DataFrame) -> DataFrame:
    """Nodes of all levels: ``file``, ``level``, ``node`` (its range's number on that level) and ``digest``."""
    nodes = _hashed(leaves, F.floor(F.col("offset") / RANGE), F.col("offset")).withColumn("level", F.lit(0))
    levels = [nodes]
    for level in range(1, LEVELS):
        levels.append(_hashed(levels[-1], F.floor(F.col("node") / FANOUT), F.col("node")).withColumn("level", F.lit(level)))
    tree = levels[0]
    for level in levels[1:]:
        tree = tree.unionByName(level)
    return tree


def _hashed(rows: DataFrame, parent: Column, place: Column) -> DataFrame:
    """Hash the digests of each parent's children, with their places, in order.  A parent has few children: a range of bytes or of nodes."""
    child = F.struct(place.alias("place"), "digest")
    children = F.transform(F.sort_array(F.collect_list("child")), lambda c: F.concat_ws(":", c["place"].cast("string"), c["digest"]))
    return rows.select("file", parent.alias("node"), child.alias("child")).groupBy(*KEY).agg(F.sha2(F.array_join(children, "\n"), 256).alias("digest"))


def _differing(a: DataFrame, b: DataFrame) -> DataFrame:
    theirs = b.select(*KEY, F.col("digest").alias("other"))
    return a.select(*KEY, "digest").join(theirs, KEY, "full").where(~F.col("digest").eqNullSafe(F.col("other"))).select(*KEY)


def _under(rows: DataFrame, suspects: DataFrame, parent: Column) -> DataFrame:
    above = suspects.withColumnsRenamed({"file": "in_file", "node": "parent"})
    return rows.join(above, (F.col("file") == F.col("in_file")) & (parent == F.col("parent")), "left_semi")
