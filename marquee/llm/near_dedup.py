"""Near-duplicate groups: an LSH forest over MinHash signatures, confirmed on full shingle sets.

1. Every text becomes a set of word shingles and a MinHash signature.  Texts
   with equal sets form one class and go on as one representative.
2. The signature is arranged in several orders.  Each order sorts all
   representatives, and neighbours in it that share a long prefix are
   candidates.  Crowded regions ask for a longer prefix.
3. Candidates are gathered into families, whose full sets are compared; only
   pairs at or above the threshold link.  A family larger than a block is
   dealt into blocks twice, each time differently, which joins up most of it.
4. Links connect documents into groups.  Where a large family is still in
   several groups, all members outside its largest one are compared with the
   whole family, so that no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.hot_keys import join_facts
from marquee.llm.shingles import MinHasher, mix, shingle_set
from marquee.session import materialize

SIGNATURE = 128  # min-hashes per text
ORDERS = 64  # sorted signature orders
LENGTH = 8  # min-hashes in an order's sort key, one byte each
DEPTH = 7  # shared leading min-hashes that make neighbours candidates
CROWD = 1024  # from this many rows of the whole table with the same prefix on, a region asks for the whole key
BLOCK_DOCS, BLOCK_SHINGLES = 512, 1_000_000  # what one block of a family holds, about


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its near-duplicate group.

    Two documents link if ``100 * |A and B| >= percent * |A or B|`` over their
    distinct ``shingle``-word shingles; groups are what links connect.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest id of the
    group) and ``kept`` (whether the row's id is that one).

    Texts that are null or have no words have an empty set and stay alone.
    Rows without an id link with nothing, have no group and are kept.  Repeats
    of a row are in its group.  Ids should be unique: of different texts with
    one id, an arbitrary one is compared.  Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    signed = materialize(rows.select("doc_id", _signer(shingle)("text").alias("signed")).select("doc_id", "signed.*"), "signatures")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = materialize(signed.groupBy(*same_set).agg(F.min("doc_id").alias("class_id"), F.count("*").alias("size")), "equal-sets")
    alone = classes.where("n_shingles > 0").select(F.col("class_id").alias("doc_id"))
    unique = signed.select("doc_id", "n_shingles", "keys").join(alone, "doc_id", "left_semi")
    families = connected_components(_candidates(unique))
    groups = _groups(rows, signed.select("doc_id", "n_shingles"), families, shingle, percent).withColumnsRenamed({"node": "class_id", "component": "group_id"})
    group = F.when(F.col("n_shingles") > 0, F.coalesce("group_id", "class_id")).alias("group_id")
    grouped = materialize(classes.join(groups, "class_id", "left").select(*same_set, "size", group), "grouped-sets")
    result = join_facts(signed.select("doc_id", *same_set), grouped, same_set, signed.count())
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _signer(shingle: int) -> Callable:
    @F.pandas_udf("n_shingles long, set_a long, set_b long, keys array<long>")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hasher = MinHasher(SIGNATURE)
        draw = np.random.default_rng(11)
        orders = np.array([draw.permutation(SIGNATURE)[:LENGTH] for _ in range(ORDERS)])
        for texts in batches:
            sets = [shingle_set(text, shingle) for text in texts]
            sums = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)
            mixed = np.array([mix(s ^ np.uint64(0x5BF03635)).sum(dtype=np.uint64) for s in sets], np.uint64)
            keys = [hasher.signature(s)[orders].view(">i8").astype(np.int64).ravel() if len(s) else None for s in sets]
            yield pd.DataFrame({"n_shingles": [len(s) for s in sets], "set_a": sums.view(np.int64), "set_b": mixed.view(np.int64), "keys": keys})

    return sign


def _candidates(signed: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Pairs of neighbours, ``a`` and ``b``, that share a long prefix in some signature order.

    The depth adapts to the region: where ``crowd`` rows or more of the whole
    table share a prefix, neighbours must have the whole key in common.
    """
    keyed = signed.select("doc_id", F.posexplode("keys").alias("tree", "key"))
    order = ["tree", "key", "doc_id"]
    found = "kind string, a long, b long, tree int, key long, size long"
    scanned = materialize(keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_neighbours(crowd), found), "neighbours")
    # The first and last row of each partition, two per partition, join the partitions up.
    before = Window.orderBy("tree", "key", "a", "kind")
    ends = scanned.where("kind in ('first', 'last')").select(
        "kind", "a", "tree", "key", *(F.lag(c).over(before).alias(f"{c}_b") for c in ("kind", "a", "tree", "key"))
    )
    prefix = lambda key: F.shiftrightunsigned(key, 8 * (LENGTH - DEPTH))
    seams = ends.where((F.col("kind") == "first") & (F.col("kind_b") == "last") & (F.col("tree") == F.col("tree_b")) & (prefix("key") == prefix("key_b"))).select(
        F.when(F.col("key") == F.col("key_b"), "near").otherwise("perhaps").alias("kind"), "a", F.col("a_b").alias("b"), "tree", prefix("key").alias("key")
    )
    pairs = scanned.where("kind in ('near', 'perhaps')").select("kind", "a", "b", "tree", "key").unionByName(seams)
    crowded = scanned.where("kind = 'region'").groupBy("tree", "key").agg(F.sum("size").alias("size")).where(F.col("size") >= crowd)
    sparse = pairs.where("kind = 'perhaps'").join(crowded, ["tree", "key"], "left_anti")
    return pairs.where("kind = 'near'").select("a", "b").unionByName(sparse.select("a", "b"))


def _neighbours(crowd: int) -> Callable:
    """Scan sorted rows for neighbours that are ``near``, or ``perhaps`` so if their region is not crowded.

    A region within a batch is judged at once.  Those at its ends may go on
    elsewhere, so their sizes are given as ``region``, to be summed up.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = first = None
        for batch in batches:
            if not len(batch):
                continue
            first = batch.iloc[:1] if first is None else first
            own = 0 if last is None else 1  # where the batch's own rows begin
            rows = pd.concat([last, batch]) if own else batch
            last = batch.iloc[-1:]
            ids, trees = rows["doc_id"].to_numpy(), rows["tree"].to_numpy()
            keys = rows["key"].to_numpy().view(np.uint64)
            prefix = keys >> np.uint64(8 * (LENGTH - DEPTH))
            shared = (prefix[1:] == prefix[:-1]) & (trees[1:] == trees[:-1])
            region = np.concatenate([[0], np.cumsum(~shared)])
            sizes = np.bincount(region[own:])
            unsure = sizes >= crowd
            unsure[[region[own], region[-1]]] = True
            pair = shared & (ids[1:] != ids[:-1])
            near = pair & (~unsure[region[1:]] | (keys[1:] == keys[:-1]))
            yield pd.DataFrame({"kind": "near", "a": ids[1:][near], "b": ids[:-1][near], "tree": None, "key": None, "size": None})
            perhaps = np.flatnonzero(pair & ~near) + 1
            yield pd.DataFrame(
                {"kind": "perhaps", "a": ids[perhaps], "b": ids[perhaps - 1], "tree": trees[perhaps], "key": prefix[perhaps].view(np.int64), "size": None}
            )
            regions = np.flatnonzero(unsure)
            at = np.searchsorted(region, regions)
            yield pd.DataFrame({"kind": "region", "a": None, "b": None, "tree": trees[at], "key": prefix[at].view(np.int64), "size": sizes[regions]})
        if first is not None:
            ends = pd.concat([first, last])
            yield pd.DataFrame({"kind": ["first", "last"], "a": ends["doc_id"].to_numpy(), "b": None, "tree": ends["tree"].to_numpy(), "key": ends["key"].to_numpy(), "size": None})

    return scan


def _groups(rows: DataFrame, sizes: DataFrame, families: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Members of families, ``node``, with the smallest id that links of similar full sets lead to, ``component``."""
    families = families.select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    members = materialize(families.join(sizes.dropDuplicates(["doc_id"]), "doc_id"), "family-members")
    count = members.count()
    weights = members.groupBy("family").agg(F.count("*").alias("size"), _blocks(F.count("*"), F.sum("n_shingles")).alias("blocks"))
    # Small families share tasks: about a block's worth of documents each.
    bundle = F.expr(f"pmod(xxhash64(family), {count // BLOCK_DOCS + 2})")
    dealt = [F.xxhash64("family", F.lit(deal), F.pmod(F.xxhash64("doc_id", F.lit(deal)), "blocks")) for deal in (1, 2)]
    placed = materialize(join_facts(members, weights, ["family"], count), "placed-members")
    tasks = F.when(F.col("blocks") == 1, F.array(bundle)).otherwise(F.array(*dealt))
    # All texts are shuffled once; what comes later reads those of members only.
    texts = materialize(rows.join(placed.select("doc_id", "family", tasks.alias("tasks")).hint("merge"), "doc_id"), "member-texts")
    groups = connected_components(_links(texts, shingle, percent))
    apart = materialize(_apart(placed.where("blocks > 1"), groups), "members-apart")
    if apart.isEmpty():
        return groups
    between = _links(texts.select("doc_id", "text").join(apart.hint("merge"), "doc_id"), shingle, percent)
    return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(between))


def _blocks(docs: Column, shingles: Column) -> Column:
    return F.ceil(F.greatest(docs / BLOCK_DOCS, shingles / BLOCK_SHINGLES)).cast("int")


def _apart(large: DataFrame, groups: DataFrame) -> DataFrame:
    """Tasks that compare members outside their family's largest group with the whole family.

    Those members form the rows of a grid and all members its columns, a block
    each; every cell is a task.  Families in one group need none.
    """
    found = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    grouped = large.join(found, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
    parts = grouped.groupBy("family", "group").agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles"))
    main = F.max(F.struct("docs", "group", "shingles"))
    families = parts.groupBy("family").agg(
        F.sum("docs").alias("size"),
        main["group"].alias("main"),
        _blocks(F.sum("docs") - main["docs"], F.sum("shingles") - main["shingles"]).alias("grid_rows"),
    )
    split = join_facts(grouped, families.where("grid_rows > 0"), ["family"], large.count())
    row, column = F.pmod(F.xxhash64("doc_id", F.lit(3)), "grid_rows"), F.pmod(F.xxhash64("doc_id", F.lit(4)), "blocks")
    cells = lambda count, cell: F.transform(F.sequence(F.lit(0), F.col(count) - 1), cell)
    in_column = cells("grid_rows", lambda r: F.xxhash64("family", r.cast("long"), column))
    in_row = F.when(F.col("group") != F.col("main"), cells("blocks", lambda c: F.xxhash64("family", row, c.cast("long"))))
    return split.select("doc_id", "family", F.array_union(in_column, F.coalesce(in_row, F.array().cast("array<bigint>"))).alias("tasks"))


def _links(members: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links ``a``-``b`` between ``members`` of a family that share one of their ``tasks`` and have similar full sets."""
    texts = members.select(F.explode("tasks").alias("task"), "family", "doc_id", "text")

    def compare(batch: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, family in batch.drop_duplicates(["family", "doc_id"]).groupby("family"):
            ids = family["doc_id"].to_numpy()
            found.append(linked(ids, [shingle_set(text, shingle) for text in family["text"]], percent))
        return pd.concat(found) if found else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    return texts.groupBy("task").applyInPandas(compare, "a long, b long")


def linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> pd.DataFrame:
    """Every document that has a similar one, ``a``, with the first of those it is connected to, ``b``."""
    shared = overlaps(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    similar = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    pairs = []
    left = np.ones(len(ids), bool)
    for start in range(len(ids)):
        if not left[start]:
            continue
        left[start] = False
        frontier = np.array([start])
        while len(frontier):
            frontier = np.flatnonzero(similar[frontier].any(axis=0) & left)
            left[frontier] = False
            pairs += [(ids[k], ids[start]) for k in frontier]
    return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")


def overlaps(sets: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """Sizes of all pairwise intersections, as products of membership matrices of at most ``columns`` shingles."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1
    column = np.cumsum(common) - 1
    keep = common[value]
    owner, value = owner[keep], column[value[keep]]
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    total = np.zeros((len(sets), len(sets)), np.int64)
    for at in range(0, int(common.sum()), columns):
        lo, hi = np.searchsorted(value, [at, at + columns])
        part = np.zeros((len(sets), columns), np.float32)
        part[owner[lo:hi], value[lo:hi] - at] = 1
        total += (part @ part.T).astype(np.int64)
    return total
