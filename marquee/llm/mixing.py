"""Mix sources to target weights without repeating any source more often than allowed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import materialize

SLICES = 4096  # equal shares of hash space that a source is cut into; the last repetition takes some of them

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: Sequence[float], source_col: str = "source") -> DataFrame:
    """``source`` and ``weight``: the distinct sources by code point, null last, take ``weights`` in turn."""
    distinct = sources.select(F.col(source_col).alias("source")).distinct()
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return distinct.select("source", F.get(cycle, position % len(weights)).alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", source_col: str = "source", **options) -> DataFrame:
    """How often each row of ``docs`` goes into the mix, by the rules of ``with_repeats``.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target``, ``repeats`` and ``taken`` (``size * repeats``).
    """
    planned = with_repeats(docs, weights, id_col=id_col, source_col=source_col, **options)
    return planned.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), "__mix.*", (F.col("__mix.size") * F.col("__mix.repeats")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` with all their columns, each as often as the mix takes it."""
    planned = with_repeats(docs, weights, **options).where("__mix.repeats > 0")
    return planned.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__mix.repeats"))).drop("__mix", "__copy")


def with_repeats(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add ``__mix`` to ``docs``: ``size``, ``source_size``, ``target`` and ``repeats`` in a mix of ``total_share`` times all words.

    ``weights`` gives ``source`` and ``weight`` once per source; a source not
    listed weighs 0.  A source's target is its weighted share, at most
    ``max_epochs`` times its size; the excess goes to the others by weight until
    none is above.  Every document is repeated as often as whole repetitions
    of its source fit into the target.  For the rest, documents are taken in
    an order drawn from ``seed``, their id and text, until the target is
    nearest: within one document, or one of 4096 slices of the source.

    Null texts have no words; null is a source of its own.  The result depends
    on the rows alone, so reruns agree.
    """
    size = word_count(F.col(text_col).cast("string"))
    draw = F.expr(f"pmod(xxhash64({seed}, `{id_col}`, `{text_col}`), {SLICES})").cast("int")
    slices = docs.select(F.col(source_col).alias("source"), draw.alias("slice"), size.alias("size")).groupBy("source", "slice").agg(F.sum("size").alias("size"))
    # Stored, the plan has a size that Spark knows, and goes to every executor only if it is small.
    plan = materialize(_plan(materialize(slices, "source-slices"), weights, total_share, max_epochs), "source-plan")
    repeats = F.floor("__plan.epochs").cast("int") + F.when(draw < F.col("__plan.cut"), 1).otherwise(0)
    planned = docs.join(plan.select(F.struct("*").alias("__plan")), F.col(source_col).eqNullSafe(F.col("__plan.source")))
    return planned.withColumn("__mix", F.struct(size.alias("size"), F.col("__plan.source_size"), F.col("__plan.target"), repeats.alias("repeats"))).drop("__plan")


def water_fill(sources: DataFrame, total: Column, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of ``source_size`` and ``weight``: ``total`` shared by weight, each at most its cap.

    Clamping and resharing until nothing is above its cap ends at one common
    level: sources whose cap per weight lies below it get their cap, the
    others the level times their weight.  Sorting by cap per weight finds it in one pass
    over the sources.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    ratio = F.when(F.col("weight") > 0, cap / F.col("weight"))
    before = Window.orderBy(F.col("ratio").asc_nulls_last(), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    capped = F.coalesce(F.sum(F.when(F.col("weight") > 0, F.col("cap"))).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = sources.withColumn("cap", cap).withColumn("ratio", ratio).withColumn("level", F.when(F.col("weight") > 0, (total - capped) / weight_left))
    # The first source that need not be clamped sets the level for all after it.
    level = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level"))).over(everything)["level"]
    target = F.when(F.col("weight") > 0, F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap")))).otherwise(0.0)
    return levels.withColumn("target", target).drop("cap", "ratio", "level")


def _plan(slices: DataFrame, weights: DataFrame, total_share: float, max_epochs: float) -> DataFrame:
    """Per source its size, target, repetitions (``epochs``) and the slice below which documents get one more."""
    sizes = slices.groupBy("source").agg(F.sum("size").alias("source_size"))
    listed = weights.select(F.col("source").alias("listed"), F.col("weight").cast("double").alias("weight"))
    weighted = sizes.join(listed, F.col("source").eqNullSafe(F.col("listed")), "left").drop("listed").fillna(0.0, ["weight"])
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(total_share))
    filled = water_fill(weighted.withColumn("total", total), F.col("total"), max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = filled.withColumn("epochs", epochs).withColumn("rest", (F.col("epochs") - F.floor("epochs")) * F.col("source_size"))
    # Of all cuts between slices, the one whose documents come nearest to what whole repetitions leave over.
    upto = Window.partitionBy("source").orderBy("slice")
    sums = slices.select("source", (F.col("slice") + 1).alias("cut"), F.sum("size").over(upto).alias("words"))
    cuts = sums.unionByName(sizes.select("source", F.lit(0).alias("cut"), F.lit(0).cast("long").alias("words"))).withColumnRenamed("source", "cut_source")
    near = targets.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")))
    best = F.min_by("cut", F.struct(F.abs(F.col("words") - F.col("rest")), F.col("cut")))
    return near.groupBy("source", "source_size", "target", "epochs").agg(best.alias("cut"))
