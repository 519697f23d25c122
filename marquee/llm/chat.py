"""Chat formatting: one training example per assistant turn, with everything before it as context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# A backslash goes after the first sign of every control string found in a text, and after every backslash.
# Control strings: <|im_start|> <|im_sep|> <|im_end|> <s> </s> [INST] [/INST] <<SYS>> <</SYS>>
_CONTROL = r"\\|<(?=\|im_(?:start|sep|end)\|>|/?s>|</?SYS>>)|\[(?=/?INST\])"


def escape(text: Column) -> Column:
    """Break up control strings; null becomes empty.  ``unescape`` restores the text exactly."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"({_CONTROL})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\<\[])\\", "$1")


def chat_examples(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Explode every assistant turn into an example that ends with it and trains on its text alone.

    A turn reads ``<|im_start|>role<|im_sep|>text<|im_end|>``, with control
    strings inside roles and texts escaped.  Returns ``conv_id``, ``example``
    (from 0), ``formatted``, ``loss_start`` and ``loss_length`` (the trainable
    span in code points) and ``last`` (whether it holds the whole
    conversation).  Turns after the last assistant turn, or all of a
    conversation without one, form a last example with nothing to train on.

    Turns go by ``turn``, null first, ties by role and text; repeated rows stay.  A null
    conversation id is a conversation of its own; null roles and texts count
    as empty.  A conversation is one training document and is put together in
    one task.  Other columns are not read.
    """
    rows = turns.select(
        F.col(conv_col).alias("conv_id"),
        F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text")).alias("t"),
    )
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    marked = F.transform(
        "turns",
        lambda t: F.struct(
            (t["role"] == "assistant").alias("reply"),
            F.concat(F.lit(START), escape(t["role"]), F.lit(BODY)).alias("head"),
            escape(t["text"]).alias("body"),
        ),
    )
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda n: F.get("turns", n - 1)["reply"] | (n == F.size("turns")))
    examples = grouped.select("conv_id", marked.alias("turns")).select("conv_id", "turns", F.posexplode(ends).alias("example", "length"))
    final = F.get("turns", F.col("length") - 1)
    whole = F.transform(F.slice("turns", 1, F.col("length")), lambda t: F.concat(t["head"], t["body"], F.lit(END)))
    reply_length = F.when(final["reply"], F.length(final["body"])).otherwise(0)
    return examples.select("conv_id", "example", F.array_join(whole, "").alias("formatted"), reply_length.alias("loss_length"), (F.col("length") == F.size("turns")).alias("last")).select(
        "conv_id", "example", "formatted", (F.length("formatted") - len(END) - F.col("loss_length")).alias("loss_start"), "loss_length", "last"
    )


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``text``, unescaped."""
    parts = F.filter(F.split(formatted, f"(?:^|\\Q{END}\\E)(?:\\Q{START}\\E|$)"), lambda p: p.contains(BODY))
    return F.transform(
        parts,
        lambda p: F.struct(
            unescape(F.substring_index(p, BODY, 1)).alias("role"),
            unescape(F.substring_index(p, BODY, -1)).alias("text"),
        ),
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold when read back: turns, trainable text and sizes."""
    trained = unescape(F.expr("substring(formatted, loss_start + 1, loss_length)"))
    turns = F.when(F.col("last"), parse_turns(F.col("formatted")))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = examples.select(
        "conv_id",
        F.length("formatted").alias("chars"),
        F.struct("example", trained.alias("text")).alias("reply"),
        F.size(turns).alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        "last",
    )
    grouped = read.groupBy("conv_id").agg(
        F.max(F.when(F.col("last"), F.col("n_turns"))).cast("long").alias("n_turns"),
        F.max(F.when(F.col("last"), F.col("turns_sha256"))).alias("turns_sha256"),
        F.array_join(F.transform(F.sort_array(F.collect_list("reply")), lambda r: r["text"]), "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
    return grouped.select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
