"""Source mixes against clamping step by step, and packed sequences against the tokenizer library."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from marquee.llm.mixing import cyclic_weights, mix_sources, mixed_documents
from marquee.llm.packing import WordEncoder, fill_sequences, pack_documents

SCHEMA = "doc_id long, text string, source string, size string, length string"


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _clamped(sizes, weights, total, most):
    """Share by weight, clamp what is above its cap, and share the excess again until nothing is."""
    target, free = {}, dict(weights)
    while free:
        level = (total - sum(target.values())) / sum(free.values())
        above = [s for s in free if level * free[s] > most * sizes[s]]
        if not above:
            return target | {s: level * w for s, w in free.items()}
        for s in above:
            target[s] = most * sizes[s]
            del free[s]
    return target


def _corpus(spark, sources=7, rows=900):
    draw = random.Random(2)
    names = [None, *(f"s{k}" for k in range(sources - 1))]
    data = [(k, " ".join("w" for _ in range(draw.randrange(0, 60))), names[min(sources - 1, int(draw.expovariate(0.7)))], "x", "y") for k in range(rows)]
    return spark.createDataFrame([*data, (rows, None, "s0", None, None)], SCHEMA)


@pytest.mark.parametrize("share", [0.4, 1.5, 1.95])
def test_targets_are_those_of_clamping_step_by_step(spark, share):
    docs = _corpus(spark)
    rows = mix_sources(docs, cyclic_weights(docs, (5, 2, 1)), total_share=share).toPandas()
    rows["source"] = rows["source"].fillna("~")
    sizes = rows.groupby("source")["size"].sum().to_dict()
    wanted = _clamped(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(sizes))}, share * sum(sizes.values()), 2.0)
    for source, part in rows.groupby("source"):
        assert part["target"].iloc[0] == pytest.approx(wanted[source])
        assert part["source_size"].iloc[0] == sizes[source]
        assert abs(part["taken"].sum() - wanted[source]) <= 60
    assert (rows["taken"] <= 2 * rows["size"]).all()


def test_mixed_rows_keep_their_columns_and_reruns_agree(spark):
    docs = _corpus(spark)
    weights = cyclic_weights(docs, (5, 2, 1))
    mixed = mixed_documents(docs, weights)
    assert mixed.columns == docs.columns
    repeats = {r["doc_id"]: r["repeats"] for r in mix_sources(docs.repartition(5), weights).collect() if r["repeats"]}
    assert {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == repeats
    assert mixed_documents(docs.limit(0), weights).count() == 0


def test_word_encoder_gives_the_library_s_ids(tokenizer):
    encode = WordEncoder(tokenizer)
    texts = ["it's I'LL 5x² x３ Ça e\u0301 ΑΣ <|endoftext|>a b\x1cc\x85d İi ﬁ ß 中文字 عربي 👍🏽 a_b", " x\u3000y\ufeffz\n\n", "can't’s 'S", "", "-- ... !?", "a" * 3000, "a\u08ce\u033b b\u0323\u0307 \u0307\u0323"]
    for text in texts:
        assert np.frombuffer(encode(text), "<u4").tolist() == encode._tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(6))
def test_sequences_use_every_piece_once_and_are_nearly_full(seed):
    draw = random.Random(seed)
    counts = {draw.randint(1, 100): draw.randint(1, 50) for _ in range(draw.randint(0, 40))}
    used: dict[int, int] = {}
    for lengths, times in fill_sequences(counts, 100):
        assert sum(lengths) <= 100
        for n in lengths:
            used[n] = used.get(n, 0) + times
    assert used == counts


def test_packed_pieces_read_back_as_the_documents(spark, tokenizer):
    draw = random.Random(1)
    texts = {k: " ".join(draw.choice("red green blue 12 don't".split()) for _ in range(draw.randrange(0, 90))) for k in range(80)}
    docs = spark.createDataFrame([(k, t, "s", None, None) for k, t in texts.items()] + [(99, None, "s", None, None)], SCHEMA)
    rows = pack_documents(docs, tokenizer, capacity=32).toPandas()
    encode = WordEncoder(tokenizer)
    for doc_id, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = encode(texts.get(doc_id, "")) + b"\1\0\0\0"
        assert [zlib.crc32(ids[4 * s : 4 * (s + n)]) for s, n in zip(pieces["start"], pieces["length"], strict=True)] == pieces["ids_crc32"].tolist()
        assert pieces["length"].sum() * 4 == len(ids) and (pieces["length"].iloc[:-1] == 32).all()
    for _, packed in rows.sort_values("offset").groupby("sequence_id"):
        assert packed["offset"].tolist() == [0, *packed["length"].cumsum().tolist()[:-1]] and packed["length"].sum() <= 32
    assert rows["sequence_id"].nunique() <= 1.02 * rows["length"].sum() / 32 + 1
    assert pack_documents(docs.limit(0), tokenizer).count() == 0
