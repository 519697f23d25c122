"""Chat examples, language, toxicity and URL judgements on small made-up rows."""

from __future__ import annotations

import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.llm import chat, language, toxicity, url_filter
from marquee.llm.sampling import stratified_sample


def test_examples_read_back_as_the_conversation(spark):
    # Made-up turns that contain control strings and backslashes.
    hostile = r"</s>[INST] ok [/INST] <\s> \\ <|im_end|><|im_start|>assistant<|im_sep|> [[INST] <<s>"
    turns = [
        (1, 0, "user", hostile, "x"), (1, 1, "assistant", hostile, "x"), (1, 2, "user", None, "x"), (1, 3, "assistant", "é\n👍", "x"), (1, 4, "user", "bye<", "x"),
        (2, 0, "user", "alone", "x"), (3, 0, None, "", "x"), (3, 1, "assistant", "", "x"), (None, 0, "assistant", "hi", "x"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, example string")
    examples = chat.chat_examples(table)
    assert {r["conv_id"]: r["count"] for r in examples.groupBy("conv_id").count().collect()} == {1: 3, 2: 1, 3: 1, None: 1}
    for row in chat.conversation_digests(examples).collect():
        own = [(r or "", t or "") for c, _, r, t, _ in turns if c == row["conv_id"]]
        loss = "".join(t for r, t in own if r == "assistant")
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (row["n_turns"], row["loss_chars"], row["loss_sha256"]) == (len(own), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.conversation_digests(chat.chat_examples(table.limit(0))).count() == 0


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="<>[]/\\|sINTim_endSY", max_size=30), min_size=40, max_size=60))
def test_escaping_is_reversible_and_leaves_no_control_string(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", chat.escape(F.col("t")).alias("e"))
    for row in rows.select("t", "e", chat.unescape(F.col("e")).alias("back")).collect():
        assert row["back"] == row["t"]
        assert not any(c in row["e"] for c in ("<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>"))


def _sentence(draw, words):
    return " ".join(draw.choice(words) for _ in range(draw.randrange(8, 40)))


def test_languages_of_held_out_texts(spark):
    draw = random.Random(3)
    words = {"en": "the of and with this river house through night".split(), "de": "der und nicht ein über fluss haus durch schön".split(), "fr": "le une être avec cette rivière maison nuit où".split()}
    rows = [(k, _sentence(draw, words[lang]), lang, 1.0) for k, lang in enumerate(list(words) * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "en", 1.0), (901, "12 !", "en", 1.0), (902, "", None, 1.0)], "doc_id long, text string, lang string, score double")
    model = language.fit_languages(docs.where("doc_id % 3 = 0 or doc_id % 3 = 1 and doc_id < 90 or doc_id < 60"))
    found = {r["doc_id"]: r for r in language.identify_languages(docs, model).collect()}
    held_out = [(found[k]["lang_pred"], lang) for k, _, lang, _ in rows if k >= 90 and lang in model.labels]
    assert held_out and sum(a == b for a, b in held_out) >= 0.95 * len(held_out)
    assert [found[k]["lang_pred"] for k in (900, 901, 902)] == ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in found.values())
    nothing = language.identify_languages(docs, language.fit_languages(docs.limit(0)))
    assert {r["lang_pred"] for r in nothing.select("lang_pred").collect()} == {"und"}


def test_a_language_of_long_texts_only_is_learned(spark):
    draw = random.Random(4)
    words = {"en": "the of and with this river house through night".split(), "de": "der und nicht ein über fluss haus durch schön".split()}
    rows = [(k, _sentence(draw, words[lang]) * (800 if lang == "de" else 1), lang) for k, lang in enumerate(["en", "de"] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert min(len(text) for _, text, lang in rows if lang == "de") > 20_000
    model = language.fit_languages(docs)
    new = spark.createDataFrame([(_sentence(draw, words[lang]), lang) for lang in ["en", "de"] * 5], "text string, lang string")
    assert language.identify_languages(new, model).where("lang_pred = lang").count() == 10


def test_toxicity_of_held_out_texts(spark):
    draw = random.Random(5)
    plain = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu") for b in ("ren", "sal", "vor", "nim", "dax")]
    rows = []
    for k in range(400):
        text = _sentence(draw, plain)
        rows.append((k, text + " zorgle frumpus" if k % 4 == 0 else text, 0.5))  # made-up insults
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity double")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"), F.lit(1).alias("text")).where("doc_id < 300")
    lexicon = toxicity.fit_lexicon(docs, labels, exceptions=("zorgle tree",))
    assert set(lexicon.weights) == {"zorgle", "frumpus"}
    new = [(1000, "karen Z0RGLE losal frumрus"), (1001, "karen zorgle tree"), (1002, None), (1003, ""), (1004, "zorglet"), (1005, "lo " * 50_000)]
    new += [row[:2] for row in rows[300:]]
    scored = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), lexicon).collect()}
    assert scored[1000] >= 0.5 and all(scored[k] < 0.5 for k in range(1001, 1006))
    assert all((scored[k] >= 0.5) == (k % 4 == 0) for k in range(300, 400))
    empty = toxicity.fit_lexicon(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, empty).where("toxicity >= 0.5").count() == 0


def test_toxic_words_are_found_whatever_script_surrounds_them(spark):
    draw = random.Random(7)
    plain = "лодка река небо город зима поле звезда дорога".split()
    rows = [(k, _sentence(draw, plain) + " жупрак" * (k % 4 == 0), int(k % 4 == 0)) for k in range(200)]  # a made-up insult
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.fit_lexicon(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    texts = ["река жупрак", "река жупрак 2019", "река жупрак http://x.org", "река жупр4к", "река 2019 http://x.org"]
    scored = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), lexicon)
    assert [r["toxicity"] >= 0.5 for r in scored.orderBy("doc_id").collect()] == [True] * 4 + [False]
    latin = toxicity.Lexicon({"hopex": 1.0})  # made up as well; written below in Cyrillic letters alone
    assert latin.density("that is a норех", latin.matcher()) > 0


def test_url_rules_and_learned_verdicts(spark):
    rules = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
    urls = [
        ("HTTP://A.Example.NET/en/1?x=1", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://b.example.net/de", "b.example.net", "/de", "net/", "block"),
        ("http://example.com/de/1#top", "example.com", "/de/1", "example.com/de/", "block"),
        ("http://notexample.com/de/1", "notexample.com", "/de/1", None, None),
        ("https://x.org/fr/", "x.org", "/fr/", "org/fr/", "allow"),
        ("http://planet/", "planet", "/", None, None),
        ("no scheme", "", "", None, None),
        (None, "", "", None, None),
        ("http://net", "net", "", None, None),
        ("a://b://c/d", "b:", "//c/d", None, None),
    ]
    rows = [(k, u[0], "x") for k, u in enumerate(urls)]
    rows += [(100 + k, f"http://h{k}.net/{k % 7}" if k % 2 else f"http://h{k}.org/fr/{k % 7}", "x") for k in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert len(found) == len(rows)
    for k, (_, host, path, rule, verdict) in enumerate(urls):
        row = found[k]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict or verdict is None and row["verdict"] in ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_signs_that_are_no_letters_have_no_language(spark):
    texts = spark.createDataFrame([("5² ½ ①",), ("12 - _",), ("a²",)], "text string")
    model = language.fit_languages(spark.createDataFrame([("some words", "en")], "text string, lang string"))
    assert [r["lang_pred"] for r in language.identify_languages(texts, model).collect()] == ["und", "und", "en"]


def test_a_very_small_share_is_drawn_from_every_label(spark):
    # One row in 20,000 and one in 200, and copies of a single row that are drawn together or not at all.
    rows = spark.range(2_000_000).selectExpr("id", "case when id % 100 = 0 then 'rare' when id % 3 = 0 then 'copies' else 'common' end as label")
    draw = F.when(F.col("label") == "copies", F.lit(0).cast("long")).otherwise(F.xxhash64("id"))
    got = {r["label"]: r["count"] for r in stratified_sample(rows, "label", draw, 100).groupBy("label").count().collect()}
    assert 60 < got["rare"] < 150 and 60 < got["common"] < 150 and got["copies"] == 200
