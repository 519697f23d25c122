"""Property tests: the line parsers and number parsing agree with independent Python definitions.

Each example is a batch of generated inputs evaluated in one Spark job.
"""

from __future__ import annotations

import csv
import io
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions.fields import plain_fields, quoted_fields
from marquee.functions.numbers import lenient_int
from marquee.operators import cleaning

FIELD_TEXT = st.text(alphabet=st.sampled_from(list('ab ,"x1-:')), max_size=8)
RUNS = settings(max_examples=8, deadline=None)


def _java_split(line: str) -> list[str]:
    """String.split(",") semantics: trailing empty fields removed; the empty line is one field."""
    if line == "":
        return [""]
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@RUNS
@given(st.lists(st.lists(FIELD_TEXT, min_size=1, max_size=6), min_size=1, max_size=40), st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
def test_quoted_fields_round_trip_csv(spark, rows, quoting):
    lines = []
    for fields in rows:
        buf = io.StringIO()
        csv.writer(buf, quoting=quoting, lineterminator="").writerow(fields)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", quoted_fields("line").alias("f")).collect()}
    for i, fields in enumerate(rows):
        expected = fields if lines[i] != "" else [""]
        assert got[i] == expected, (lines[i], got[i], fields)


@RUNS
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab,\" ")), max_size=12), min_size=1, max_size=60))
def test_plain_fields_follow_java_split(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", plain_fields("line").alias("f")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == _java_split(line), line


NUMBER_TEXT = st.one_of(
    st.from_regex(r"\A ?[+-]?[0-9]{1,12}(\.[0-9]{0,6})? ?\Z"),
    st.from_regex(r"\A[+-]?\.[0-9]{1,4}\Z"),
    st.text(alphabet=st.sampled_from(list("0123456789.eE+- amin")), max_size=8),
)


def _expected_int(text: str):
    t = text.strip(" ")
    import re

    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    try:
        value = int(Decimal(t))
    except (InvalidOperation, ValueError, OverflowError):
        return None
    return value if -(2**31) <= value < 2**31 else None


@RUNS
@given(st.lists(NUMBER_TEXT, min_size=1, max_size=80))
def test_lenient_int_truncates_decimal_text(spark, texts):
    texts = [t for t in texts if "e" not in t.lower() or len(t) < 6]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", lenient_int("t").alias("v")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _expected_int(t), t


@RUNS
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", None]), st.one_of(st.none(), st.integers(-3, 3)), st.sampled_from(["a", "b", None])), min_size=1, max_size=60))
def test_dedupe_is_idempotent_and_keyed(spark, rows):
    df = spark.createDataFrame(rows, "k string, g int, t string")
    once = cleaning.dedupe_by_key(df, ["k"], [("g", "desc"), "t"])
    twice = cleaning.dedupe_by_key(once, ["k"], [("g", "desc"), "t"])
    first = sorted(map(tuple, once.collect()), key=str)
    assert first == sorted(map(tuple, twice.collect()), key=str)
    assert len(first) == len({r[0] for r in rows})
    assert once.groupBy("k").agg(F.count(F.lit(1)).alias("n")).where("n > 1").count() == 0
