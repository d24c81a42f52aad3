"""Term, word and field extraction on hand-made rows, including odd ones."""

from pyspark.sql import functions as F

from termlog.functions.text import split_fields, strict_int, utf8_byte_sum, words
from termlog.operators import tfidf


def _terms(spark, text):
    df = spark.createDataFrame([("d", text)], "doc_id string, text string")
    return [r.term for r in tfidf.tokenize(df, keep=("doc_id",)).collect()]


def test_terms_are_ascii_runs_lowered_after_matching(spark):
    assert _terms(spark, "Don't re-use foo_bar 3.14") == ["don", "t", "re", "use", "foo_bar", "3", "14"]
    assert _terms(spark, "café Straße 한글") == ["caf", "stra", "e"]
    # Dotted capital I and the Kelvin sign are not ASCII letters, so they separate terms.
    assert _terms(spark, "İx Km") == ["x", "m"]
    assert _terms(spark, None) == []
    assert _terms(spark, "") == []


def test_words_keep_case_punctuation_and_vertical_tab(spark):
    df = spark.createDataFrame([('"AS as as,\x0bx　y\tz\f',)], "t string")
    assert df.select(words(F.col("t")).alias("w")).first().w == ['"AS', "as", "as,\x0bx　y", "z"]


def test_split_fields_follows_java_split(spark):
    rows = [(" a b\t",), ("",), ("   ",), ("a  b c",), ("\ta\x0bb\x0cc\r",)]
    df = spark.createDataFrame(rows, "l string")
    got = [r.f for r in df.select(split_fields(F.col("l")).alias("f")).collect()]
    assert got[0] == ["", "a", "b"]
    assert len(got[1]) < 3 and len(got[2]) < 3
    assert got[3] == ["a", "b", "c"]
    assert got[4] == ["", "a", "b", "c"]


def test_strict_int(spark):
    df = spark.createDataFrame([("+5",), ("5.0",), ("99999999999",), ("-2",), ("007",), (" 5",), ("",)], "x string")
    got = [r.i for r in df.select(strict_int(F.col("x")).alias("i")).collect()]
    assert got == [5, None, None, -2, 7, None, None]
    unsigned = [r.i for r in df.select(strict_int(F.col("x"), signed=False).alias("i")).collect()]
    assert unsigned == [None, None, None, None, 7, None, None]


def test_utf8_byte_sum(spark):
    df = spark.createDataFrame([("ab",), ("é",), ("",)], "s string")
    got = [r.n for r in df.select(utf8_byte_sum(F.col("s")).alias("n")).collect()]
    assert got == [97 + 98, 0xC3 + 0xA9, 0]
