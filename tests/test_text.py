"""Line-text expressions on small rows built here, including odd ones."""

from pyspark.sql import functions as F

from tidemark.functions.text import (
    extract_level,
    level_accepted,
    mentions_any,
    preview,
    request_target,
    split_target,
    stream_label,
    strip_line,
    token_at,
    tokenize,
)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_strip_line_removes_edge_whitespace_only(spark):
    assert _one(spark, strip_line("v"), " \t a  b \r\n") == "a  b"
    assert _one(spark, strip_line("v"), "") == ""
    assert _one(spark, strip_line("v"), None) is None


def test_tokenize_keeps_first_five_tokens(spark):
    assert _one(spark, tokenize(F.col("v")), "a  b\tc d e f g") == ["a", "b", "c", "d", "e"]
    assert _one(spark, tokenize(F.col("v")), "a b") == ["a", "b"]


def test_token_at_is_null_when_missing(spark):
    assert _one(spark, token_at(F.col("v"), 2), "2024-07-22 10:00:00 [INFO] x") == "[INFO]"
    assert _one(spark, token_at(F.col("v"), 2), "only two") is None


def test_extract_level_and_acceptance(spark):
    rows = [("2024-07-22 10:00:00 [INFO] p: m",), ("2024-07-22 10:00:00 [ERR] p: m",), ("short",), ("[x]",)]
    df = spark.createDataFrame(rows, "v string")
    level = extract_level(F.col("v"), 2)
    got = df.select(level.alias("l"), level_accepted(level, ["DEBUG", "INFO", "WARNING"]).alias("a")).collect()
    assert [(r.l, r.a) for r in got] == [("INFO", True), ("ERR", False), (None, False), (None, False)]
    # Position 0 works and an empty accept list takes every non-null level.
    assert _one(spark, extract_level(F.col("v"), 0), "[WARNING] x") == "WARNING"
    assert _one(spark, level_accepted(F.lit("X"), []), "x") is True


def test_mentions_any_plain_and_regex(spark):
    assert _one(spark, mentions_any(F.col("v"), ["INFO", "DEBUG"]), "ERROR see INFO page") is True
    assert _one(spark, mentions_any(F.col("v"), ["INFO"]), "info lower case") is False
    assert _one(spark, mentions_any(F.col("v"), [r"ERR(OR)?\b"]), "[ERR] x") is True
    assert _one(spark, mentions_any(F.col("v"), ["INFO"]), None) is None


def test_preview_cuts_long_text_to_101_characters(spark):
    long = "x" * 150
    assert _one(spark, preview("v"), long) == "x" * 98 + "..."
    assert len(_one(spark, preview("v"), long)) == 101
    assert _one(spark, preview("v"), "y" * 100) == "y" * 100
    assert _one(spark, preview("v"), "é" * 101) == "é" * 98 + "..."


def test_stream_label_takes_text_after_last_hyphen(spark):
    assert _one(spark, stream_label("v"), "stage-app-responses") == "responses"
    assert _one(spark, stream_label("v"), "requests") == "requests"


def test_split_request_target(spark):
    rows = [
        ('1.2.3.4 - - [x] "GET /shop?id=7&q=a HTTP/1.1" 200 1',),
        ('1.2.3.4 - - [x] "GET / HTTP/1.1" 200 1',),
        ('1.2.3.4 - - [x] "GET /a?b?c HTTP/1.1" 200 1',),
        ('1.2.3.4 - - [x] "-" 400 0',),
        ('1.2.3.4 - - [x] "\\x16\\x03\\x01" 400 0',),
    ]
    df = spark.createDataFrame(rows, "v string")
    page, param = split_target(request_target(F.col("v")))
    got = [(r.p, r.q) for r in df.select(page.alias("p"), param.alias("q")).collect()]
    assert got == [("shop", "id=7&q=a"), ("index", ""), ("a", "b?c"), (None, None), (None, None)]
