
from quarry.functions.text import (
    class_tokens,
    date_parts,
    sentences,
    stop_words_of_line,
    tweet_tokens,
    with_ngrams,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_tweet_tokens_follow_the_rules(spark):
    text = "@sam I can't  go :) http://x.io OK!"
    assert one(spark, tweet_tokens("v"), text) == ["cant", "go", "", "URL", "ok"]


def test_tweet_tokens_white_space_and_null(spark):
    assert one(spark, tweet_tokens("v"), " a\tbb\n\rcc  ") == ["bb", "cc"]
    assert one(spark, tweet_tokens("v"), None) == []
    assert one(spark, tweet_tokens("v"), "") == []


def test_tweet_tokens_lower_case_unicode_and_length_in_code_points(spark):
    assert one(spark, tweet_tokens("v"), "ÜBER é 😀x") == ["über", "😀x"]


def test_ngrams(spark):
    schema = "v array<string>"
    assert one(spark, with_ngrams("v", 2), ["a", "b", "c"], schema) == ["a", "b", "c", "a b", "b c"]
    assert one(spark, with_ngrams("v", 2), ["a"], schema) == ["a"]
    assert one(spark, with_ngrams("v", 2), [], schema) == []
    assert one(spark, with_ngrams("v", 2), ["go", ""], schema) == ["go", "", "go "]
    assert one(spark, with_ngrams("v", 1), ["a", "b"], schema) == ["a", "b"]


def test_date_parts(spark):
    df = spark.createDataFrame(
        [("Tue Mar 05 09:41:07 UTC 2024",), ("2024-03-05T09:41:07Z",), (None,)], "d string"
    )
    parts = date_parts("d")
    rows = df.select(parts["hour"], parts["dayofweek"], parts["month"]).collect()
    assert [tuple(r) for r in rows] == [("09", "Tue", "Mar"), ("09", "", ""), (None, None, None)]


def test_class_tokens(spark):
    assert one(spark, class_tokens("v"), "The 12mg dose... ok?!") == [
        "The", "12", "mg", "dose", "...", "ok", "?", "!",
    ]
    assert one(spark, class_tokens("v"), "﻿word\r\nnext") == ["﻿", "word", "next"]


def test_stop_word_lines(spark):
    assert one(spark, stop_words_of_line("v"), "﻿The\r") == ["the"]
    assert one(spark, stop_words_of_line("v"), "  of   AND \r") == ["of", "and"]
    assert one(spark, stop_words_of_line("v"), "  \r") == []


def test_sentences(spark):
    assert one(spark, sentences("v"), "It rained.  Still, we went!") == ["It rained .", "Still , we went !"]
    assert one(spark, sentences("v"), "Ask Dr. Lee!! Wait... ok") == ["Ask Dr .", "Lee !!", "Wait ...", "ok"]
    assert one(spark, sentences("v"), "\t ") == []
