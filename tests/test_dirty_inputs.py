"""Made-up rows with carriage returns, long word lists and other dirt."""

import pytest
from pyspark.sql import functions as F

from quarry.functions.porter import _is_consonant
from quarry.plans.reviews import document_sentiment, error_rates, score_sentences
from quarry.plans.staff import parse_json_lines
from quarry.plans.tweets import classify_tweets


@pytest.fixture(scope="module")
def reviews(spark):
    rows = [("positive", "It is good. Very Good! So bad."), ("positive", "Nothing."), ("unscored", "bad"), ("positive", "")]
    return spark.createDataFrame(rows, "corpus string, text string")


def test_long_lexicon_gives_the_same_labels(spark, reviews):
    lexicon = spark.createDataFrame([("good", 3), ("bad", -3), ("very", 1)], "word string, score int")
    for job in (lambda limit: document_sentiment(reviews, lexicon, limit=limit), lambda limit: score_sentences(reviews, "text", lexicon, limit=limit)):
        assert sorted(job(100).collect()) == sorted(job(1).collect())
    many = lexicon.union(spark.range(25_000).select(F.concat(F.lit("word"), "id"), F.lit(1)))
    assert document_sentiment(reviews, many).count() == document_sentiment(reviews, lexicon).count()


def test_corpus_without_documents_has_a_row(spark, reviews):
    lexicon = spark.createDataFrame([("good", 3)], "word string, score int")
    found = {r.corpus: (r.n_docs, r.error_rate) for r in error_rates(reviews, lexicon).collect()}
    assert found["negative"] == (0, None) and found["positive"][0] == 2


def test_runs_of_y():
    word = "a" + "y" * 5000
    assert [_is_consonant(word, i) for i in (0, 1, 2, 5000)] == [False, True, False, False]
    assert [_is_consonant("yyy", i) for i in range(3)] == [True, False, True]


def test_json_lines_are_strict(spark):
    lines = ['{"EmployeeID": -5}', '{"EmployeeID": "-5"}', '{"EmployeeID": "12\\n"}', '{"EmployeeID": "12"}', "{'EmployeeID': 1}", '{"EmployeeID": 1} x', '{"EmployeeID": 1} {"EmployeeID": 2}', "[]"]
    table = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "path string, line_no int, line string")
    rows, quarantine = parse_json_lines(table)
    assert sorted((r.EmployeeID for r in rows.collect()), key=str) == [-5, 12, None, None]
    assert sorted(r.line_no for r in quarantine.collect()) == [4, 5, 6, 7]


def test_tweet_forest_takes_a_hundred_hours(spark):
    rows = [(str(i), f"{i % 100:02d}", "Mar", "Tue", ["good" if i % 2 else "bad"], "Pos" if i % 2 else "Neg", 0.0, 0.0) for i in range(600)]
    schema = "id string, hour string, month string, dayofweek string, words array<string>, sentiment string, pscore double, nscore double"
    assert classify_tweets(spark.createDataFrame(rows, schema), trees=3, min_doc_freq=1).first().n_test > 0
