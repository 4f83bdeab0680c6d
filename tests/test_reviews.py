import pytest
from pyspark.sql import functions as F

from quarry.plans.reviews import (
    document_sentiment,
    label_sentences,
    score_sentences,
    sentiment_confusion,
)

# A made-up word list for the tests.
WORDS = [("good", 3), ("great", 3), ("fine", 1), ("bad", -3), ("awful", -4), ("poor", -2), ("table", 0)]


@pytest.fixture()
def lexicon(spark):
    return spark.createDataFrame(WORDS, "word string, score int")


@pytest.mark.parametrize(
    "probs,label",
    [([0, .2, .6, .2, 0], "NEUTRAL"), ([0, .25, .5, .25, 0], "POSITIVE"), ([.5, 0, 0, 0, .5], "NEGATIVE")],
)
def test_label_of_five_probabilities(spark, probs, label):
    df = spark.createDataFrame([([float(p) for p in probs],)], "p array<double>")
    assert df.select(label_sentences(F.col("p"))).first()[0] == label


def test_sentence_scores(spark, lexicon):
    docs = spark.createDataFrame([(1, "Good table. Bad and AWFUL! Nothing here?")], "line_id long, text string")
    rows = {r.position: (r.probs, r.label) for r in score_sentences(docs, "line_id", lexicon).collect()}
    assert rows[0] == ([0.0, 0.0, 0.5, 0.0, 0.5], "POSITIVE")
    assert rows[1] == ([1.0, 0.0, 0.0, 0.0, 0.0], "NEGATIVE")
    assert rows[2] == ([0.0, 0.0, 1.0, 0.0, 0.0], "NEUTRAL")


def test_majority_vote_rules(spark, lexicon):
    docs = spark.createDataFrame(
        [("Good day. Just a table. Another table.",), ("Good day. Bad day.",), ("Table. Table.",),
         ("Good day. Just a table. Another table.",), ("   ",)],
        "text string",
    )
    rows = {r.text: (r.n_sentences, r.sentiment) for r in document_sentiment(docs, lexicon).collect()}
    assert rows == {
        "Good day. Just a table. Another table.": (3, "POSITIVE"),
        "Good day. Bad day.": (2, "NEGATIVE"),
        "Table. Table.": (2, "NEGATIVE"),
    }


def _corpora(spark, positive, negative):
    rows = [("positive", t) for t in positive] + [("negative", t) for t in negative]
    return spark.createDataFrame(rows, "corpus string, text string")


def test_evaluation_all_right(spark, lexicon):
    docs = _corpora(spark, ["Good film.", "Great fun. Fine too.", "It was good!"],
                    ["Bad film.", "Awful. Poor acting.", "It was bad!"])
    r = sentiment_confusion(docs, lexicon).first()
    assert r.accuracy == pytest.approx(100.0) and r.n_docs == 6


def test_evaluation_one_pair_swapped(spark, lexicon):
    docs = _corpora(spark, ["Good film.", "Great fun. Fine too.", "It was bad!"],
                    ["Bad film.", "Awful. Poor acting.", "It was good!"])
    r = sentiment_confusion(docs, lexicon).first()
    assert r.accuracy == pytest.approx(100.0 * 4 / 6)
    assert r.pos_as_neg == pytest.approx(100 / 3) and r.neg_as_neg == pytest.approx(200 / 3)


def test_copies_collapse_within_a_corpus_not_across(spark, lexicon):
    docs = _corpora(spark, ["Good film.", "Good film."], ["Good film."])
    r = sentiment_confusion(docs, lexicon).first()
    assert r.n_docs == 2
