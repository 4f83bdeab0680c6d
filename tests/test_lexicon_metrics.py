import pytest

from quarry.operators.lexicon import lexicon_scores, load_lexicon


def test_load_lexicon_rejects_duplicates_and_missing_scores(spark):
    raw = spark.createDataFrame(
        [("good", 3), ("bad", -3), ("bad", -2), ("meh", None), (" sad", -2), ("zero", 0)],
        "word string, score int",
    )
    lexicon, quarantine = load_lexicon(raw)
    assert sorted(tuple(r) for r in lexicon.collect()) == [(" sad", -2), ("good", 3), ("zero", 0)]
    reasons = sorted((r["word"], r["reason"]) for r in quarantine.collect())
    assert reasons == [("bad", "duplicate word"), ("bad", "duplicate word"), ("meh", "missing score")]


@pytest.mark.parametrize("limit", [20000, 0])
def test_lexicon_scores_inline_and_join_agree(spark, limit):
    lexicon = spark.createDataFrame([("good", 3), ("bad", -3), ("not good", -2), ("fine", 0)], "word string, score int")
    words = spark.createDataFrame(
        [(1, ["not", "good", "not good"]), (2, ["not", "good", "bad", "not good"]), (3, ["hello"]),
         (4, []), (5, ["fine", "good", "good"])],
        "k int, words array<string>",
    )
    rows = {r["k"]: (r["pscore"], r["nscore"]) for r in lexicon_scores(words, "words", lexicon, limit).collect()}
    assert rows == {1: (3.0, -2.0), 2: (3.0, -2.5), 3: (0.0, 0.0), 4: (0.0, 0.0), 5: (3.0, 0.0)}
