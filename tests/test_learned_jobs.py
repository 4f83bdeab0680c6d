"""Jobs that learn from their input, on small made-up rows."""

import math
import random

from quarry.operators.abbreviations import abbreviations, split_sentences_learned
from quarry.plans.review_model import judge_by_sentences


def test_abbreviations_are_learned_and_end_no_sentence(spark):
    texts = ["Dr. Smith left. We stayed!", "See Dr.. Then go, e.g. home.", "dr. a DR. b", "e.g. x e.g. y e.g. z e.g.", "", " ?", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    assert {r.word for r in abbreviations(docs, min_count=4).collect()} == {"dr", "e.g"}
    assert abbreviations(docs, min_count=6).count() == 0
    texts[2] = "dr. a DR. b dr. c"
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = {(r.id, r.position): r.sentence for r in split_sentences_learned(docs, "id").collect()}
    assert found == {
        (0, 0): "Dr . Smith left .", (0, 1): "We stayed !", (1, 0): "See Dr ..", (1, 1): "Then go , e . g . home .",
        (2, 0): "dr . a DR . b dr . c", (3, 0): "e . g . x e . g . y e . g . z e . g .", (5, 0): "?",
    }


def test_sentence_model_understands_negation(spark, tmp_path):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        good, negated = rng.random() < 0.5, rng.random() < 0.5
        words = ["fine", "lovely"] if good != negated else ["dull", "awful"]
        said = [f"The {rng.choice(['plot', 'food', 'room'])} was {'not ' * negated}{rng.choice(words)} {rng.randrange(99)}." for _ in range(3)]
        rows.append((i, "positive" if good else "negative", " ".join(said)))
    reviews = spark.createDataFrame([*rows, (600, "positive", ""), (601, None, None)], "line_id long, corpus string, text string")
    found = {r.line_id: r for r in judge_by_sentences(reviews, str(tmp_path / "model")).collect()}
    assert len(found) == 602 and (tmp_path / "model").exists()
    assert (found[600].n_sentences, found[600].sentiment, found[601].in_train) == (0, "NEGATIVE", False)
    held_out = [(corpus.upper(), found[i].sentiment) for i, corpus, _ in rows if not found[i].in_train]
    assert sum(a == b for a, b in held_out) > 0.95 * len(held_out)
    one_sided = judge_by_sentences(reviews.where("corpus = 'positive'"), str(tmp_path / "none"))
    assert one_sided.where("n_positive + n_negative > 0").count() == 0
