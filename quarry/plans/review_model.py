"""Trained sentiment classifiers for reviews.

Reviews of the positive and negative corpus are labelled. Most of them train a
logistic regression on word counts, of whole reviews or of single sentences;
it then labels the others.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.functions.text import sentences
from quarry.operators.indexing import key_in_train
from quarry.session import checkpointed, read_table, scratch_path, spread

LABELS = {0.0: "NEGATIVE", 1.0: "POSITIVE"}


def classify_reviews(reviews: DataFrame, model_path: str, train: float = 0.7, seed: int = 42) -> DataFrame:
    """``line_id, in_train, sentiment`` of reviews (line_id, corpus, text).

    A seeded hash of the text decides which labelled reviews train, so equal
    texts are on the same side. Training reviews get no sentiment. The fitted
    pipeline is kept at ``model_path``. If the training reviews have one label
    only, all others get it and no model is fitted; without any they get POSITIVE.
    """
    label = F.when(F.col("corpus") == "positive", 1.0).when(F.col("corpus") == "negative", 0.0)
    chosen = F.coalesce(label.isNotNull() & key_in_train("text", train, seed), F.lit(False))
    rows = spread(reviews).select("line_id", F.coalesce("text", F.lit("")).alias("text"), label.alias("label"), chosen.alias("in_train"))
    training = checkpointed(rows.where("in_train").select("text", "label"))
    labels = [r["label"] for r in training.select("label").distinct().collect()]  # two at most
    if len(labels) < 2:
        only = LABELS[labels[0] if labels else 1.0]
        return rows.select("line_id", "in_train", F.when(~F.col("in_train"), only).alias("sentiment"))
    model = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{Nd}']+"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 15),
        LogisticRegression(regParam=0.01, maxIter=50),
    ]).fit(training)
    model.write().save(model_path)
    sentiment = F.when(F.col("prediction") == 1, LABELS[1.0]).otherwise(LABELS[0.0])
    # The label is left out, so it cannot take part in scoring.
    scored = model.transform(rows.drop("label"))
    return scored.select("line_id", "in_train", F.when(~F.col("in_train"), sentiment).alias("sentiment"))


#: Words that turn the meaning of the next one.
NEGATIONS = ("not", "no", "never", "without", "hardly", "neither", "nor")
#: A sentence is neutral if its probability of being positive is closer to one half than this.
NEUTRAL_MARGIN = 0.05


def sentence_words(sentences: DataFrame) -> DataFrame:
    """Add ``words`` to sentences with spaced-out tokens: lower-case, a negated word being a word of its own."""
    tokens = sentences.withColumn("tokens", F.split(F.lower("sentence"), " "))
    negated = lambda t, i: F.when(F.get("tokens", i - 1).isin(*NEGATIONS), F.concat(F.lit("not "), t)).otherwise(t)
    return tokens.withColumn("words", F.transform("tokens", negated)).drop("tokens")


def judge_by_sentences(reviews: DataFrame, model_path: str, train: float = 0.7, seed: int = 42) -> DataFrame:
    """``line_id, in_train, n_sentences, n_positive, n_negative, sentiment`` of reviews (line_id, corpus, text).

    A model of single sentences is fitted on the training reviews, each
    sentence taking the label of its review, and kept at ``model_path``. It
    knows negated words, so "not good" weighs against a review as "good" speaks
    for it. A review is POSITIVE if more of its sentences are judged positive
    than negative, else NEGATIVE. Reviews are drawn as in ``classify_reviews``;
    unless both labels occur among them, all sentences are neutral.
    """
    label = F.when(F.col("corpus") == "positive", 1.0).when(F.col("corpus") == "negative", 0.0)
    rows = checkpointed(
        spread(reviews).select(
            "line_id", F.coalesce("text", F.lit("")).alias("text"), label.alias("label"),
            F.coalesce(label.isNotNull() & key_in_train("text", train, seed), F.lit(False)).alias("in_train"),
        )
    )
    cut = rows.select("line_id", "label", "in_train", F.explode(sentences("text")).alias("sentence"))
    said = checkpointed(sentence_words(cut).select("line_id", "label", "in_train", "words"))
    training = said.where("in_train").select("words", "label")
    if training.select("label").distinct().count() < 2:
        judged = said.withColumn("positive", F.lit(0.5))
    else:
        model = Pipeline(stages=[
            HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 17),
            LogisticRegression(regParam=0.01, maxIter=50),
        ]).fit(training)
        model.write().save(model_path)
        judged = model.transform(said.drop("label")).withColumn("positive", vector_to_array("probability")[1])
    counts = judged.groupBy("line_id").agg(
        F.count("*").alias("n_sentences"),
        F.count_if(F.col("positive") > 0.5 + NEUTRAL_MARGIN).alias("n_positive"),
        F.count_if(F.col("positive") < 0.5 - NEUTRAL_MARGIN).alias("n_negative"),
    )
    number = lambda name: F.coalesce(name, F.lit(0)).cast("int").alias(name)
    found = rows.join(counts, "line_id", "left").select(
        "line_id", "in_train", number("n_sentences"), number("n_positive"), number("n_negative")
    )
    verdict = F.when(F.col("n_positive") > F.col("n_negative"), "POSITIVE").otherwise("NEGATIVE")
    return found.withColumn("sentiment", verdict)


def review_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment of all reviews that did not train the classifier."""
    return classify_reviews(read_table(spark, data_dir, "review_lines"), scratch_path(spark, "review-model"))
