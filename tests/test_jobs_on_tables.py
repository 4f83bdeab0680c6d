"""Laws of the table-level jobs on the smallest data folders."""

import math

import pytest
from pyspark.sql import functions as F

from quarry.plans import  topics, tweets


def test_feature_table_keeps_user_and_labels(spark, tiny):
    feats = tweets.features_job(spark, tiny)
    raw = spark.read.parquet(f"{tiny}/tweet_rows.parquet")
    expected = raw.where(F.col("polarity").isNotNull() & (F.col("polarity") != 2)).count()
    assert feats.count() == expected
    assert {r.sentiment for r in feats.select("sentiment").distinct().collect()} <= {"Pos", "Neg"}
    users = {r.user for r in feats.select("user").distinct().collect()}
    assert users <= {r.user for r in raw.select("user").distinct().collect()}
    assert spark.table("tweet_features").count() == expected


def test_tweet_split_is_disjoint_and_near_seventy_percent(spark, small):
    split = tweets.train_test_split_job(spark, small)
    per_id = split.groupBy("id").agg(F.countDistinct("in_train").alias("sides"), F.max("in_train").alias("t"))
    assert per_id.where("sides > 1").count() == 0
    n = per_id.count()
    share = per_id.where("t").count() / n
    assert abs(share - 0.7) <= 3 * math.sqrt(0.21 / n)


def test_hashed_tfidf_respects_the_minimum_document_frequency(spark, small):
    rows = tweets.hashed_tfidf_job(spark, small)
    feats = tweets.features_job(spark, small)
    n = feats.count()
    df = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"), F.first("tf").alias("tf"), F.first("tfidf").alias("w"))
    for r in df.collect():
        expected = r.tf * math.log((n + 1) / (r.df + 1)) if r.df >= 50 else 0.0
        assert r.w == pytest.approx(expected)


def test_stop_words_are_lower_case_and_distinct(spark, tiny):
    words = [r.word for r in topics.stop_word_list_job(spark, tiny).collect()]
    assert len(words) == len(set(words)) and all(w == w.lower() and w.strip() == w and w for w in words)


def test_topic_laws(spark, small):
    files = spark.read.parquet(f"{small}/topic_files.parquet")
    stop = spark.read.parquet(f"{small}/stop_lines.parquet")
    out = topics.discover_topics(files, stop, max_iter=10).collect()
    vocab = {r.term for r in topics.vocabulary_job(spark, small).collect()}
    assert sorted({r.topic for r in out}) == [0, 1, 2, 3, 4]
    for k in range(5):
        rows = sorted((r for r in out if r.topic == k), key=lambda r: r.rank)
        assert [r.rank for r in rows] == [0, 1, 2, 3, 4]
        assert len({r.term for r in rows}) == 5 and {r.term for r in rows} <= vocab
        weights = [r.weight for r in rows]
        assert all(w > 0 for w in weights) and weights == sorted(weights, reverse=True) and sum(weights) <= 1


def test_corpus_stats_are_consistent(spark, small):
    s = topics.corpus_stats_job(spark, small).first()
    assert s.n_covered <= s.n_tokens and s.n_vocab <= 10000
    if s.n_terms <= 10000:
        assert s.n_covered == s.n_tokens and s.n_vocab == s.n_terms


def test_tweet_classifier_law(spark, small):
    r = tweets.classifier_job(spark, small).first()
    pos = r.tp + r.fn
    majority = max(pos, r.n_test - pos) / r.n_test
    assert r.n_test == r.tp + r.fp + r.fn + r.tn and r.n_train > r.n_test
    assert r.accuracy >= majority + 0.05
