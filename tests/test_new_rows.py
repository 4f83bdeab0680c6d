"""Access-log fields, mixed employee files, and models kept for new rows."""

import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from quarry.functions.access_log import with_request
from quarry.operators.indexing import for_new_rows
from quarry.plans.review_model import classify_reviews
from quarry.plans.staff import import_drop
from quarry.plans.tweets import classify_tweets, score_tweets, training_features, tweet_features
from quarry.session import scratch_path


def test_requests_of_log_lines(spark):
    # Made-up access-log lines, the later ones malformed on purpose.
    good = r'10.0.0.1 - - [29/Feb/2024:23:30:00 -0100] "GET /a\"b HTTP/1.1" 503 - "-" "x"'
    bad = [
        good.replace("29/Feb/2024", "30/Feb/2024"),
        good.replace(r"\"", '"'),
        good + " ",
        good.replace(" 503", "  503"),
        good.replace("503", "603"),
        "",
    ]
    long = good.replace("/a", "/" + "a" * 50_000 + r"\\" * 5_000)
    table = spark.createDataFrame([(i, line) for i, line in enumerate([good, long, *bad, None])], "i int, line string")
    found = {r.i: r.request for r in with_request(table).collect()}
    assert found[0] == found[1]
    assert (found[0].client, found[0].day, found[0].status, found[0].bytes) == ("10.0.0.1", datetime.date(2024, 2, 29), 503, 0)
    at = found[0]["at"].astimezone(datetime.timezone.utc)
    assert at == datetime.datetime(2024, 3, 1, 0, 30, tzinfo=datetime.timezone.utc)
    assert all(found[i] is None for i in range(2, 9))


def test_import_of_mixed_employee_files(spark):
    # Made-up employee lines.
    rows = [
        ("a.csv", "EmployeeID,FirstName,Title,State,Laptop"),
        ("a.csv", "1,Ann,Lead,PA,PC"),
        ("a.csv", "x,Ann,Lead,PA,PC"),
        ("b.txt", "EmployeeID,FirstName,Title,State,Preference"),
        ("b.txt", "2, Bo ,Lead,PA,MAC"),
        ("c.json", '{"EmployeeID":"03","FirstName":"Cy"}'),
        ("c.json", '{"EmployeeID":-4,"FirstName":"Di"}'),
        ("c.json", '{"EmployeeID":5.0}'),
        ("c.json", '[{"EmployeeID":6}]'),
        ("c.json", '{"EmployeeID":7'),
        ("d.doc", "8,Ed,Lead,PA,PC"),
    ]
    lines = spark.createDataFrame([(p, i, x) for i, (p, x) in enumerate(rows)], "path string, line_no bigint, line string")
    for _ in range(2):  # a second run gives the same rows
        table = import_drop(lines, "mixed_employees")
        assert sorted((r.line_no, r.EmployeeID, r.FirstName, r.Laptop) for r in table.collect()) == [
            (1, 1, "Ann", "PC"), (4, 2, " Bo ", "MAC"), (5, 3, "Cy", None),
        ]
    rejected = spark.table("quarry_jobs.mixed_employees_quarantine").collect()
    assert sorted(r.line_no for r in rejected) == [2, 6, 7, 8, 9, 10]


def test_kept_pipeline_scores_rows_without_label(spark):
    rows = spark.createDataFrame([(float(i), "high" if i > 9 else "low") for i in range(20)], "x double, name string")
    model = Pipeline(stages=[
        StringIndexer(inputCol="name", outputCol="label", handleInvalid="skip"),
        VectorAssembler(inputCols=["x"], outputCol="features"),
        LogisticRegression(),
    ]).fit(rows)
    scoring, labels = for_new_rows(model, "label")
    same = lambda m, df: [r.prediction for r in m.transform(df).orderBy("x").collect()]
    assert sorted(labels) == ["high", "low"]
    assert same(scoring, rows.drop("name")) == same(model, rows)


def test_review_classifier_on_made_up_reviews(spark):
    rows = [(i, "positive" if i % 2 else "negative", f"{'good' if i % 2 else 'bad'} meal {i // 4}") for i in range(80)]
    rows += [(100, "unscored", "good"), (101, "unscored", "")]
    reviews = spark.createDataFrame(rows, "line_id bigint, corpus string, text string")
    got = {r.line_id: r for r in classify_reviews(reviews, scratch_path(spark, "t-reviews")).collect()}
    assert len(got) == 82 and all((r.sentiment is None) == r.in_train for r in got.values())
    assert all(got[i].in_train == got[i + 2].in_train for i in range(0, 80, 4))
    held = [r for i, r in got.items() if i < 80 and not r.in_train]
    assert held and all(r.sentiment == ("POSITIVE" if r.line_id % 2 else "NEGATIVE") for r in held)
    assert got[100].sentiment == "POSITIVE"
    one = classify_reviews(reviews.where("corpus <> 'positive'"), scratch_path(spark, "t-reviews"))
    assert {r.sentiment for r in one.where("NOT in_train").collect()} == {"NEGATIVE"}


def test_kept_tweet_model_labels_new_tweets(spark, tmp_path):
    # Made-up tweets, a few of them without text, date or known hour.
    date = "Mon Apr 06 22:19:45 PDT 2009"
    rows = [(4 * (i % 2), str(i), date, "q", "u", f"{'sunny' if i % 2 else 'gloomy'} day number {i}") for i in range(400)]
    schema = "polarity int, id string, date string, query string, user string, text string"
    lexicon = spark.createDataFrame([("sunny", 2), ("gloomy", -2)], "word string, score int")
    model = str(tmp_path / "tweets")
    report = classify_tweets(tweet_features(spark.createDataFrame(rows, schema), lexicon), trees=400, min_doc_freq=2, model_path=model)
    assert report.first().accuracy == 1
    new = [(None, "a", None, "q", "u", None), (2, "b", date.replace("22:", "03:"), "q", "u", "sunny"), (4, "c", date, "q", "u", "gloomy"), (0, "c", date, "q", "u", "gloomy")]
    found = score_tweets(spark.createDataFrame(new, schema), lexicon, model).orderBy("id").collect()
    assert [r.id for r in found] == ["a", "b", "c", "c"] and all(0 <= r.p_pos <= 1 for r in found)
    assert [r.prediction for r in found[1:]] == ["Pos", "Neg", "Neg"] and found[2] == found[3]


def test_tweets_of_one_row_group_reach_every_core(spark, tmp_path):
    # Made-up tweets in a file of many splits, only one of which has rows.
    date = "Mon Apr 06 22:19:45 PDT 2009"
    text = F.concat(F.when(F.col("id") % 2 == 1, "sunny").otherwise("gloomy"), F.lit(" day "), F.md5(F.col("id").cast("string")))
    rows = spark.range(2_000).select(
        (F.col("id") % 2 * 4).cast("int").alias("polarity"), F.col("id").cast("string").alias("id"),
        F.lit(date).alias("date"), F.lit("q").alias("query"), F.lit("u").alias("user"), text.alias("text"),
    )
    rows.coalesce(1).write.parquet(str(tmp_path / "tweets"))
    lexicon = spark.createDataFrame([("sunny", 2), ("gloomy", -2)], "word string, score int")
    cores = spark.sparkContext.defaultParallelism
    most = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        tweets = spark.read.parquet(str(tmp_path / "tweets"))
        assert tweets.rdd.getNumPartitions() > cores
        assert sorted(tweets.rdd.glom().map(len).collect())[-2:] == [0, 2_000]
        model = str(tmp_path / "model")
        features = training_features(tweets, lexicon)
        classify_tweets(features, trees=3, min_doc_freq=2, model_path=model)
        for found in (features, score_tweets(tweets, lexicon, model)):
            parts = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
            assert len(parts) == cores and sum(parts) == 2_000 and max(parts) < 1.1 * 2_000 / cores
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", most)
