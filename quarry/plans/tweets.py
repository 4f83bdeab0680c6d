"""Tweet polarity jobs: raw rows to features, reports and a random forest.

The feature table is one narrow pass over the raw rows: date parts by regular
expression, tokens and word pairs by array functions, and lexicon scores by
hash-set lookups, all in one narrow stage of JVM expressions with no shuffle.
Reports aggregate with map-side combining, so the hot user (a tenth of all
rows) costs no more than any other group.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, IDF, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.functions.access_log import MONTHS
from quarry.functions.text import date_parts, tweet_tokens, with_ngrams
from quarry.operators.forest import NODES, fit_forest, positive_shares
from quarry.operators.indexing import category_index_table, key_in_train
from quarry.operators.lexicon import lexicon_scores, load_lexicon
from quarry.operators.metrics import binary_metrics
from quarry.session import checkpointed, dealt, read_table, scratch_path, spread
from quarry.sources.files import read_delimited, read_quoted_csv
from quarry.sources.tables import replace_table_as, write_table

TWEET_COLUMNS = ["polarity", "id", "date", "query", "user", "text"]
NUM_BUCKETS = 5000
MIN_DOC_FREQ = 50
TIME_COLUMNS = ["hour", "month", "dayofweek"]
#: Time parts, word buckets and both lexicon scores.
N_FEATURES = len(TIME_COLUMNS) + NUM_BUCKETS + 2


def polarity_label(df: DataFrame, col: str = "polarity") -> DataFrame:
    """Drop neutral (2) and unlabelled rows; 4 is ``Pos``, anything else ``Neg``."""
    p = F.col(col)
    return df.where(p.isNotNull() & (p != 2)).withColumn(
        "sentiment", F.when(p == 4, F.lit("Pos")).otherwise(F.lit("Neg"))
    )


def tweet_features(tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The feature table ``id, user, hour, dayofweek, month, words, sentiment,
    pscore, nscore``: one row per labelled tweet, repeats kept."""
    return model_inputs(polarity_label(spread(tweets)), lexicon, "sentiment")


def training_features(tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``tweet_features`` for fitting a model, with as many tweets for every core."""
    # A tweet is shorter than its features, so the tweets are dealt, not the features.
    return model_inputs(polarity_label(dealt(tweets)), lexicon, "sentiment")


def model_inputs(tweets: DataFrame, lexicon: DataFrame, *kept: str) -> DataFrame:
    """Time parts, words with pairs and lexicon scores of every tweet, with the columns ``kept``."""
    parts = date_parts("date")
    tokens = tweets.select(
        "id",
        "user",
        parts["hour"].alias("hour"),
        parts["dayofweek"].alias("dayofweek"),
        parts["month"].alias("month"),
        tweet_tokens("text").alias("tokens"),
        *kept,
    )
    # Tokens are their own column so the pair builder reads them, not the text.
    with_words = tokens.select(
        "id", "user", "hour", "dayofweek", "month", with_ngrams("tokens", 2).alias("words"), *kept
    )
    return lexicon_scores(with_words, "words", lexicon)


def tweet_words(tweets: DataFrame) -> DataFrame:
    """``id, words``: tokens followed by neighbouring pairs for every tweet."""
    tokens = spread(tweets).select("id", tweet_tokens("text").alias("tokens"))
    return tokens.select("id", with_ngrams("tokens", 2).alias("words"))


def _tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweet_rows")


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_lexicon(read_table(spark, data_dir, "lexicon_words"))[0]


def features_of(spark: SparkSession, data_dir: str, view: str | None = "tweet_features") -> DataFrame:
    feats = tweet_features(_tweets(spark, data_dir), _lexicon(spark, data_dir))
    if view:
        feats.createOrReplaceTempView(view)
    return feats


# --- jobs over the tables of a data folder -----------------------------------


def date_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, weekday and month strings of every raw tweet."""
    parts = date_parts("date")
    return _tweets(spark, data_dir).select(
        "id", *[parts[k].alias(k) for k in ("hour", "dayofweek", "month")]
    )


def polarity_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, polarity, sentiment`` of the labelled tweets."""
    return polarity_label(_tweets(spark, data_dir)).select("id", "polarity", "sentiment")


def tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every raw tweet."""
    return spread(_tweets(spark, data_dir)).select("id", tweet_tokens("text").alias("tokens"))


def bigrams_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens followed by neighbouring pairs for every raw tweet."""
    return tweet_words(_tweets(spark, data_dir))


def lexicon_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``pscore`` and ``nscore`` of every raw tweet."""
    words = tweet_words(_tweets(spark, data_dir))
    return lexicon_scores(words, "words", _lexicon(spark, data_dir)).select("id", "pscore", "nscore")


def lexicon_load_job(spark: SparkSession, data_dir: str, table: str = "sentiment_lexicon") -> DataFrame:
    """Write the checked lexicon and its quarantine as tables; return the lexicon."""
    lexicon, quarantine = load_lexicon(read_table(spark, data_dir, "lexicon_words"))
    full = write_table(lexicon, table, fmt="parquet")
    write_table(quarantine, f"{table}_quarantine", fmt="parquet")
    return spark.table(full)


def features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, registered as the ``tweet_features`` view."""
    return features_of(spark, data_dir)


def rule_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary metrics of the lexicon rule ``pscore + nscore > 0 -> Pos``."""
    feats = features_of(spark, data_dir, view=None)
    predicted = feats.withColumn(
        "prediction", F.when(F.col("pscore") + F.col("nscore") > 0, "Pos").otherwise("Neg")
    )
    return binary_metrics(predicted, "sentiment", "prediction", "Pos")


def polarity_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative counts per hour of day."""
    feats = features_of(spark, data_dir, view=None)
    counts = feats.groupBy("hour").agg(
        F.count_if(F.col("sentiment") == "Pos").alias("n_pos"),
        F.count_if(F.col("sentiment") == "Neg").alias("n_neg"),
    )
    return counts.withColumn("pos_share", F.col("n_pos") / (F.col("n_pos") + F.col("n_neg")))


def weekday_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``dayofweek, hour, n_pos, n_neg``: labelled tweets per weekday and hour
    with a recognised date, the table behind a weekly activity heat map."""
    feats = features_of(spark, data_dir, view=None).where((F.col("dayofweek") != "") & (F.col("hour") != ""))
    return feats.groupBy("dayofweek", "hour").agg(
        F.count_if(F.col("sentiment") == "Pos").alias("n_pos"),
        F.count_if(F.col("sentiment") == "Neg").alias("n_neg"),
    )


def user_polarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user label counts and mean scores (partial aggregation absorbs the hot user)."""
    feats = features_of(spark, data_dir, view=None)
    return feats.groupBy("user").agg(
        F.count(F.lit(1)).alias("n_tweets"),
        F.count_if(F.col("sentiment") == "Pos").alias("n_pos"),
        F.count_if(F.col("sentiment") == "Neg").alias("n_neg"),
        F.avg("pscore").alias("avg_pscore"),
        F.avg("nscore").alias("avg_nscore"),
    )


def top_terms_job(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent non-empty tweet tokens.

    Counts are exact (map-side combined per term) and the top-k is a
    ``TakeOrderedAndProject``; exact counts meet any approximation bound.
    """
    toks = spread(_tweets(spark, data_dir)).select(F.explode(tweet_tokens("text")).alias("term"))
    counts = toks.where(F.col("term") != "").groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("term")).limit(k)


def distinct_users_job(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and HyperLogLog++ distinct users per month (relative error ``rsd``)."""
    month = date_parts("date")["month"]
    return (
        _tweets(spark, data_dir)
        .withColumn("month", month)
        .where(F.col("month").isNotNull() & (F.col("month") != ""))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct("user", rsd).alias("users"),
        )
    )


def train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, in_train``: a 70/30 split of feature rows by a seeded hash of the id."""
    feats = features_of(spark, data_dir, view=None)
    return feats.select("id", key_in_train("id", 0.7, 42).alias("in_train"))


def time_indexes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ranked indexes of hour, month, weekday and sentiment values."""
    feats = features_of(spark, data_dir, view=None)
    return category_index_table(feats, ["hour", "month", "dayofweek", "sentiment"])


def sparse_entries(vector_col: str, prefix: str) -> list:
    """Indices and values of an ML vector column as arrays, read through the
    vector's struct form (no Python, no dense expansion)."""
    parts = F.unwrap_udt(F.col(vector_col))
    return [parts["indices"].alias(f"{prefix}_indices"), parts["values"].alias(f"{prefix}_values")]


def hashed_tfidf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, bucket, tf, tfidf`` over 5,000 MurmurHash3 buckets, IDF with a
    minimum document frequency of 50."""
    feats = features_of(spark, data_dir, view=None).select("id", "words")
    hashing = HashingTF(inputCol="words", outputCol="tf_vec", numFeatures=NUM_BUCKETS)
    hashed = checkpointed(hashing.transform(feats).select("id", "tf_vec"))
    weighted = IDF(inputCol="tf_vec", outputCol="tfidf_vec", minDocFreq=MIN_DOC_FREQ).fit(hashed).transform(hashed)
    entries = weighted.select("id", *sparse_entries("tf_vec", "tf"), *sparse_entries("tfidf_vec", "w"))
    zipped = entries.select("id", F.explode(F.arrays_zip("tf_indices", "tf_values", "w_values")).alias("e"))
    return zipped.select(
        "id",
        F.col("e.tf_indices").alias("bucket"),
        F.col("e.tf_values").alias("tf"),
        F.col("e.w_values").alias("tfidf"),
    )


def with_prediction(rows: DataFrame, forest: DataFrame) -> DataFrame:
    """``rows`` with ``p_pos``, the probability of ``Pos``, and ``prediction`` instead of ``features``."""
    scored = positive_shares(rows, "features", N_FEATURES, forest, "p_pos")
    return scored.withColumn("prediction", F.when(F.col("p_pos") > 0.5, "Pos").otherwise("Neg"))


def classify_tweets(
    features: DataFrame,
    trees: int = 1000,
    depth: int = 4,
    bins: int = 32,
    min_doc_freq: int = MIN_DOC_FREQ,
    seed: int = 42,
    model_path: str | None = None,
) -> DataFrame:
    """Fit indexers, TF-IDF and a random forest on the training rows of
    ``features`` and report binary metrics on the held-out rows.

    The label never enters the feature vector. The training rows are
    checkpointed before fitting, with their words already hashed, so the many
    passes read a cut lineage and never the words. Returns ``n_train, n_test, tp, fp, fn, tn, precision, recall,
    accuracy`` with ``Pos`` as the positive class.
    """
    split = features.withColumn("in_train", key_in_train("id", 0.7, seed))
    hashing = HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_BUCKETS)
    train = checkpointed(hashing.transform(split.where("in_train")).drop("in_train", "words"))
    test = split.where(~F.col("in_train")).drop("in_train")

    stages = [
        StringIndexer(
            inputCols=TIME_COLUMNS,
            outputCols=[f"{c}_idx" for c in TIME_COLUMNS],
            handleInvalid="keep",
            stringOrderType="frequencyDesc",
        ),
        # As plain numbers, so that more values than bins are no error.
        SQLTransformer(
            statement="SELECT *, " + ", ".join(f"{c}_idx + 0 AS {c}_no" for c in TIME_COLUMNS) + " FROM __THIS__"
        ),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=min_doc_freq),
        VectorAssembler(
            inputCols=[f"{c}_no" for c in TIME_COLUMNS] + ["tfidf", "pscore", "nscore"],
            outputCol="features",
        ),
    ]
    weighting = Pipeline(stages=stages).fit(train)
    model = PipelineModel([hashing, *weighting.stages])
    labelled = weighting.transform(train).withColumn("is_pos", F.col("sentiment") == "Pos")
    forest = fit_forest(labelled, "features", "is_pos", N_FEATURES, trees, depth, bins, seed)
    if model_path:
        model.write().overwrite().save(f"{model_path}/features")
        forest.write.mode("overwrite").parquet(f"{model_path}/forest")
    named = with_prediction(model.transform(test).select("sentiment", "features"), forest)
    metrics = binary_metrics(named, "sentiment", "prediction", "Pos")
    n_train = train.count()
    return metrics.select(
        F.lit(n_train).cast("bigint").alias("n_train"),
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n_test"),
        "tp", "fp", "fn", "tn", "precision", "recall", "accuracy",
    )


def classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tweet classifier at the full forest size, model kept in the shared folder."""
    tweets = tweets_to_orc_job(spark, data_dir)
    lexicon = lexicon_load_job(spark, data_dir)
    feats = training_features(tweets, lexicon)
    feats.createOrReplaceTempView("tweet_features")
    return classify_tweets(feats, model_path=scratch_path(spark, "tweet-forest"))


def score_tweets(tweets: DataFrame, lexicon: DataFrame, model_path: str) -> DataFrame:
    """``id, prediction, p_pos`` of new tweets by the model kept at ``model_path``.

    Every row is scored, neutral and unlabelled ones too; polarity is not read.
    """
    model = PipelineModel.load(f"{model_path}/features")
    forest = tweets.sparkSession.read.schema(NODES).parquet(f"{model_path}/forest")
    scored = model.transform(model_inputs(dealt(tweets.drop("polarity")), lexicon))
    return with_prediction(scored.select("id", "features"), forest).select("id", "prediction", "p_pos")


def new_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and keep the tweet model, then load it to label the newly arrived tweets."""
    path, lexicon = scratch_path(spark, "tweet-forest"), _lexicon(spark, data_dir)
    classify_tweets(training_features(_tweets(spark, data_dir), lexicon), model_path=path)
    return score_tweets(read_table(spark, data_dir, "tweet_new_rows"), lexicon, path)


def hashtag_trends(tweets: DataFrame) -> DataFrame:
    """``week, hashtag, n_rows, n_pos, n_neg``: rows with each hashtag per week from Monday.

    Hashtags are in lower case and hold a letter; those inside links do not
    count. Rows whose date is missing or in no known form are left out.
    """
    clock = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    long_form = rf"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d\d) {clock} [A-Z]+ (\d{{4}})\z"
    written = F.regexp_extract("date", long_form, 1)
    month = F.lpad(((F.instr(F.lit(MONTHS), written) + 2) / 3).cast("int").cast("string"), 2, "0")
    day = F.when(
        written != "",
        F.concat_ws("-", F.regexp_extract("date", long_form, 3), month, F.regexp_extract("date", long_form, 2)),
    ).otherwise(F.regexp_extract("date", rf"\A(\d{{4}}-\d\d-\d\d)T{clock}Z\z", 1))
    text = F.regexp_replace("text", r"(?<!\S)(?i:http)\S*", "")
    tags = F.regexp_extract_all(text, F.lit(r"(?<![\p{L}\p{Nd}_&])#([\p{L}\p{Nd}_]+)"), F.lit(1))
    named = F.array_distinct(F.transform(F.filter(tags, lambda t: t.rlike(r"\p{L}")), F.lower))
    dated = tweets.select(F.trunc(day.try_cast("date"), "week").alias("week"), "polarity", F.explode(named).alias("hashtag"))
    return dated.where("week IS NOT NULL").groupBy("week", "hashtag").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("polarity") == 4).alias("n_pos"),
        F.count_if(~F.col("polarity").isin(2, 4)).alias("n_neg"),
    )


def hashtag_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly hashtag counts over all tweets, old and new."""
    new = read_table(spark, data_dir, "tweet_new_rows")
    return hashtag_trends(_tweets(spark, data_dir).unionByName(new))


def label_agreement(features: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Whether each lexicon word's score fits the labels of the tweets that hold it.

    ``word, score, n_pos, n_neg, pos_share, agrees``: a positive word agrees if
    its share of positive tweets is above that of all tweets, a negative one if
    it is below; words that score 0 or never occur have no verdict.
    """
    total = features.agg(F.count_if(F.col("sentiment") == "Pos").alias("pos"), F.count(F.lit(1)).alias("n")).first()
    words = features.select("sentiment", F.explode(F.array_distinct("words")).alias("word"))
    counts = words.join(lexicon.select("word"), "word").groupBy("word").agg(
        F.count_if(F.col("sentiment") == "Pos").alias("n_pos"), F.count_if(F.col("sentiment") == "Neg").alias("n_neg")
    )
    held = F.col("n_pos") + F.col("n_neg")
    # Fractions are compared by cross products of whole numbers.
    own = F.col("n_pos").cast("decimal(19,0)") * F.lit(total["n"]).cast("decimal(19,0)")
    usual = held.cast("decimal(19,0)") * F.lit(total["pos"]).cast("decimal(19,0)")
    fits = ((F.col("score") > 0) & (own > usual)) | ((F.col("score") < 0) & (own < usual))
    known = lexicon.join(counts, "word", "left").fillna(0, ["n_pos", "n_neg"])
    return known.select(
        "word", "score", "n_pos", "n_neg",
        F.when(held > 0, F.col("n_pos") / held).alias("pos_share"),
        F.when((held > 0) & (F.col("score") != 0), fits).alias("agrees"),
    )


def label_agreement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment word list checked against the labelled tweets."""
    return label_agreement(features_of(spark, data_dir, view=None), _lexicon(spark, data_dir))


def classify_tweet_files(
    spark: SparkSession,
    csv_dir: str,
    lexicon_path: str,
    model_path: str | None = None,
    table: str = "tweets",
) -> DataFrame:
    """The tweet classifier from raw files.

    Reads the quoted tweet CSV folder with its six-column schema, recreates
    the ``tweets`` ORC table from it, loads the tab-separated lexicon into a
    table (quarantining duplicate words and missing scores), registers the
    ``tweet_features`` view and fits and evaluates the forest.
    """
    raw = read_quoted_csv(spark, csv_dir, TWEET_COLUMNS)
    typed = raw.withColumn("polarity", F.col("polarity").try_cast("int"))
    tweets = spark.table(replace_table_as(typed, table, fmt="orc", compression="zlib"))
    words = read_delimited(spark, lexicon_path, "word string, score string", sep="\t")
    lexicon, quarantine = load_lexicon(words.withColumn("score", F.col("score").try_cast("int")))
    lexicon = spark.table(write_table(lexicon, "sentiment_lexicon", fmt="parquet"))
    write_table(quarantine, "sentiment_lexicon_quarantine", fmt="parquet")
    feats = training_features(tweets, lexicon)
    feats.createOrReplaceTempView("tweet_features")
    return classify_tweets(feats, model_path=model_path)


def tweets_to_orc_job(spark: SparkSession, data_dir: str, table: str = "tweets") -> DataFrame:
    """Recreate the ``tweets`` ORC table (zlib) from the raw rows; return its rows."""
    raw = _tweets(spark, data_dir).select(*TWEET_COLUMNS)
    return spark.table(replace_table_as(raw, table, fmt="orc", compression="zlib"))


# --- the same results as DuckDB SQL over the tables, registered as views by name ---

LEXICON_SQL = """
WITH lexicon AS (
  SELECT word, score FROM lexicon_words
  WHERE score IS NOT NULL
    AND word IN (SELECT word FROM lexicon_words GROUP BY word HAVING COUNT(*) = 1)
)
"""

LEXICON_TABLE_SQL = LEXICON_SQL + "SELECT word, CAST(score AS INTEGER) AS score FROM lexicon"

_TOKENS = r"""list_transform(
    list_transform(
      list_filter(string_split(lower(regexp_replace(text, '[ \t\n\r\f\v]+', ' ', 'g')), ' '),
                  lambda t: length(t) >= 2 AND NOT starts_with(t, '@')),
      lambda t: CASE WHEN starts_with(t, 'http') THEN 'URL' ELSE t END),
    lambda t: regexp_replace(t, '[[:punct:]]', '', 'g'))"""

_DATE_PARTS = r"""regexp_extract(date, '(\d\d):\d\d:\d\d', 1) AS hour,
  regexp_extract(date, '(Sun|Mon|Tue|Wed|Thu|Fri|Sat)', 1) AS dayofweek,
  regexp_extract(date, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)', 1) AS month"""

DATE_PARTS_SQL = f"SELECT id, {_DATE_PARTS} FROM tweet_rows"

POLARITY_LABELS_SQL = """
SELECT id, polarity, CASE WHEN polarity = 4 THEN 'Pos' ELSE 'Neg' END AS sentiment
FROM tweet_rows WHERE polarity IS NOT NULL AND polarity <> 2"""

TOKENS_SQL = f"SELECT id, COALESCE({_TOKENS}, []) AS tokens FROM tweet_rows"

_WORDS_CTE = f"""
tok AS (SELECT *, COALESCE({_TOKENS}, []) AS tokens FROM tweet_rows),
w AS (SELECT *, list_concat(tokens, CASE WHEN len(tokens) >= 2
        THEN list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1])
        ELSE [] END) AS words FROM tok)
"""

BIGRAMS_SQL = f"WITH {_WORDS_CTE} SELECT id, words FROM w"

_SCORED_CTE = LEXICON_SQL + "," + _WORDS_CTE + """,
r AS (SELECT ROW_NUMBER() OVER () AS rid, * FROM w),
hits AS (SELECT e.rid, l.score FROM (SELECT rid, unnest(words) AS word FROM r) e JOIN lexicon l USING (word)),
s AS (SELECT rid, AVG(score) FILTER (WHERE score > 0) AS p, AVG(score) FILTER (WHERE score < 0) AS n
      FROM hits GROUP BY rid),
scored AS (SELECT r.*, COALESCE(s.p, 0.0) AS pscore, COALESCE(s.n, 0.0) AS nscore FROM r LEFT JOIN s USING (rid))
"""

LEXICON_SCORES_SQL = _SCORED_CTE + "SELECT id, pscore, nscore FROM scored"

_FEATURES_CTE = _SCORED_CTE + f""",
features AS (
  SELECT id, "user", {_DATE_PARTS}, words,
         CASE WHEN polarity = 4 THEN 'Pos' ELSE 'Neg' END AS sentiment, pscore, nscore
  FROM scored WHERE polarity IS NOT NULL AND polarity <> 2
)
"""

FEATURES_SQL = _FEATURES_CTE + "SELECT * FROM features"

RULE_METRICS_SQL = _FEATURES_CTE + """,
c AS (SELECT
  COUNT(*) FILTER (WHERE sentiment = 'Pos' AND pscore + nscore > 0) AS tp,
  COUNT(*) FILTER (WHERE sentiment <> 'Pos' AND pscore + nscore > 0) AS fp,
  COUNT(*) FILTER (WHERE sentiment = 'Pos' AND NOT pscore + nscore > 0) AS fn,
  COUNT(*) FILTER (WHERE sentiment <> 'Pos' AND NOT pscore + nscore > 0) AS tn
  FROM features)
SELECT CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn,
       tp / NULLIF(tp + fp, 0) AS precision, tp / NULLIF(tp + fn, 0) AS recall,
       (tp + tn) / NULLIF(tp + fp + fn + tn, 0) AS accuracy
FROM c"""

POLARITY_BY_HOUR_SQL = _FEATURES_CTE + """
SELECT hour, CAST(COUNT(*) FILTER (WHERE sentiment = 'Pos') AS BIGINT) AS n_pos,
       CAST(COUNT(*) FILTER (WHERE sentiment = 'Neg') AS BIGINT) AS n_neg,
       COUNT(*) FILTER (WHERE sentiment = 'Pos') / COUNT(*) AS pos_share
FROM features GROUP BY hour"""

WEEKDAY_HOUR_SQL = _FEATURES_CTE + """
SELECT dayofweek, hour, CAST(COUNT(*) FILTER (WHERE sentiment = 'Pos') AS BIGINT) AS n_pos,
       CAST(COUNT(*) FILTER (WHERE sentiment = 'Neg') AS BIGINT) AS n_neg
FROM features WHERE dayofweek <> '' AND hour <> '' GROUP BY 1, 2"""

USER_POLARITY_SQL = _FEATURES_CTE + """
SELECT "user", CAST(COUNT(*) AS BIGINT) AS n_tweets,
       CAST(COUNT(*) FILTER (WHERE sentiment = 'Pos') AS BIGINT) AS n_pos,
       CAST(COUNT(*) FILTER (WHERE sentiment = 'Neg') AS BIGINT) AS n_neg,
       AVG(pscore) AS avg_pscore, AVG(nscore) AS avg_nscore
FROM features GROUP BY "user" """

TIME_INDEXES_SQL = _FEATURES_CTE + """,
counts AS (
  SELECT 'hour' AS "column", hour AS value, COUNT(*) AS n FROM features WHERE hour IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'month', month, COUNT(*) FROM features WHERE month IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'dayofweek', dayofweek, COUNT(*) FROM features WHERE dayofweek IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'sentiment', sentiment, COUNT(*) FROM features GROUP BY 2
)
SELECT "column", value, CAST(ROW_NUMBER() OVER (PARTITION BY "column" ORDER BY n DESC, value) - 1 AS INTEGER) AS idx,
       CAST(n AS BIGINT) AS n
FROM counts"""

TRAIN_TEST_SPLIT_SQL = _FEATURES_CTE + """
SELECT id, CAST(('0x' || substr(md5('42:' || COALESCE(id, '')), 1, 8)) AS BIGINT) % 100 < 70 AS in_train
FROM features"""

TOP_TERMS_SQL = f"""
WITH t AS (SELECT unnest(COALESCE({_TOKENS}, [])) AS term FROM tweet_rows)
SELECT term, CAST(COUNT(*) AS BIGINT) AS n FROM t WHERE term <> ''
GROUP BY term ORDER BY n DESC, term LIMIT 100"""

TWEETS_TO_ORC_SQL = 'SELECT polarity, id, date, query, "user", text FROM tweet_rows'

LABEL_AGREEMENT_SQL = _FEATURES_CTE + """,
t AS (SELECT COUNT(*) FILTER (WHERE sentiment = 'Pos') AS p, COUNT(*) AS n FROM features),
held AS (SELECT unnest(list_distinct(words)) AS word, sentiment FROM features),
c AS (SELECT word, l.score, COUNT(*) FILTER (WHERE sentiment = 'Pos') AS pos, COUNT(*) FILTER (WHERE sentiment = 'Neg') AS neg
      FROM lexicon l LEFT JOIN held USING (word) GROUP BY ALL)
SELECT word, CAST(score AS INTEGER) AS score, CAST(pos AS BIGINT) AS n_pos, CAST(neg AS BIGINT) AS n_neg,
       pos / NULLIF(pos + neg, 0) AS pos_share,
       CASE WHEN score <> 0 AND pos + neg > 0 THEN sign(score) * sign(pos::HUGEINT * n - p::HUGEINT * (pos + neg)) > 0 END AS agrees
FROM c, t"""

HASHTAG_TRENDS_SQL = r"""
WITH t AS (SELECT polarity, date, text FROM tweet_rows UNION ALL SELECT polarity, date, text FROM tweet_new_rows),
d AS (
  SELECT polarity, COALESCE(
           try_strptime(regexp_extract(date, '^[A-Z][a-z][a-z] ([A-Z][a-z][a-z] \d\d) \d\d:\d\d:\d\d [A-Z]+ \d{4}$', 1) || right(date, 5), '%b %d %Y'),
           try_strptime(date, '%Y-%m-%dT%H:%M:%SZ')) AS day,
         regexp_replace(text, '(^|\s)(?i:http)\S*', '\1', 'g') AS text
  FROM t
),
tags AS (
  SELECT polarity, day, unnest(list_distinct(list_transform(list_filter(
           regexp_extract_all(text, '(^|[^\pL\p{Nd}_&])#([\pL\p{Nd}_]+)', 2),
           lambda x: regexp_matches(x, '\pL')), lambda x: lower(x)))) AS hashtag
  FROM d WHERE day IS NOT NULL
)
SELECT CAST(date_trunc('week', day) AS DATE) AS week, hashtag, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(*) FILTER (WHERE polarity = 4) AS BIGINT) AS n_pos,
       CAST(COUNT(*) FILTER (WHERE polarity NOT IN (2, 4)) AS BIGINT) AS n_neg
FROM tags GROUP BY 1, 2"""
