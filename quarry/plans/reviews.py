"""Document sentiment for review corpora: sentence splitting, lexicon-vote
sentence scores, majority vote per document, evaluation and text export.

Sentence scores come from a lexicon vote, a stand-in for a trained sentence
model: each lower-cased word found in the lexicon votes for one of five
classes by its score, and the class probabilities are the vote shares.
``label_sentences`` accepts any five-probability array, so a trained model
can replace the vote.

Sentences live in arrays on their document's row, so labelling and counting
per document need no shuffle; documents are grouped by exact text once, with
map-side combining.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.functions.text import sentences
from quarry.operators.abbreviations import split_sentences_learned
from quarry.operators.lexicon import INLINE_LIMIT, inline_groups, load_lexicon, lookup, vote_class
from quarry.session import checkpointed, read_table, scratch_path, spread
from quarry.sources.files import read_delimited, read_labelled_text, read_line_corpus, write_labelled_text

CLASSES = 5
NEUTRAL_PROBS = [0.0, 0.0, 1.0, 0.0, 0.0]


def sentence_votes(sentence: Column, groups: dict) -> Column:
    """The vote classes of a sentence's lexicon words (space-split, lower-cased)."""
    classes = F.transform(F.split(sentence, " "), lambda t: lookup(F.lower(t), groups))
    return F.filter(classes, lambda c: c.isNotNull())


def with_votes(docs: DataFrame, text: str, lexicon: DataFrame, limit: int = INLINE_LIMIT) -> DataFrame:
    """Add ``_sentences`` and ``_votes``, per sentence the classes its lexicon words vote for.

    A lexicon of up to ``limit`` words is looked up in place, a longer one by a join.
    """
    split = docs.withColumn("_sentences", sentences(text))
    groups = inline_groups(lexicon, vote_class(F.col("score")), limit)
    if groups is not None:
        return split.withColumn("_votes", F.transform("_sentences", lambda s: sentence_votes(s, groups)))
    # The row key is used on both sides of the join back, so it is fixed by a checkpoint.
    keyed = checkpointed(split.withColumn("_row", F.monotonically_increasing_id()))
    words = keyed.select("_row", F.posexplode("_sentences").alias("_at", "_sentence")).select(
        "_row", "_at", F.explode(F.split("_sentence", " ")).alias("word")
    )
    votes = lexicon.select("word", vote_class(F.col("score")).alias("_vote"))
    per_sentence = (
        words.withColumn("word", F.lower("word")).join(votes, "word")
        .groupBy("_row", "_at").agg(F.collect_list("_vote").alias("_found"))
        .groupBy("_row").agg(F.map_from_entries(F.collect_list(F.struct("_at", "_found"))).alias("_by_sentence"))
    )
    none = F.array().cast("array<int>")
    found = F.transform("_sentences", lambda s, i: F.coalesce(F.col("_by_sentence")[i], none))
    return keyed.join(per_sentence, "_row", "left").withColumn("_votes", found).drop("_row", "_by_sentence")


def _count_class(votes: Column, cls: int) -> Column:
    return F.size(F.filter(votes, lambda c: c == F.lit(cls)))


def probs_of_votes(votes: Column) -> Column:
    """Five vote shares; ``[0, 0, 1, 0, 0]`` without votes.

    ``votes`` should be a column or lambda variable, not an expression, so
    the votes are computed once.
    """
    k = F.size(votes)
    shares = F.array(*[_count_class(votes, i) / k for i in range(CLASSES)])
    return F.when(k > 0, shares).otherwise(F.array(*[F.lit(p) for p in NEUTRAL_PROBS]))


def label_of_votes(votes: Column) -> Column:
    """NEUTRAL if p2 > 1/2, else POSITIVE if p2 + p3 + p4 > 1/2, else NEGATIVE,
    compared on integer vote counts so shares of exactly 1/2 are not rounded."""
    k = F.size(votes)

    def n(*classes):
        return F.size(F.filter(votes, lambda c: c.isin(*classes)))

    return (
        F.when(k == 0, F.lit("NEUTRAL"))
        .when(2 * n(2) > k, F.lit("NEUTRAL"))
        .when(2 * n(2, 3, 4) > k, F.lit("POSITIVE"))
        .otherwise(F.lit("NEGATIVE"))
    )


def label_sentences(probs: Column) -> Column:
    """The label of any five-probability array (zero-based classes)."""
    return (
        F.when(probs[2] > 0.5, F.lit("NEUTRAL"))
        .when(probs[2] + probs[3] + probs[4] > 0.5, F.lit("POSITIVE"))
        .otherwise(F.lit("NEGATIVE"))
    )


def split_sentences(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``key, position, sentence``: one row per sentence, 0-based positions."""
    return docs.select(key, F.posexplode(sentences(text)).alias("position", "sentence")).select(
        key, F.col("position").cast("int"), "sentence"
    )


def score_sentences(
    docs: DataFrame, key: str, lexicon: DataFrame, text: str = "text", limit: int = INLINE_LIMIT
) -> DataFrame:
    """``key, position, probs, label`` for every sentence."""
    votes = with_votes(spread(docs), text, lexicon, limit).select(key, F.posexplode("_votes").alias("position", "_votes"))
    return votes.select(
        key, F.col("position").cast("int"),
        probs_of_votes(F.col("_votes")).alias("probs"),
        label_of_votes(F.col("_votes")).alias("label"),
    )


def document_sentiment(
    docs: DataFrame,
    lexicon: DataFrame,
    text: str = "text",
    by: list[str] | None = None,
    limit: int = INLINE_LIMIT,
) -> DataFrame:
    """``[by...], text, n_sentences, n_positive, n_negative, sentiment``.

    Documents are grouped by exact text (within ``by``), so copies collapse
    and texts without a sentence vanish. POSITIVE needs more positive than
    negative sentences; ties and all-neutral documents are NEGATIVE, and no
    document is NEUTRAL.
    """
    voted = with_votes(spread(docs), text, lexicon, limit).select(*(by or []), F.col(text).alias("text"), "_votes")
    labels = F.transform("_votes", lambda v: label_of_votes(v))
    per_line = voted.select(*(by or []), "text", labels.alias("_labels")).where(F.size("_labels") > 0)
    counted = per_line.select(
        *(by or []), "text",
        F.size("_labels").alias("n_sentences"),
        F.size(F.filter("_labels", lambda l: l == "POSITIVE")).alias("n_positive"),
        F.size(F.filter("_labels", lambda l: l == "NEGATIVE")).alias("n_negative"),
    )
    # Copies of a text have identical counts; max keeps one of them.
    per_doc = counted.groupBy(*(by or []), "text").agg(
        *[F.max(c).cast("int").alias(c) for c in ("n_sentences", "n_positive", "n_negative")]
    )
    verdict = F.when(F.col("n_positive") > F.col("n_negative"), F.lit("POSITIVE")).otherwise(F.lit("NEGATIVE"))
    return per_doc.withColumn("sentiment", verdict)


def error_rates(docs: DataFrame, lexicon: DataFrame, corpus: str = "corpus", expected: dict | None = None) -> DataFrame:
    """``corpus, expected, n_docs, n_errors, error_rate`` per labelled corpus.

    A corpus without documents has a count of 0 and no rate.
    """
    expected = expected or {"positive": "POSITIVE", "negative": "NEGATIVE"}
    corpora = docs.sparkSession.createDataFrame(list(expected.items()), f"`{corpus}` string, expected string")
    labelled = document_sentiment(docs.where(F.col(corpus).isin(*expected)), lexicon, by=[corpus])
    per_corpus = corpora.join(labelled, corpus, "left").groupBy(corpus, "expected").agg(
        F.count("sentiment").alias("n_docs"),
        F.count_if(F.col("sentiment") != F.col("expected")).alias("n_errors"),
    )
    return per_corpus.select(
        F.col(corpus).alias("corpus"), "expected", "n_docs", "n_errors",
        F.when(F.col("n_docs") > 0, F.col("n_errors") / F.col("n_docs")).alias("error_rate"),
    )


def sentiment_confusion(docs: DataFrame, lexicon: DataFrame, corpus: str = "corpus") -> DataFrame:
    """Confusion percentages and accuracy over a positive and a negative corpus,
    each labelled alone (copies collapse within a corpus, not across)."""
    labelled = document_sentiment(docs.where(F.col(corpus).isin("positive", "negative")), lexicon, by=[corpus])
    is_pos = F.col(corpus) == "positive"
    wrong = (is_pos & (F.col("sentiment") != "POSITIVE")) | (~is_pos & (F.col("sentiment") != "NEGATIVE"))
    c = labelled.agg(
        F.count_if(is_pos).alias("p"),
        F.count_if(~is_pos).alias("q"),
        F.count_if(is_pos & wrong).alias("ep"),
        F.count_if(~is_pos & wrong).alias("eq"),
    )
    p, q, ep, eq = (F.col(x) for x in ("p", "q", "ep", "eq"))
    pos_as_neg = F.when(p > 0, 100.0 * ep / p)
    neg_as_pos = F.when(q > 0, 100.0 * eq / q)
    return c.select(
        pos_as_neg.alias("pos_as_neg"),
        (100.0 - pos_as_neg).alias("pos_as_pos"),
        neg_as_pos.alias("neg_as_pos"),
        (100.0 - neg_as_pos).alias("neg_as_neg"),
        F.when(p + q > 0, 100.0 - 100.0 * (ep + eq) / (p + q)).alias("accuracy"),
        (p + q).alias("n_docs"),
    )


# --- jobs over the tables of a data folder -----------------------------------


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_lines")


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_lexicon(read_table(spark, data_dir, "lexicon_words"))[0]


def sentences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, position, sentence`` for every review line."""
    return split_sentences(_reviews(spark, data_dir), "line_id")


def learned_sentences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, position, sentence`` for every review line, not cut after abbreviations."""
    return split_sentences_learned(_reviews(spark, data_dir), "line_id")


def sentence_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, position, probs, label`` for every review sentence."""
    return score_sentences(_reviews(spark, data_dir), "line_id", _lexicon(spark, data_dir))


def document_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per distinct review text, corpus ignored."""
    return document_sentiment(_reviews(spark, data_dir), _lexicon(spark, data_dir))


def error_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error rate of the positive and negative corpora."""
    return error_rates(_reviews(spark, data_dir), _lexicon(spark, data_dir))


def evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion percentages and accuracy of the two scored corpora."""
    return sentiment_confusion(_reviews(spark, data_dir), _lexicon(spark, data_dir))


def labels_text_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``text<TAB>label`` lines to a fresh shared folder and read them back."""
    labelled = document_sentiment(_reviews(spark, data_dir), _lexicon(spark, data_dir))
    out = scratch_path(spark, "review-labels")
    write_labelled_text(labelled, out, "text", "sentiment")
    return read_labelled_text(spark, out, "text", "sentiment")


# --- command line ----------------------------------------------------------------


def read_lexicon_file(spark: SparkSession, path: str) -> DataFrame:
    """A tab-separated ``word, score`` file, checked as by :func:`load_lexicon`."""
    raw = read_delimited(spark, path, "word string, score string", sep="\t")
    return load_lexicon(raw.withColumn("score", F.col("score").try_cast("int")))[0]


def run(spark: SparkSession, mode: str, first: str, second: str, lexicon_path: str) -> DataFrame:
    """The review-sentiment entry point.

    ``evaluate``: ``first`` and ``second`` are folders of positive and of
    negative documents, one per line; returns the confusion report. Any other
    mode labels the documents of folder ``first``, writes ``text<TAB>label``
    files to folder ``second`` and returns the labelled documents.
    """
    lexicon = read_lexicon_file(spark, lexicon_path)
    if mode == "evaluate":
        docs = read_line_corpus(spark, first).withColumn("corpus", F.lit("positive")).unionByName(
            read_line_corpus(spark, second).withColumn("corpus", F.lit("negative"))
        )
        return sentiment_confusion(docs, lexicon)
    labelled = document_sentiment(read_line_corpus(spark, first), lexicon)
    write_labelled_text(labelled, second, "text", "sentiment")
    return labelled


def main(argv: list[str] | None = None) -> None:
    """``evaluate POS_DIR NEG_DIR LEXICON`` prints the confusion report;
    any other mode, ``MODE IN_DIR OUT_DIR LEXICON``, labels one document per
    line of ``IN_DIR`` and writes ``text<TAB>label`` files to ``OUT_DIR``.
    ``LEXICON`` is a tab-separated ``word, score`` file."""
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) != 4:
        raise SystemExit(main.__doc__)
    spark = SparkSession.builder.appName("review-sentiment").getOrCreate()
    result = run(spark, *args)
    if args[0] == "evaluate":
        result.show(truncate=False)


if __name__ == "__main__":
    main()
