"""Topic discovery over a file-per-document corpus.

Steps: consecutive document ids by path, class tokenization, stop-word and
short-token removal, Porter stems, term counts, a top-k vocabulary, count
vectors, tf-idf weights and online variational LDA. Tables flow between the
steps; the only driver-side values are the bounded vocabulary list and the
document count.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel, IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.operators.corpus import (
    count_rows,
    remove_stop_words,
    stem_corpus,
    stop_word_table,
    term_counts,
    tfidf_rows,
    tokenize_corpus,
    top_vocabulary,
    with_doc_ids,
)
from quarry.session import checkpointed, read_table, scratch_path, spread
from quarry.sources.files import read_file_corpus

VOCAB_SIZE = 10000


def prepare_corpus(files: DataFrame, stop_lines: DataFrame, lowercase: bool = False) -> DataFrame:
    """``doc_id, path, tokens`` after ids, tokenization and stop-word removal;
    documents left empty are dropped (their ids stay used)."""
    docs = with_doc_ids(spread(files.select("path", "text")), "path")
    tokens = tokenize_corpus(docs, "text", lowercase)
    return remove_stop_words(tokens, "tokens", stop_word_table(stop_lines)).select("doc_id", "path", "tokens")


def stemmed_corpus(files: DataFrame, stop_lines: DataFrame) -> DataFrame:
    """``doc_id, terms``: the stems of the prepared corpus."""
    return stem_corpus(prepare_corpus(files, stop_lines), "tokens", "terms").select("doc_id", "terms")


def fit_topics(
    weighted: DataFrame,
    k: int = 5,
    max_iter: int = 50,
    seed: int = 42,
    features: str = "weights",
    model_path: str | None = None,
):
    """Online variational LDA with a fixed document concentration."""
    lda = LDA(
        k=k,
        maxIter=max_iter,
        seed=seed,
        optimizer="online",
        optimizeDocConcentration=False,
        featuresCol=features,
    )
    model = lda.fit(weighted)
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def describe_topics(model, vocabulary: DataFrame, n: int = 5) -> DataFrame:
    """``topic, rank, term, weight``: the ``n`` heaviest terms of each topic."""
    described = model.describeTopics(n).select(
        "topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("rank", "e")
    )
    return described.join(
        F.broadcast(vocabulary.select(F.col("term_index").alias("e_index"), "term")),
        F.col("e.termIndices") == F.col("e_index"),
    ).select(
        F.col("topic").cast("int"),
        F.col("rank").cast("int"),
        "term",
        F.col("e.termWeights").alias("weight"),
    )


def fit_corpus_topics(
    files: DataFrame,
    stop_lines: DataFrame,
    vocab_size: int = VOCAB_SIZE,
    k: int = 5,
    max_iter: int = 50,
    seed: int = 42,
    model_path: str | None = None,
):
    """Prepare the corpus, weight it by tf-idf and fit the topic model.

    Returns ``(model, weighted, vocabulary)``; ``weighted`` holds
    ``doc_id, weights`` and stays cached for the caller, who unpersists it.
    """
    stems = checkpointed(stemmed_corpus(files, stop_lines))
    vocabulary = checkpointed(top_vocabulary(term_counts(stems), vocab_size))
    terms = [r["term"] for r in vocabulary.orderBy("term_index").select("term").collect()]
    vectorizer = CountVectorizerModel.from_vocabulary(terms, inputCol="terms", outputCol="counts")
    counted = vectorizer.transform(stems)
    weighted = IDF(inputCol="counts", outputCol="weights").fit(counted).transform(counted)
    weighted = weighted.select("doc_id", "weights").persist()
    model = fit_topics(weighted, k, max_iter, seed, "weights", model_path)
    return model, weighted, vocabulary


def discover_topics(
    files: DataFrame,
    stop_lines: DataFrame,
    vocab_size: int = VOCAB_SIZE,
    k: int = 5,
    max_iter: int = 50,
    seed: int = 42,
    model_path: str | None = None,
) -> DataFrame:
    """Raw documents to the top five terms of each of ``k`` topics."""
    model, weighted, vocabulary = fit_corpus_topics(files, stop_lines, vocab_size, k, max_iter, seed, model_path)
    weighted.unpersist()
    return describe_topics(model, vocabulary, 5)


def document_topics(model, weighted: DataFrame) -> DataFrame:
    """``doc_id, topic, weight``: each document's heaviest topic in its inferred mixture."""
    mixed = model.transform(weighted).select("doc_id", vector_to_array("topicDistribution").alias("_p"))
    best = mixed.select(
        "doc_id",
        F.array_max("_p").alias("weight"),
        (F.array_position("_p", F.array_max("_p")) - 1).cast("int").alias("topic"),
    )
    return best.select("doc_id", "topic", "weight")


# --- jobs over the tables of a data folder -----------------------------------


def _inputs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "topic_files"), read_table(spark, data_dir, "stop_lines")


def stop_word_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lower-case stop words of the stop-word file lines."""
    return stop_word_table(read_table(spark, data_dir, "stop_lines"))


def doc_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, path, kept``: ids by path and whether the document keeps tokens."""
    files, stop = _inputs(spark, data_dir)
    docs = with_doc_ids(spread(files.select("path", "text")), "path")
    tokens = tokenize_corpus(docs, "text")
    filtered = remove_stop_words(tokens, "tokens", stop_word_table(stop), keep_empty=True)
    return filtered.select("doc_id", "path", F.coalesce(F.size("tokens") > 0, F.lit(False)).alias("kept"))


def tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, tokens`` of every document, empty ones included."""
    files, _ = _inputs(spark, data_dir)
    docs = with_doc_ids(spread(files.select("path", "text")), "path")
    return tokenize_corpus(docs, "text").select("doc_id", "tokens")


def stop_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, tokens`` after stop-word and short-token removal."""
    files, stop = _inputs(spark, data_dir)
    return prepare_corpus(files, stop).select("doc_id", "tokens")


def stems_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, terms``: Porter stems of the filtered tokens."""
    files, stop = _inputs(spark, data_dir)
    return stemmed_corpus(files, stop)


def term_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term, n`` over the prepared corpus."""
    files, stop = _inputs(spark, data_dir)
    return term_counts(stemmed_corpus(files, stop))


def vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term, term_index, n``: the 10,000 most frequent terms."""
    files, stop = _inputs(spark, data_dir)
    return top_vocabulary(term_counts(stemmed_corpus(files, stop)), VOCAB_SIZE)


def corpus_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents kept, distinct terms, tokens, vocabulary size and covered tokens."""
    files, stop = _inputs(spark, data_dir)
    stems = checkpointed(stemmed_corpus(files, stop))
    counts = term_counts(stems)
    vocabulary = top_vocabulary(counts, VOCAB_SIZE)
    n_docs = stems.count()
    in_vocab = counts.join(F.broadcast(vocabulary.select("term", "term_index")), "term", "left")
    covered = F.col("term_index").isNotNull()
    stats = in_vocab.agg(
        F.count(F.lit(1)).alias("n_terms"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.count_if(covered).alias("n_vocab"),
        F.coalesce(F.sum(F.when(covered, F.col("n"))), F.lit(0)).cast("bigint").alias("n_covered"),
    )
    return stats.select(F.lit(n_docs).cast("bigint").alias("n_docs"), "n_terms", "n_tokens", "n_vocab", "n_covered")


def count_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, term_index, count`` for vocabulary terms."""
    files, stop = _inputs(spark, data_dir)
    stems = checkpointed(stemmed_corpus(files, stop))
    vocabulary = top_vocabulary(term_counts(stems), VOCAB_SIZE)
    return count_rows(stems, vocabulary)


def tfidf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, term_index, weight``: counts weighted by ``ln((N+1)/(df+1))``."""
    files, stop = _inputs(spark, data_dir)
    stems = checkpointed(stemmed_corpus(files, stop))
    vocabulary = top_vocabulary(term_counts(stems), VOCAB_SIZE)
    return tfidf_rows(count_rows(stems, vocabulary), stems.count())


def topic_discovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five LDA topics and their top five terms; the model is kept in the shared folder."""
    files, stop = _inputs(spark, data_dir)
    return discover_topics(files, stop, model_path=scratch_path(spark, "topic-model"))


def document_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dominant topic of every prepared document, from the same model."""
    files, stop = _inputs(spark, data_dir)
    model, weighted, _ = fit_corpus_topics(files, stop, model_path=scratch_path(spark, "topic-model"))
    result = checkpointed(document_topics(model, weighted))
    weighted.unpersist()
    return result


def topic_discovery_from_files(spark: SparkSession, corpus_glob: str, stop_path: str, model_path: str | None = None) -> DataFrame:
    """The same job over a glob of document folders and a stop-word text file."""
    files = read_file_corpus(spark, corpus_glob)
    stop_lines = spark.read.text(stop_path).select(F.col("value").alias("line"))
    return discover_topics(files, stop_lines, model_path=model_path)


# --- the same results as DuckDB SQL over the tables, registered as views by name ---

STOP_WORD_LIST_SQL = r"""
SELECT DISTINCT lower(w) AS word
FROM (SELECT unnest(regexp_split_to_array(regexp_replace(line, '^\x{FEFF}', ''), '[ \t\n\r\f\v]+')) AS w
      FROM stop_lines)
WHERE w <> ''"""
