"""Corpus preparation: document ids, stop words, stems, term counts, the
vocabulary, count vectors and tf-idf weights as tables.

Per-document work stays inside the scan stage (regular expressions, array
filters, a memoized stemmer). Only aggregated, bounded tables are broadcast:
the stop list and the vocabulary, whose sizes are checked or capped by ``k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from quarry.functions.porter import stem_tokens
from quarry.functions.text import class_tokens, stop_words_of_line
from quarry.operators.indexing import bounded_broadcast
from quarry.session import checkpointed

LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in its low 33 bits
STOP_INLINE_LIMIT = 20000


def assign_doc_ids(df: DataFrame, order_by: str = "path", id_col: str = "doc_id", num_partitions: int | None = None) -> DataFrame:
    """Consecutive ids from 0 in ascending ``order_by`` order, without a global window.

    Rows are range-partitioned and sorted within partitions; each row's
    position inside its partition comes from ``monotonically_increasing_id``,
    and the partition offsets are a running sum over one count per partition
    (a table as small as the partition count). The ranged rows are
    checkpointed first, so both uses see the same layout even after a retry.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, F.col(order_by))
        .sortWithinPartitions(order_by)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranged = checkpointed(ranged).withColumn("_part", F.shiftright("_mid", LOCAL_BITS))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << LOCAL_BITS) - 1))
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.col("_offset") + local).cast("bigint"))
        .drop("_mid", "_part", "_offset")
    )


def with_doc_ids(docs: DataFrame, key: str = "path", id_col: str = "doc_id") -> DataFrame:
    """Attach consecutive ids by unique ``key`` without moving the documents.

    Ids are assigned on the key column alone (a narrow table that is cheap to
    range-partition and checkpoint) and joined back; the id table is broadcast
    when a count proves it small, so the document text is not shuffled.
    """
    ids = assign_doc_ids(docs.select(key), key, id_col)
    return docs.join(bounded_broadcast(ids), key)


def stop_word_table(lines: DataFrame, line: str = "line") -> DataFrame:
    """Distinct lower-case words of stop-word file lines: ``(word)``."""
    return lines.select(F.explode(stop_words_of_line(line)).alias("word")).distinct()


def tokenize_corpus(docs: DataFrame, text: str = "text", lowercase: bool = False) -> DataFrame:
    """Add ``tokens``: the class tokens of each document, case kept unless asked."""
    source = F.lower(F.col(text)) if lowercase else F.col(text)
    return docs.withColumn("tokens", class_tokens(source))


def remove_stop_words(
    docs: DataFrame, tokens: str, stop: DataFrame, min_len: int = 3, word: str = "word", keep_empty: bool = False
) -> DataFrame:
    """Drop tokens shorter than ``min_len`` and stop words (case-sensitive),
    then documents left without tokens unless ``keep_empty``.

    The stop list is inlined as a hash-set test when it has at most
    ``STOP_INLINE_LIMIT`` words; a larger list is applied with an exploded
    anti-join instead.
    """
    fetched = stop.select(word).limit(STOP_INLINE_LIMIT + 1).collect()
    if len(fetched) <= STOP_INLINE_LIMIT:
        words = [r[0] for r in fetched if r[0] is not None]
        keep = (lambda t: (F.char_length(t) >= min_len) & ~t.isin(*words)) if words else (
            lambda t: F.char_length(t) >= min_len
        )
        filtered = docs.withColumn(tokens, F.filter(F.col(tokens), keep))
        return filtered if keep_empty else filtered.where(F.size(tokens) > 0)
    keyed = checkpointed(docs.withColumn("_row", F.monotonically_increasing_id()))
    exploded = keyed.select("_row", F.posexplode(tokens).alias("_pos", "_tok")).where(
        F.char_length("_tok") >= min_len
    )
    kept = exploded.join(stop.select(F.col(word).alias("_tok")), "_tok", "left_anti")
    regrouped = kept.groupBy("_row").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_pos", "_tok"))), lambda s: s["_tok"]).alias(tokens)
    )
    joined = keyed.drop(tokens).join(regrouped, "_row", "left" if keep_empty else "inner").drop("_row")
    return joined.withColumn(tokens, F.coalesce(tokens, F.array().cast("array<string>")))


def stem_corpus(docs: DataFrame, tokens: str = "tokens", out: str = "terms") -> DataFrame:
    """Add ``out``: the Porter stem of each lower-case ASCII token, order kept."""
    return docs.withColumn(out, stem_tokens(tokens))


def term_counts(docs: DataFrame, terms: str = "terms") -> DataFrame:
    """``term, n``: occurrences of every term over all documents."""
    return docs.select(F.explode(terms).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def top_vocabulary(counts: DataFrame, k: int = 10000) -> DataFrame:
    """``term, term_index, n``: the ``k`` most frequent terms, ties by term.

    The top-k is taken first (``TakeOrderedAndProject``), so the ranking window
    only sees ``k`` rows.
    """
    top = counts.orderBy(F.desc("n"), F.asc("term")).limit(k)
    rank = Window.orderBy(F.desc("n"), F.asc("term"))
    return top.select("term", (F.row_number().over(rank) - 1).cast("int").alias("term_index"), "n")


def count_rows(docs: DataFrame, vocabulary: DataFrame, terms: str = "terms") -> DataFrame:
    """``doc_id, term_index, count`` for vocabulary terms present in each document.

    The vocabulary has at most ``k`` rows and is broadcast.
    """
    exploded = docs.select("doc_id", F.explode(terms).alias("term"))
    joined = exploded.join(F.broadcast(vocabulary.select("term", "term_index")), "term")
    return joined.groupBy("doc_id", "term_index").agg(F.count(F.lit(1)).cast("double").alias("count"))


def tfidf_rows(counts: DataFrame, n_docs: int) -> DataFrame:
    """``doc_id, term_index, weight = count * ln((N + 1) / (df + 1))``.

    Document frequencies are one row per vocabulary term, broadcast back.
    """
    doc_freq = counts.groupBy("term_index").agg(F.count(F.lit(1)).alias("_df"))
    weight = F.col("count") * F.log((F.lit(n_docs) + 1) / (F.col("_df") + 1))
    return counts.join(F.broadcast(doc_freq), "term_index").select(
        "doc_id", "term_index", weight.alias("weight")
    )
