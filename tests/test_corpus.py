
from quarry.operators.corpus import (
    assign_doc_ids,
    count_rows,
    remove_stop_words,
    stop_word_table,
    term_counts,
    tfidf_rows,
    top_vocabulary,
)


def test_doc_ids_are_consecutive_in_path_order(spark):
    paths = [f"p/{i:05d}-{(i * 7919) % 1000}" for i in range(997)]
    df = spark.createDataFrame([(p, "x") for p in reversed(paths)], "path string, text string").repartition(5)
    rows = assign_doc_ids(df, "path", num_partitions=6).select("path", "doc_id").collect()
    got = sorted((r.doc_id, r.path) for r in rows)
    assert got == list(enumerate(sorted(paths)))


def test_stop_filter_is_case_sensitive_and_drops_empty_documents(spark):
    stop = stop_word_table(spark.createDataFrame([("The\r",), ("of",)], "line string"))
    docs = spark.createDataFrame(
        [(0, ["The", "the", "of", "cell"]), (1, ["of", "an", "the"])], "doc_id long, tokens array<string>"
    )
    out = {r.doc_id: r.tokens for r in remove_stop_words(docs, "tokens", stop).collect()}
    assert out == {0: ["The", "cell"]}


def test_vocabulary_ranks_by_count_then_term(spark):
    docs = spark.createDataFrame(
        [(0, ["b", "a", "c", "c"]), (1, ["a", "d"])], "doc_id long, terms array<string>"
    )
    vocab = top_vocabulary(term_counts(docs), 3)
    assert [(r.term, r.term_index, r.n) for r in vocab.orderBy("term_index").collect()] == [
        ("a", 0, 2), ("c", 1, 2), ("b", 2, 1)
    ]


def test_tfidf_formula(spark):
    import math

    docs = spark.createDataFrame(
        [(0, ["a", "a", "b"]), (1, ["a"]), (2, ["zzz"])], "doc_id long, terms array<string>"
    )
    vocab = top_vocabulary(term_counts(docs), 2)
    counts = count_rows(docs, vocab)
    w = {(r.doc_id, r.term_index): r.weight for r in tfidf_rows(counts, 3).collect()}
    assert w[(0, 0)] == 2 * math.log(4 / 3)
    assert w[(1, 0)] == math.log(4 / 3)
    assert w[(0, 1)] == math.log(4 / 2)
    assert len(w) == 3


def test_ids_join_back_to_whole_documents(spark):
    from quarry.operators.corpus import with_doc_ids

    docs = spark.createDataFrame([("b", "two"), ("a", "one"), ("c", "")], "path string, text string")
    assert sorted((r.doc_id, r.path, r.text) for r in with_doc_ids(docs).collect()) == [
        (0, "a", "one"), (1, "b", "two"), (2, "c", "")
    ]


def test_long_stop_lists_are_joined_with_equal_results(spark, monkeypatch):
    from quarry.operators import corpus

    stop = stop_word_table(spark.createDataFrame([("of",), ("and",)], "line string"))
    docs = spark.createDataFrame(
        [(0, ["cell", "of", "cell", "and", "an", "wall"]), (1, ["of"]), (2, [])], "doc_id long, tokens array<string>"
    )
    results = []
    for limit in (corpus.STOP_INLINE_LIMIT, 0):
        monkeypatch.setattr(corpus, "STOP_INLINE_LIMIT", limit)
        for keep_empty in (False, True):
            out = remove_stop_words(docs, "tokens", stop, keep_empty=keep_empty)
            results.append({r.doc_id: r.tokens for r in out.collect()})
    assert results == 2 * [{0: ["cell", "cell", "wall"]}, {0: ["cell", "cell", "wall"], 1: [], 2: []}]
