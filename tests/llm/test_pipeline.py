"""The corpus pipeline's stages on made-up documents with odd rows."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars long, kept string, starts int, component_id string"
#: Ordinary words for the made-up texts.
WORDS = "the of and to in is that it for was river stone light garden winter letter morning quiet answer window".split()


def sentences(seed, n=12):
    rng = random.Random(seed)
    return "\n".join(" ".join(rng.choices(WORDS, k=12)) + f" {seed}x{i}." for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = {1: sentences(1), 2: sentences(2), 3: sentences(1), 4: None, 5: "", 6: "too short", 7: "# " * 400}
    texts[8] = sentences(8) + "\n" + "\n".join(sentences(2).split("\n")[:5])
    texts[9] = " and ".join(f"stone {i}" for i in range(30_000))
    rows = [(i, text, None if text is None else len(text), "no", None, "c") for i, text in texts.items()]
    return spark.createDataFrame([*rows, rows[1], (None, sentences(10), None, None, None, None)], SCHEMA)


def ids(frame):
    return sorted((r.doc_id for r in frame.select("doc_id").collect()), key=lambda x: (x is None, x))


def test_quality_stage_keeps_clean_documents(spark, docs):
    found = corpus_pipeline.keep_good_documents(spark, docs, "")
    assert found.columns == docs.columns
    assert ids(found) == [1, 2, 2, 3, 8, 9, None]


def test_passage_stage_cuts_later_copies(spark, docs):
    found = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert found.columns == docs.columns and found.count() == docs.count()
    rows = {r.doc_id: r for r in found.collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    # A row without id comes first in the order and shares no passage here.
    assert {i for i in rows if rows[i].text != texts[i]} == {3, 8}
    assert rows[3].text == "" and rows[8].text == sentences(8)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows.values())


def test_near_copy_stage_keeps_one_row_of_each_group(spark, docs):
    found = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert found.columns == docs.columns
    # 3 copies 1, 5 has no words like 4, and 2 is there twice.
    assert ids(found) == [1, 2, 4, 6, 7, 8, 9, None]


@pytest.mark.parametrize("rows", ["all", "none"])
def test_all_stages_in_a_row(spark, docs, tmp_path, rows):
    given = docs if rows == "all" else docs.limit(0)
    given.write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    # 3, a copy of 1, is left without text and has no other empty document to go with.
    assert sorted({r.doc_id for r in found.collect()} - {None}) == ([1, 2, 3, 8, 9] if rows == "all" else [])
