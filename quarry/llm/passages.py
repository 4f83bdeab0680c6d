"""Removal of passages that repeat across documents, by windows of three lines and of fifty words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from quarry.llm.lines import TEXT, WORD, later_occurrences, line_windows, spot, text_of, uncovered, with_starts, with_text
from quarry.session import checkpointed

WORD_WINDOW = 50

#: A mark is the hash of so many words. The smallest of REACH marks in a row
#: stands for them all, so every word window holds at least one such mark.
MARK_WORDS = 8
REACH = 42
BLANKS = " \t\n\x0b\f\r"


def hashed_words(text: str) -> Column:
    """The hash of every word of a text."""
    return F.transform(F.split(F.rtrim(text, F.lit(BLANKS)), r"\s+"), lambda w: F.xxhash64(w))


def ahead(values: str, i: Column, n: int, step: int = 1) -> list[Column]:
    """``n`` elements of an array column from place ``i`` on."""
    return [F.get(values, i + k * step) for k in range(n)]


def lowest_marks(docs: DataFrame) -> DataFrame:
    """The marks that stand for the word windows of every text: doc_id, spot of the first such window, mark."""
    # The place in the low bits tells equal marks of one text apart.
    placed = lambda _, i: F.xxhash64(*ahead("words", i, MARK_WORDS)).bitwiseAND(~0xFFFFFF).bitwiseOR(
        i.bitwiseAND(0xFFFFFF).cast("long")
    )
    rows = docs.select("doc_id", spot(WORD, F.lit(0)), hashed_words("text").alias("words")).where(F.size("words") >= WORD_WINDOW)
    rows = rows.select("doc_id", "spot", F.transform("words", placed).alias("marks"))
    rows = rows.select("doc_id", "spot", F.transform("marks", lambda _, i: F.least(*ahead("marks", i, 7))).alias("near"))
    rows = rows.select(
        "doc_id", "spot", F.transform("near", lambda _, i: F.least(*ahead("near", i, REACH // 7, 7))).alias("low")
    )
    changes = F.transform(
        "low", lambda x, i: F.when((i == 0) | (x != F.get("low", i - 1)), F.struct(F.shiftright(x, 24).alias("mark"), i.alias("place")))
    )
    return rows.select("doc_id", "spot", F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("m")).select(
        "doc_id", (F.col("spot") + F.col("m.place")).alias("spot"), "m.mark"
    )


def shared_places(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """Where word windows may repeat: id, hash and ``places``, each the first of REACH window starts.

    Equal windows have equal smallest marks, so a window whose mark occurs
    nowhere else is unique. Only a few marks a hundred words are compared, and
    none in texts that are ``copies`` as a whole.
    """
    marks = checkpointed(lowest_marks(docs))
    repeated = marks.groupBy("mark").agg(F.min("spot").alias("a"), F.max("spot").alias("b")).where("a <> b").select("mark")
    known = copies.select(F.col("doc_id").alias("id"), text_of(F.col("spot")).alias("hash")).distinct()
    places = (
        marks.join(repeated, "mark")
        .groupBy(F.col("doc_id").alias("id"), text_of(F.col("spot")).alias("hash"))
        .agg(F.collect_set(F.col("spot").bitwiseAND((1 << 30) - 1).cast("int")).alias("places"))
    )
    same = places["id"].eqNullSafe(known["id"]) & (places["hash"] == known["hash"])
    return places.join(known, same, "left_anti")


def word_windows(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """Hashes of the runs of fifty words that may repeat: doc_id, spot, h1, h2."""
    places = checkpointed(shared_places(docs, copies))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.hash("text") == F.col("hash"))
    hashed = docs.select("doc_id", "text").join(places, same).select(
        "doc_id", spot(WORD, F.lit(0)), "places", hashed_words("text").alias("words")
    )
    fives = hashed.select(
        "doc_id", "spot", "places", F.transform("words", lambda _, i: F.xxhash64(*ahead("words", i, 5))).alias("fives")
    )
    last = F.size("fives") - WORD_WINDOW
    starts = F.flatten(
        F.transform(
            F.filter("places", lambda p: p <= last), lambda p: F.sequence(p, F.least(p + REACH - 1, last))
        )
    )
    at = fives.select("doc_id", "spot", "fives", F.explode(F.array_distinct(starts)).alias("pos"))
    parts = ahead("fives", F.col("pos"), WORD_WINDOW // 5, 5)
    return at.select("doc_id", (F.col("spot") + F.col("pos")).alias("spot"), F.xxhash64(*parts).alias("h1"), F.hash(*parts).alias("h2"))


def word_repeats(windows: DataFrame) -> DataFrame:
    """Word windows that a document with a smaller doc_id has, too: doc_id, spot.

    What a document repeats within itself stays, so the smallest doc_id of a
    window is all there is to know about its first occurrence.
    """
    document = F.coalesce("doc_id", F.lit(-(2**63)))
    firsts = (
        windows.groupBy("h1", "h2").agg(F.min(document).alias("first"), F.max(document).alias("last")).where("first <> last")
    )
    return windows.join(firsts.drop("last"), ["h1", "h2"]).where(document != F.col("first")).select("doc_id", "spot")


def cut_words(pieces: str, starts: str) -> Column:
    """The joined ``pieces`` (words with the blanks behind them) without the word windows at ``starts``.

    Line breaks stay, so lines keep their places.
    """
    lone = lambda near, s: near.isNull() | (F.abs(near - s) > WORD_WINDOW)
    heads = F.filter(starts, lambda s, i: lone(F.get(starts, i - 1), s))
    ends = F.transform(F.filter(starts, lambda s, i: lone(F.get(starts, i + 1), s)), lambda s: s + WORD_WINDOW)
    gaps = F.arrays_zip(
        F.concat(F.array(F.lit(0)), ends).alias("start"),
        F.concat(heads, F.array(F.size(pieces))).alias("stop"),
        F.concat(ends, F.array(F.size(pieces))).alias("next"),
    )
    part = lambda a, b: F.array_join(F.slice(pieces, a + 1, b - a), "")
    return F.array_join(
        F.transform(
            gaps,
            lambda g: F.concat(part(g["start"], g["stop"]), F.regexp_replace(part(g["stop"], g["next"]), r"[^\n]+", "")),
        ),
        "",
    )


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with all later copies of repeated passages removed.

    A passage is a run of three lines, or of fifty words wherever it starts and
    ends and however its lines are broken. Covered stretches are merged and the
    uncovered ones joined again; lines that lose all their words go. Every
    passage keeps its first instance. All rows and columns stay, only ``text``
    changes; a text that is a copy throughout becomes empty. Null texts, shorter
    texts and blank passages are left alone. Rows equal in doc_id and text count
    as one document: they are treated alike and are no copies of each other. A
    row without doc_id comes first in the order. Different texts with the same
    doc_id, or without one, keep runs of words that only they share.
    """
    texts = docs.where("text IS NOT NULL").select(
        "doc_id", spot(TEXT, F.lit(0)), F.xxhash64("text").alias("h1"), F.hash("text").alias("h2")
    )
    copies = checkpointed(later_occurrences(texts))
    lines = later_occurrences(line_windows(docs)).select("doc_id", "spot")
    words = word_repeats(word_windows(docs, copies))
    rows = with_starts(docs, lines.union(words).union(copies.select("doc_id", "spot")))

    pieces = F.when(F.col("copy") | (F.size("word_starts") > 0), F.split("row.text", r"(?<=\s)(?=\S)"))
    rows = rows.withColumns({"lines": F.split("row.text", "\n"), "pieces": pieces})
    rest = F.when(F.size("word_starts") > 0, F.split(cut_words("pieces", "word_starts"), "\n"))
    rows = rows.select("row", "line_starts", "lines", rest.alias("rest"), (F.col("copy") & (F.size("pieces") >= WORD_WINDOW)).alias("copy"))
    emptied = lambda x, i: (F.trim(x) == "") & (F.trim(F.get("lines", i)) != "")
    left = F.when(F.col("rest").isNull(), F.col("lines")).otherwise(F.transform("rest", lambda x, i: F.when(~emptied(x, i), x)))
    rows = rows.select("row", "line_starts", "copy", left.alias("left"))
    text = (
        F.when(F.col("line_starts").isNull(), F.col("row.text"))
        .when(F.col("copy"), F.lit(""))
        .otherwise(uncovered("left", "line_starts"))
    )
    return with_text(rows, text, docs.columns)
