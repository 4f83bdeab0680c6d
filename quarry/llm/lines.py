"""Removal of lines that repeat across documents, by windows of three lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.session import read_table

WINDOW = 3

#: What a spot names: a line, a word or the text as a whole.
LINE, WORD, TEXT = range(3)


def spot(kind: int, pos: Column) -> Column:
    """A place in a text as one number: hash of the text (32 bits), kind (2) and position (30).

    The hash tells texts with the same doc_id apart.
    """
    text = F.shiftleft(F.hash("text").cast("long"), 32)
    return text.bitwiseOR(F.lit(kind << 30)).bitwiseOR(pos.cast("long")).alias("spot")


def text_of(spot: Column) -> Column:
    return F.shiftright(spot, 32)


def kind_of(spot: Column) -> Column:
    return F.shiftright(spot, 30).bitwiseAND(3)


def line_windows(docs: DataFrame) -> DataFrame:
    """Hashes of every run of three consecutive lines: doc_id, spot, h1, h2.

    Two hashes of different kinds identify a window, so unequal windows do not
    meet by chance in a corpus of any real size. Windows of nothing but
    empty lines and spaces are left out.
    """
    marks = F.transform(
        F.split("text", "\n"),
        lambda x: F.struct(
            F.xxhash64(x).alias("a"), F.hash(x).alias("b"), (F.trim(x) != "").alias("visible")
        ),
    )
    lines = docs.select("doc_id", spot(LINE, F.lit(0)), marks.alias("lines"))
    starts = F.when(F.size("lines") >= WINDOW, F.sequence(F.lit(0), F.size("lines") - WINDOW))

    def window(i):
        part = [F.get("lines", i + k) for k in range(WINDOW)]
        h1 = F.xxhash64(*[x["a"] for x in part]).alias("h1")
        h2 = F.hash(*[x["b"] for x in part]).alias("h2")
        return F.when(part[0]["visible"] | part[1]["visible"] | part[2]["visible"], F.struct(h1, h2))

    return (
        lines.select("doc_id", "spot", F.posexplode(F.transform(starts, window)).alias("pos", "w"))
        .where("w IS NOT NULL")
        .select("doc_id", (F.col("spot") + F.col("pos")).alias("spot"), "w.h1", "w.h2")
    )


def later_occurrences(windows: DataFrame) -> DataFrame:
    """Windows seen before in the corpus, doc_id and spot, with those of the first occurrence.

    The first occurrence is the one with the smallest doc_id and spot. It is
    found by an aggregate with partial sums, so a window that fills much of the
    corpus reaches no single task.
    """
    place = F.struct("doc_id", "spot")
    firsts = (
        windows.groupBy("h1", "h2")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where("first <> last")
        .select("h1", "h2", "first")
    )
    later = windows.join(firsts, ["h1", "h2"]).where(~place.eqNullSafe(F.col("first")))
    return later.select("doc_id", "spot", "first")


def starts_by_text(found: DataFrame) -> DataFrame:
    """Per text (id, hash), the sorted positions of ``found`` spots of each kind; null without one."""
    pos = F.col("spot").bitwiseAND((1 << 30) - 1).cast("int")
    starts = lambda kind: F.sort_array(F.collect_set(F.when(kind_of(F.col("spot")) == kind, pos)))
    return found.groupBy(F.col("doc_id").alias("id"), text_of(F.col("spot")).alias("hash")).agg(
        starts(LINE).alias("line_starts"), starts(WORD).alias("word_starts"), (F.size(starts(TEXT)) > 0).alias("copy")
    )


def with_starts(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``row``, with the ``starts_by_text`` of its text."""
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.hash("row.text") == F.col("hash"))
    return docs.select(F.struct("*").alias("row")).join(starts_by_text(found), same, "left").drop("id", "hash")


def uncovered(lines: str, starts: str) -> Column:
    """The lines outside of all windows at ``starts``, covered stretches being merged."""
    begin = lambda k: F.coalesce(F.get(starts, k - 1) + WINDOW, F.lit(0))
    end = lambda k: F.coalesce(F.get(starts, k), F.size(lines))
    kept = F.transform(
        F.sequence(F.lit(0), F.size(starts)),
        lambda k: F.slice(lines, begin(k) + 1, F.greatest(end(k) - begin(k), F.lit(0))),
    )
    return F.array_join(F.flatten(kept), "\n")


def with_text(rows: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The given columns of ``row``, with a new text."""
    return rows.select(*[(text if c == "text" else F.col("row")[c]).alias(c) for c in columns])


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with all later copies of repeated three-line passages removed.

    Every passage keeps its first instance, also one that a text repeats
    within itself. All rows and columns stay, only ``text`` changes; a text
    that is a copy throughout becomes empty. Null texts, texts of fewer than
    three lines and blank passages are left alone. Rows equal in doc_id and text
    count as one document: they are treated alike and are no copies of each
    other. A row without doc_id comes first in the order.
    """
    rows = with_starts(docs, later_occurrences(line_windows(docs)))
    rows = rows.select("row", "line_starts", F.split("row.text", "\n").alias("lines"))
    text = F.when(F.col("line_starts").isNull(), F.col("row.text")).otherwise(uncovered("lines", "line_starts"))
    return with_text(rows, text, docs.columns)


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without later copies of three-line passages."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents"))
