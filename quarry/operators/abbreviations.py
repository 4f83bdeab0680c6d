"""Sentences that don't end at abbreviations, which are learned from the texts themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quarry.functions.text import CLASS_TOKEN

#: A run of letters, with single full stops between letters as in "e.g".
WORD = r"\p{L}+(?:\.\p{L}+)*"
#: Stands between sentences while they are put together; no character of any text.
BREAK = "\uffff"


def abbreviations(texts: DataFrame, text: str = "text", min_count: int = 5, min_share: float = 0.9) -> DataFrame:
    """Lower-case words that a full stop nearly always follows: ``word``.

    A word counts if it occurs at least ``min_count`` times in all texts and a
    full stop comes right after at least ``min_share`` of its occurrences.
    """
    found = texts.select(F.explode(F.regexp_extract_all(text, F.lit(rf"{WORD}\.?"), 0)).alias("found"))
    words = found.groupBy(F.lower(F.rtrim("found", F.lit("."))).alias("word")).agg(
        F.count("*").alias("n"), F.count_if(F.col("found").endswith(".")).alias("closed")
    )
    return words.where((F.col("n") >= min_count) & (F.col("closed") >= min_share * F.col("n"))).select("word")


def split_sentences_learned(texts: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``key, position, sentence``: one row per sentence, with punctuation spaced out.

    Texts are cut after each ``.``, ``!`` or ``?`` before white space, but not
    after the full stop of an abbreviation. ``key`` is unique; a text without
    tokens gives no row.
    """
    pieces = texts.select(key, F.posexplode(F.split(text, r"(?<=[.!?])(?=\s)")).alias("at", "piece"))
    last = F.lower(F.regexp_extract("piece", rf"({WORD})\.\z", 1))
    known = abbreviations(texts, text).withColumn("goes_on", F.lit(True))
    marked = pieces.withColumn("word", last).join(known, "word", "left").select(
        key, "at", F.when(F.col("goes_on"), F.col("piece")).otherwise(F.concat("piece", F.lit(BREAK))).alias("piece")
    )
    whole = marked.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("at", "piece"))).alias("pieces"))
    joined = whole.select(key, F.split(F.array_join("pieces.piece", ""), BREAK).alias("sentences"))
    spaced = F.transform("sentences", lambda s: F.array_join(F.regexp_extract_all(s, F.lit(CLASS_TOKEN), 0), " "))
    return joined.select(key, spaced.alias("sentences")).select(
        key, F.posexplode(F.filter("sentences", lambda s: s != "")).alias("position", "sentence")
    )
