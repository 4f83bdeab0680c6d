"""Rule-based quality verdicts on whole documents.

A table of thresholds is compiled into one Spark projection: word, symbol,
stop-word and line measures are built-in column functions, so nothing is
shuffled and no user function runs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.session import read_table

#: Space and the control characters tab to carriage return separate words.
BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Marks that may stand around a stop word.
PUNCTUATION = ".,;:!?…¿¡\"'`´‘’‚“”„«»‹›()[]{}-–—/*_"

#: The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with as be by this are at from "
    "der die und in den von zu das mit sich des auf für ist im nicht dem ein eine als "
    "de la le et les des en un du une que pour est par dans qui avec pas sur au "
    "el y los se las del por con no su una para es al lo"
).split()
STOP_FORMS = sorted({form for word in STOP_WORDS for form in (word, word.capitalize(), word.upper())})


class Threshold(NamedTuple):
    """Inclusive bounds of one measure; None leaves a side open."""

    measure: str
    low: float | None
    high: float | None


#: A document is kept if every measure lies within its bounds.
THRESHOLDS = (
    Threshold("mean_word_length", 2.5, 12.0),
    Threshold("symbol_ratio", None, 0.1),
    Threshold("stop_word_ratio", 0.1, None),
    Threshold("duplicate_line_ratio", None, 0.34),
)


def within(thresholds: tuple[Threshold, ...]) -> Column:
    """The condition that every listed measure lies within its bounds."""
    verdict = F.lit(True)
    for rule in thresholds:
        if rule.low is not None:
            verdict = verdict & (F.col(rule.measure) >= rule.low)
        if rule.high is not None:
            verdict = verdict & (F.col(rule.measure) <= rule.high)
    return verdict


def repeated_word_count(windows: Column) -> Column:
    """Words inside three-word windows that occur at least twice in a text.

    ``windows`` holds ``(hash, position)`` of every window, sorted, so equal
    windows are neighbours.
    """
    repeated = F.filter(
        F.transform(
            windows,
            lambda x, i: F.when(
                (F.get(windows, i - 1)["h"] == x["h"]) | (F.get(windows, i + 1)["h"] == x["h"]),
                x["i"],
            ),
        ),
        lambda i: i.isNotNull(),
    )
    covered = F.flatten(F.transform(repeated, lambda i: F.array(i, i + 1, i + 2)))
    return F.size(F.array_distinct(covered)).cast("long")


def rate_documents(
    docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS, min_words: int = 50
) -> DataFrame:
    """Every row of ``docs`` (text) as ``document``, with its measures and verdicts.

    ``base_failed`` marks texts with fewer than ``min_words`` words or with
    more than half of their words in repeated three-word windows; ``kept`` is
    true for the others whose measures pass ``thresholds``. A null or empty
    text has no words and fails. Repeated rows are judged each for itself.
    Other columns of ``docs`` may have any name.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, BLANKS), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    split = docs.select(
        F.struct("*").alias("document"),
        words.alias("words"),
        lines.alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
    )
    windows = F.transform(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))),
        lambda w, i: F.struct(
            F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("i")
        ),
    )
    measured = split.select(
        "document",
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.btrim(w, F.lit(PUNCTUATION)).isin(STOP_FORMS))).alias("n_stop_words"),
        F.sort_array(windows).alias("windows"),
    )
    rated = measured.select(
        "document",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        repeated_word_count(F.col("windows")).alias("n_repeat_words"),
        (F.col("word_chars") / per_word).alias("mean_word_length"),
        (F.col("n_symbols") / per_word).alias("symbol_ratio"),
        (F.col("n_stop_words") / per_word).alias("stop_word_ratio"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("duplicate_line_ratio"),
        # Always true. Spark moves no filter below a value of this kind, where it
        # would compute the measures again for every word.
        (F.spark_partition_id() >= 0).alias("measured"),
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    kept = F.col("measured") & ~F.col("base_failed") & within(thresholds)
    return rated.withColumn("base_failed", failed).withColumn("kept", kept).drop("measured")


def judge_documents(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """doc_id, measures and verdicts of every row of ``docs``, see ``rate_documents``."""
    rated = rate_documents(docs, thresholds)
    return rated.select("document.doc_id", *rated.columns[1:])


def quality_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdicts of every document."""
    return judge_documents(read_table(spark, data_dir, "documents"))
