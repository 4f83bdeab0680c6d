"""Scan for credentials in texts, with a random forest that removes false findings."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from quarry.session import checkpointed, scratch_path

#: A finding is a run of at least 16 of these characters.
KEY = r"[A-Za-z0-9+/_=-]{16,}"
CHARACTERS = "abcdefghijklmnopqrstuvwxyz0123456789+/_=-"
WORDS_BEFORE, WORDS_AFTER = 3, 2
#: The dictionary holds words that make up at least one in this many, so no more words than this.
DICTIONARY_SHARE = 20_000
#: Longer runs without white space are no words of a language.
LONGEST_WORD = 40
#: Words within a candidate, told apart by case and marks.
PARTS = "[A-Z]{3,}|[A-Z]?[a-z]{2,}"


class Language(NamedTuple):
    """Ordinary language: log probability of each character after another, and frequent words."""

    transitions: list[float]
    dictionary: list[str]


class SecretModel(NamedTuple):
    """What a fit leaves: the language around findings and the forest, if there was one to fit."""

    language: Language
    forest: PipelineModel | None


def findings(texts: DataFrame) -> DataFrame:
    """All key-like strings in ``texts`` (doc_id, path, text) with their neighbours.

    Columns: doc_id, path, position (of the word in the text), candidate,
    before and after (neighbouring words). A null or empty text has none, a
    null path is empty; repeated rows repeat their findings.
    """
    words = texts.select("doc_id", F.coalesce("path", F.lit("")).alias("path"), F.split("text", r"\s+").alias("words"))
    places = F.filter(
        F.transform("words", lambda w, i: F.when((F.length(w) >= 16) & w.rlike(KEY), i)), lambda i: i.isNotNull()
    )
    found = words.select("doc_id", "path", "words", F.explode(places).alias("position"))
    first = F.greatest(F.col("position") - WORDS_BEFORE, F.lit(0))
    return found.select(
        "doc_id",
        "path",
        "position",
        F.explode(F.regexp_extract_all(F.get("words", F.col("position")), F.lit(KEY), F.lit(0))).alias("candidate"),
        plain(F.slice("words", first + 1, F.col("position") - first)).alias("before"),
        plain(F.slice("words", F.col("position") + 2, F.lit(WORDS_AFTER))).alias("after"),
    )


def plain(words: Column) -> Column:
    """Words in lower case without the marks around them; marks alone stay."""
    return F.transform(words, lambda w: F.regexp_replace(F.lower(w), r"(?<=\w)\W+\z|\A\W+(?=\w)", ""))


def pair_codes(text: Column) -> Column:
    """Numbers of all neighbouring character pairs of a text."""
    number = lambda i: F.instr(F.lit(CHARACTERS), F.substring(F.lower(text), i, F.lit(1)))
    places = F.when(F.length(text) > 1, F.sequence(F.lit(1), F.length(text) - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: number(i) * (len(CHARACTERS) + 1) + number(i + 1))


def learn_language(texts: DataFrame) -> Language:
    """Character transitions and frequent words of all ``texts`` (text), key-like strings left out.

    Words are counted before anything else is done with them, so a frequent
    one costs no more than a rare one. Without words all transitions are
    equally likely and the dictionary is empty.
    """
    runs = texts.select(F.explode(F.split("text", r"\s+")).alias("run")).where(F.length("run") <= LONGEST_WORD)
    # Spark tests runs before it counts them; most are too short to need the pattern.
    runs = runs.groupBy("run").count().where((F.length("run") < 16) | ~F.col("run").rlike(KEY))
    words = runs.select(plain(F.array("run"))[0].alias("word"), "count").groupBy("word").agg(F.sum("count").alias("n"))
    words = checkpointed(words.where("word <> ''"))
    total = words.agg(F.sum("n")).first()[0] or 0
    frequent = words.where((F.col("n") * DICTIONARY_SHARE >= total) & F.col("word").rlike(r"\A[a-z]{3,}\z"))
    pairs = words.select(F.explode(pair_codes(F.col("word"))).alias("pair"), "n").groupBy("pair").agg(F.sum("n").alias("n"))
    size = len(CHARACTERS) + 1
    seen = {r["pair"]: r["n"] for r in pairs.collect()}  # at most 42 * 42 rows
    totals = [sum(seen.get(a * size + b, 0) for b in range(size)) for a in range(size)]
    return Language(
        [math.log((seen.get(a * size + b, 0) + 1) / (totals[a] + size)) for a in range(size) for b in range(size)],
        sorted(r["word"] for r in frequent.select("word").collect()),
    )


def with_measures(found: DataFrame, language: Language) -> DataFrame:
    """``found`` with the numbers and words that the forest looks at."""
    scores = F.lit(language.transitions)
    text = F.col("candidate")
    likelihood = F.aggregate(
        pair_codes(text), F.lit(0.0), lambda total, pair: total + F.element_at(scores, pair + 1)
    )
    # One SQL text: a call for each word of the dictionary would take long.
    known = ", ".join(f"'{word}'" for word in language.dictionary or [""])
    covered = F.expr(
        f"aggregate(regexp_extract_all(candidate, '{PARTS}', 0), 0, (n, w) -> n + IF(lower(w) IN ({known}), length(w), 0))"
    )
    return found.withColumns({
        "size": F.length(text).cast("double"),
        "likelihood": likelihood / F.length(text),
        "coverage": covered / F.length(text),
        "path_parts": F.split("path", r"[/._-]+"),
        "neighbours": F.concat(
            F.transform("before", lambda w: F.concat(F.lit("<"), w)), F.transform("after", lambda w: F.concat(F.lit(">"), w))
        ),
    })


def sampled(labelled: DataFrame, max_rows: int) -> DataFrame:
    """At most ``max_rows`` different rows of ``labelled``, chosen by a hash of their content.

    The hash alone leaves about as many rows as wanted, so that no task gets
    more than those.
    """
    path = scratch_path(labelled.sparkSession, "labelled-findings")
    labelled.where("label IS NOT NULL").write.parquet(path)
    rows = labelled.sparkSession.read.schema(labelled.schema).parquet(path)
    order = F.xxhash64("candidate", "doc_id", "position")
    share = min(1.0, max_rows / max(rows.count(), 1))
    some = rows.where(F.pmod(order, F.lit(2**31)) < int(share * 2**31))
    return checkpointed(some.dropDuplicates(["candidate", "doc_id", "position"]).orderBy(order).limit(max_rows))


def fit_secret_model(labelled: DataFrame, texts: DataFrame, max_rows: int = 20_000, seed: int = 7) -> SecretModel:
    """Fit on labelled findings: the columns of ``findings`` and ``label``, 1 for true secrets.

    The forest is fitted on a sample of at most ``max_rows`` labelled findings.
    Ordinary language is learned from all ``texts`` (text). Without rows of
    both labels there is nothing to tell apart and no forest.
    """
    language = learn_language(texts)
    rows = sampled(labelled, max_rows)
    if rows.select("label").distinct().count() < 2:
        return SecretModel(language, None)
    stages = [
        HashingTF(inputCol="path_parts", outputCol="path_vector", numFeatures=32, binary=True),
        HashingTF(inputCol="neighbours", outputCol="neighbour_vector", numFeatures=256, binary=True),
        VectorAssembler(
            inputCols=["size", "likelihood", "coverage", "path_vector", "neighbour_vector"], outputCol="features"
        ),
        RandomForestClassifier(
            numTrees=40, maxDepth=8, featureSubsetStrategy="onethird", seed=seed, probabilityCol="odds"
        ),
    ]
    return SecretModel(language, Pipeline(stages=stages).fit(with_measures(rows, language)))


def scan_for_secrets(texts: DataFrame, model: SecretModel) -> DataFrame:
    """Every finding in ``texts`` (doc_id, path, text) with its score and verdict.

    Columns: doc_id, position, candidate, score (share of the forest's votes
    for a secret) and secret. False findings stay in the result with secret
    false. A model without forest clears no finding: all count as secrets, with
    a null score. Other columns of ``texts`` are ignored.
    """
    if model.forest is None:
        unjudged = {"score": F.lit(None).cast("double"), "secret": F.lit(True)}
        return findings(texts).select("doc_id", "position", "candidate", *[v.alias(c) for c, v in unjudged.items()])
    judged = model.forest.transform(with_measures(findings(texts), model.language))
    score = vector_to_array("odds")[1]
    return judged.select("doc_id", "position", "candidate", score.alias("score"), (F.col("prediction") == 1).alias("secret"))
