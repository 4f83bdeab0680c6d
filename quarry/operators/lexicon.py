"""Sentiment word lists: loading with quarantine, and scoring token arrays.

A word list is a lookup table of bounded size. When it is small enough
(``INLINE_LIMIT`` words, proven by fetching at most one row more) its words are inlined
as hash-set membership tests (``IN`` lists that Catalyst turns into ``INSET``)
grouped by score, so scoring a token is a few hash probes inside the scan
stage and no shuffle happens. Larger lists fall back to an explode and
equi-join plan that shuffles only the hits.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window, functions as F

from quarry.session import checkpointed

INLINE_LIMIT = 20000


def load_lexicon(raw: DataFrame, word: str = "word", score: str = "score") -> tuple[DataFrame, DataFrame]:
    """Split a raw ``(word, score)`` list into the lookup table and a quarantine.

    Rows without a score are rejected, and a word listed more than once is
    rejected with all of its rows, whatever the scores: keeping either score
    would silently pick one. Words are kept exactly as stored.
    Returns ``(lexicon(word, score), quarantine(word, score, reason))``.
    """
    tagged = raw.select(
        F.col(word).alias("word"),
        F.col(score).alias("score"),
        F.count(F.lit(1)).over(Window.partitionBy(word)).alias("_copies"),
    )
    reason = (
        F.when(F.col("_copies") > 1, F.lit("duplicate word"))
        .when(F.col("score").isNull(), F.lit("missing score"))
    )
    tagged = tagged.withColumn("reason", reason)
    lexicon = tagged.where(F.col("reason").isNull()).select("word", F.col("score").cast("int"))
    quarantine = tagged.where(F.col("reason").isNotNull()).select("word", "score", "reason")
    return lexicon, quarantine


def inline_groups(lexicon: DataFrame, key: Column, limit: int = INLINE_LIMIT) -> dict | None:
    """Words grouped by ``key`` (an expression of ``score``), or None when the
    list is too large to inline."""
    # Fetching one row past the limit proves the size in the same pass.
    rows = lexicon.select("word", key.alias("_k")).limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    groups: dict = defaultdict(list)
    for row in rows:
        if row["_k"] is not None:
            groups[row["_k"]].append(row["word"])
    return dict(groups)


def lookup(token: Column, groups: dict) -> Column:
    """The group key of ``token``, NULL when it is in no group."""
    expr = None
    for k in sorted(groups):
        cond = token.isin(*groups[k])
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
    return F.lit(None) if expr is None else expr


def _mean_or_zero(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(F.size(values) > 0, total / F.size(values)).otherwise(F.lit(0.0))


def lexicon_scores(df: DataFrame, words: str, lexicon: DataFrame, limit: int = INLINE_LIMIT) -> DataFrame:
    """Add ``pscore`` and ``nscore`` to ``df``.

    A hit is an element of ``words`` equal to a lexicon word; repeats count.
    ``pscore`` is the mean score of the positive hits and ``nscore`` of the
    negative ones, 0.0 without such hits; zero scores count on neither side.
    """
    groups = inline_groups(lexicon.where(F.col("score") != 0), F.col("score"), limit)
    if groups is not None:
        # Each step is its own column so the lookups run once per word.
        scored = df.withColumn("_scores", F.transform(F.col(words), lambda t: lookup(t, groups)))
        split = scored.withColumns(
            {
                "_pos": F.filter("_scores", lambda s: s > 0),
                "_neg": F.filter("_scores", lambda s: s < 0),
            }
        )
        return split.withColumns(
            {"pscore": _mean_or_zero(F.col("_pos")), "nscore": _mean_or_zero(F.col("_neg"))}
        ).drop("_scores", "_pos", "_neg")
    # The row key is used on both sides of the join back, so it is fixed by a checkpoint.
    keyed = checkpointed(df.withColumn("_row", F.monotonically_increasing_id()))
    hits = (
        keyed.select("_row", F.explode(words).alias("word"))
        .join(lexicon.where(F.col("score") != 0), "word")
        .groupBy("_row")
        .agg(
            F.avg(F.when(F.col("score") > 0, F.col("score"))).alias("pscore"),
            F.avg(F.when(F.col("score") < 0, F.col("score"))).alias("nscore"),
        )
    )
    return (
        keyed.join(hits, "_row", "left")
        .withColumn("pscore", F.coalesce("pscore", F.lit(0.0)))
        .withColumn("nscore", F.coalesce("nscore", F.lit(0.0)))
        .drop("_row")
    )


def vote_class(score: Column) -> Column:
    """Five sentiment classes of a word score: <= -3, -2..-1, 0, 1..2, >= 3."""
    return (
        F.when(score <= -3, 0)
        .when(score <= -1, 1)
        .when(score == 0, 2)
        .when(score <= 2, 3)
        .otherwise(4)
    )
