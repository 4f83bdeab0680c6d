"""Category indexes, train/test splits and the seen-category guard."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window, functions as F

from quarry.session import checkpointed


def category_index_table(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column, value, idx, n`` for every distinct non-NULL value of each column.

    The most frequent value gets 0; ties go by ascending value (byte order),
    which is the order ``StringIndexer`` uses. Counting happens on all columns
    in one pass (unpivot, then a map-side combined count); the ranking window
    runs over the small per-value counts only.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("kv")
    ).select("kv.column", "kv.value")
    counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    rank = Window.partitionBy("column").orderBy(F.desc("n"), F.asc("value"))
    return counts.select(
        "column", "value", (F.row_number().over(rank) - 1).cast("int").alias("idx"), "n"
    )


def key_in_train(key, train: float = 0.7, seed: int = 42):
    """Boolean split of a key: the first 8 hex digits of md5("seed:key"),
    modulo 100, below ``100 * train``.

    The assignment depends only on the key and the seed, never on the label,
    the partitioning or the row order; rows sharing a key fall on one side.
    NULL keys hash as the empty string.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(k.cast("string"), F.lit(""))))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100
    return bucket < F.lit(int(round(train * 100)))


def row_in_train(train: float = 0.7, seed: int = 42):
    """Per-row Bernoulli split with probability ``train``, seeded.

    ``rand(seed)`` is deterministic for a fixed input partitioning; callers
    that reuse the split materialize it once.
    """
    return F.rand(seed) < F.lit(train)


BROADCAST_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when a count proves it has at most ``limit``
    rows; otherwise unchanged, so the join shuffles (and adaptive execution
    splits any skewed key)."""
    return F.broadcast(df) if df.count() <= limit else df


def seen_values(train: DataFrame, columns: list[str]) -> dict[str, DataFrame]:
    """The distinct non-NULL values of each column among the training rows.

    All columns are collected in one pass and kept, so counting and joining
    them reads the training rows no second time.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    pairs = checkpointed(train.select(F.inline(cells)).where("value IS NOT NULL").distinct())
    return {
        c: bounded_broadcast(
            pairs.where(F.col("column") == c).select(F.col("value").cast(train.schema[c].dataType).alias(c))
        )
        for c in columns
    }


def keep_seen_categories(test: DataFrame, train: DataFrame, columns: list[str]) -> DataFrame:
    """Test rows whose every ``columns`` value occurs in the training rows.

    One left-semi join per column against that column's distinct training
    values; NULL matches nothing. The distinct sets are aggregated before
    the join and broadcast when their size is proven small, so a dominant
    category (a third of all rows) never lands in one shuffle task.
    """
    kept = test
    for c, seen in seen_values(train, columns).items():
        kept = kept.join(seen, on=c, how="left_semi")
    return kept.select(*test.columns)


def for_new_rows(model: PipelineModel, label_index: str) -> tuple[PipelineModel, list[str]]:
    """A fitted pipeline without the stage that indexes the label, and the label names.

    New rows have no label to index; the names turn predictions back into classes.
    """
    is_label = [s.hasParam("outputCol") and s.isSet("outputCol") and s.getOutputCol() == label_index for s in model.stages]
    rest = PipelineModel([s for s, skip in zip(model.stages, is_label) if not skip])
    return rest, list(model.stages[is_label.index(True)].labels)
