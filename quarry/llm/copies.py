"""Exact duplicates of whole texts, with frequent texts settled apart from the shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.session import checkpointed, read_table, scratch_path

#: Counters per summary of frequent digests. At most one more digest is broadcast,
#: and a text in more than two of so many documents is always among them.
COUNTERS = 10_000

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, ``row`` (a number of its own) and the SHA-256 of the text with A-Z in lower case."""
    text = F.translate(F.coalesce("text", F.lit("")), UPPER, UPPER.lower())
    return docs.select(
        F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), F.unhex(F.sha2(text, 256)).alias("digest")
    )


def reduce_counters(counts: Counter, size: int) -> Counter:
    """A Misra-Gries summary: all counts lowered by the same amount until at most ``size`` are left."""
    if len(counts) <= size:
        return counts
    cut = int(np.partition(np.fromiter(counts.values(), np.int64, len(counts)), -size - 1)[-size - 1])
    return Counter({digest: n - cut for digest, n in counts.items() if n > cut})


def frequent_digests(rows: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Up to ``counters`` + 1 digests, with all that more than 2 / (``counters`` + 1) of the rows have.

    Every task summarizes its rows. Added up, the summaries miss at most
    n / (counters + 1) of a digest's rows, so the threshold below keeps all
    frequent ones, and no more digests can reach it.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            counts.update(batch.column(0).to_pylist())
            counts = reduce_counters(counts, counters)
        yield pa.record_batch(
            [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["digest", "n"]
        )

    found = rows.select("digest").mapInArrow(summarize, "digest binary, n long").groupBy("digest").agg(F.sum("n").alias("n"))
    return found.where(F.col("n") * (counters + 1) > rows.count()).select("digest")


def exact_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Which row of each group of equal texts stays: doc_id, digest, keep_id, group_size, kept.

    Texts are equal if they are identical after lower-casing A-Z; a null text
    counts as empty. One row comes back for every row of ``docs``, and exactly
    one of each group is kept: the one with the largest doc_id, a row without
    doc_id only if no other has one, and any one of repeated rows. Other
    columns are ignored.

    Frequent texts are found first. Their rows, which could fill a task, are
    judged where they are by a broadcast table of verified winners; only the
    digests of the others are shuffled.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "digests")
    text_digests(docs).write.parquet(path)
    rows = spark.read.schema("doc_id long, row long, digest binary").parquet(path)

    place = F.struct("doc_id", "row")
    winners = checkpointed(
        rows.join(F.broadcast(frequent_digests(rows, counters)), "digest")
        .groupBy("digest")
        .agg(F.max(place).alias("winner"), F.count("*").alias("group_size"))
    )
    frequent = rows.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    others = rows.join(F.broadcast(winners), "digest", "left_anti").withColumns(
        {"winner": F.max(place).over(group), "group_size": F.count("*").over(group)}
    )
    return frequent.unionByName(others).select(
        "doc_id",
        "digest",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"),
    )


def exact_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of those with the same text."""
    found = exact_copies(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
