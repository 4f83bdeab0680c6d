"""Packing tokenized documents into training sequences with minimum bin slack."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.llm.tokens import GROUP_BYTES, default_tokenizer, text_groups, word_encoder
from quarry.session import read_table, scratch_path

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 1

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long"


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int) -> DataFrame:
    """Every document's tokens and end mark, cut into pieces of ``size`` where longer.

    ``part`` and ``place`` number the pieces of one length within their task,
    which gives each piece a rank later without sorting the corpus.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        part, seen = TaskContext.get().partitionId(), Counter()
        end = np.uint32(END_OF_DOCUMENT).astype("<u4").tobytes()
        names = [field.split()[0] for field in PIECES.split(", ")]
        # Larger groups share more words, and little is kept of each text.
        for doc_ids, texts in text_groups(batches, 4 * GROUP_BYTES):
            rows = []
            for doc_id, ids in zip(doc_ids.to_pylist(), encoder.encode(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    own = ids[at : at + 4 * size]
                    length = len(own) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(own), part, seen[length]))
                    seen[length] += 1
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def fullest(lengths: list[int], left: Counter, room: int) -> Counter:
    """The combination of available lengths that fills ``room`` best.

    Subset sums are the bits of one integer: adding an item shifts them. Longer
    items come first, which leaves the short ones for later sequences.
    """
    sums, steps = 1, []
    within = (1 << room + 1) - 1
    for length in lengths:
        if length > room:
            continue
        copies, take = min(left[length], room // length), 1
        while copies > 0:
            take = min(take, copies)
            steps.append((length, take, sums))
            sums |= sums << length * take & within
            copies, take = copies - take, 2 * take
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, Counter()
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return chosen


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go, by length: (length, first rank, first sequence, copies, offset).

    Each round takes the longest length left, finds the fullest combination
    with it and removes that combination as often as the counts allow. Every
    repetition uses up or at least halves one length's count, so the plan's
    size depends on ``size`` and not on the number of documents.
    """
    left, used = Counter(counts), Counter()
    lengths = sorted((x for x in left if left[x] > 0), reverse=True)
    slots, sequence = [], 0
    while lengths:
        longest = lengths[0]
        left[longest] -= 1
        chosen = fullest(lengths, left, size - longest)
        left[longest] += 1
        chosen[longest] += 1
        times = min(left[x] // n for x, n in chosen.items())
        offset = 0
        for length, copies in chosen.items():
            slots.append((length, used[length], sequence, copies, offset))
            offset += length * copies
            used[length] += times * copies
            left[length] -= times * copies
        sequence += times
        lengths = [x for x in lengths if left[x] > 0]
    return sorted(slots)


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """Place all documents (doc_id, text) in as few sequences of ``size`` tokens as possible.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id
    and offset. Null and empty texts hold only their end mark; repeated rows
    are packed each for itself; other columns are ignored. The plan is made
    from the counts of the at most ``size`` different lengths; the pieces
    themselves stay distributed.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "pieces")
    token_pieces(docs, tokenizer_path, size).write.parquet(path)
    pieces = spark.read.schema(PIECES).parquet(path)

    sizes = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(plan_sequences(counts, size), np.int64).reshape(-1, 5)
    starts = plan[:, 0] << 48 | plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            slot = plan[np.searchsorted(starts, length << 48 | rank, "right") - 1]
            times, copy = np.divmod(rank - slot[:, 1], slot[:, 3])
            yield pa.record_batch(
                [*batch.columns[:5], pa.array(slot[:, 2] + times), pa.array(slot[:, 4] + copy * length)],
                [*batch.schema.names[:5], "sequence_id", "offset"],
            )

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("place") + F.col("before")).alias("rank")
    )
    return ranked.mapInArrow(
        place,
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )


def packed_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document piece in the training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
