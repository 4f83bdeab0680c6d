"""Near-duplicate documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.llm.components import connected_components
from quarry.llm.tokens import text_groups
from quarry.session import read_table, scratch_path

BITS = 64
SHINGLE = 3
MAX_DISTANCE = 2
#: A fingerprint is frequent if more than one in this many documents have it.
FREQUENT_SHARE = 1000
#: Index entries with more fingerprints than this are linked without comparing pairs.
BUCKET_LIMIT = 4096


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text as a signed 64-bit number; a text without words has 0."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        runs = [b" ".join(words)]
    else:
        runs = map(b" ".join, zip(*(words[k:] for k in range(shingle))))
    hashes = b"".join([xxhash.xxh64_digest(run, 42) for run in runs])
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(rows), 1 << 16):
        ones += np.unpackbits(rows[at : at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(rows)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id and ``print``, the fingerprint, of every row of ``docs`` (doc_id, text)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in text_groups(batches):
            prints = pa.array([fingerprint(text, shingle) for text in texts], pa.int64())
            yield pa.record_batch([doc_ids, prints], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, print long")


def segment_bounds(max_distance: int) -> list[int]:
    """Ends of the 2d + 1 nearly equal segments that the bits are divided into."""
    return [round(BITS * k / (2 * max_distance + 1)) for k in range(2 * max_distance + 2)]


def segment_index(nodes: DataFrame, max_distance: int) -> DataFrame:
    """One row per fingerprint and chain start: slot, key, print, node.

    Read the segments as a ring. If two fingerprints differ in at most d bits,
    some start exists from which every chain of l consecutive segments holds at
    most l * d / (2d + 1) differences, rounded down. The first d segments of
    that chain are then equal, and they are the index key.
    """
    ends = segment_bounds(max_distance)
    slots = []
    for start in range(2 * max_distance + 1):
        width = (ends + [BITS + end for end in ends[1:]])[start + max_distance] - ends[start]
        turned = turn("print", ends[start])
        slots.append(F.struct(F.lit(start).alias("slot"), F.shiftrightunsigned(turned, BITS - width).alias("key")))
    return nodes.select("print", "node", F.inline(F.array(*slots)))


def turn(column: str, bits: int) -> Column:
    """The 64-bit number rotated left."""
    if bits == 0:
        return F.col(column)
    return F.shiftleft(column, bits).bitwiseOR(F.shiftrightunsigned(column, BITS - bits))


def chain_masks(slot: int, max_distance: int) -> list[tuple[np.uint64, int]]:
    """Bits of each longer chain from ``slot`` and the differences it may hold."""
    n, ends = 2 * max_distance + 1, segment_bounds(max_distance)
    masks, bits = [], 0
    for length in range(1, n + 1):
        k = (slot + length - 1) % n
        bits |= (1 << BITS - ends[k]) - (1 << BITS - ends[k + 1])
        if length > max_distance:
            masks.append((np.uint64(bits), length * max_distance // n))
    return masks


def bucket_links(prints: np.ndarray, slot: int, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect the near fingerprints of one index entry, not all pairs of them."""
    masks = chain_masks(slot, max_distance)
    waiting, links = np.arange(len(prints)), []
    while len(waiting):
        frontier, waiting = [waiting[0]], waiting[1:]
        while frontier and len(waiting):
            own = frontier.pop()
            differing = prints[waiting] ^ prints[own]
            near = np.ones(len(waiting), bool)
            for mask, budget in masks:  # the last mask is the whole fingerprint
                near[near] = np.bitwise_count(differing[near] & mask) <= budget
            links += [(own, other) for other in waiting[near]]
            frontier += list(waiting[near])
            waiting = waiting[~near]
    return links


def compared_links(entries: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) between nodes within index entries of bounded size."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for slot, prints, nodes in zip(*(column.to_pylist() for column in batch.columns)):
                values = np.array(prints, np.int64).view(np.uint64)
                found += [(nodes[a], nodes[b]) for a, b in bucket_links(values, slot, max_distance)]
            a, b = zip(*found) if found else ((), ())
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    members = F.sort_array(F.collect_list(F.struct("print", "node")))
    rows = entries.groupBy("slot", "key").agg(members.alias("m")).select("slot", "m.print", "m.node")
    return rows.mapInArrow(link, "a long, b long")


def shared_neighbour_links(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) by a number halfway between: exact, and linear in the fingerprints.

    Two fingerprints differ in at most d bits, d even, exactly if changing up
    to d / 2 bits in each can make them equal. Each one is linked to the
    smallest node that reaches the same number.
    """
    changes = [sum(1 << b for b in some) for n in range(max_distance // 2 + 1) for some in combinations(range(BITS), n)]
    signed = [x - (1 << BITS) if x >> BITS - 1 else x for x in changes]
    reached = F.explode(F.transform(F.array(*map(F.lit, signed)), lambda x: F.col("print").bitwiseXOR(x)))
    near = nodes.select("node", reached.alias("hub"))
    first = near.groupBy("hub").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a < last")
    return near.join(first, "hub").where("node <> a").select("a", F.col("node").alias("b")).distinct()


def near_links(nodes: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (print, node) within reach of each other."""
    index = segment_index(nodes, max_distance)
    sizes = index.groupBy("slot", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = index.join(sizes, ["slot", "key"])
    crowded = shared.where(F.col("n") > bucket_limit).select("print", "node").distinct()
    return compared_links(shared.where(F.col("n") <= bucket_limit), max_distance).union(
        shared_neighbour_links(crowded, max_distance)
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle: int = SHINGLE,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_distance`` bits, an
    even number, are linked; ``component_id`` is the smallest doc_id reachable
    over links. Equal fingerprints count once, however many documents share
    them. Null and empty texts have fingerprint 0 and are linked like any
    other. Repeated rows stay. A row without doc_id gets the group of its
    fingerprint if another document has the same one, else null.
    """
    if max_distance < 2 or max_distance % 2:
        raise ValueError("max_distance must be an even number of at least 2")
    spark = docs.sparkSession
    path = scratch_path(spark, "fingerprints")
    fingerprints(docs, shingle).write.parquet(path)
    prints = spark.read.schema("doc_id long, print long").parquet(path)
    sizes = prints.where("doc_id IS NOT NULL").groupBy("print").agg(F.min("doc_id").alias("node"), F.count("*").alias("n"))
    groups = connected_components(near_links(sizes.select("print", "node"), max_distance, bucket_limit))
    known = sizes.join(groups, "node", "left").select(
        "print", F.coalesce("component", "node").alias("component_id"), "n"
    )
    # Fewer than a thousand can be frequent, so they are broadcast; their documents are not shuffled.
    frequent = F.broadcast(known.where(F.col("n") * FREQUENT_SHARE > prints.count()).drop("n"))
    others = prints.join(frequent, "print", "left_anti").join(known.drop("n"), "print", "left")
    return prints.join(frequent, "print").union(others).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
