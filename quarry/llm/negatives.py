"""Hard negatives for contrastive training: vectors of another label that score just below a positive."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from quarry.llm.topk import usable
from quarry.session import scratch_path

SCALE = 256
#: Rows per block of anchors and of candidates.
ANCHORS, CANDIDATES = 256, 2048
#: Whole numbers below 2 ** EXACT_BITS are exact in the floating point that matrices are multiplied in.
EXACT_BITS = 53
LOWEST, HIGHEST = -(2**63), 2**63 - 1

BLOCK = "dimension int, first_label long, last_label long, ids binary, labels binary, vectors binary, wishes binary"
FOUND = "anchor_id long, wish_id long, wish_score long, vec_id long, score long"


def exact_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all anchors with all candidates, both matrices of whole numbers.

    Components are made non-negative by a bias. Those of several candidates
    then stand side by side in one wide integer, in fields that hold any sum,
    so one multiplication per anchor component serves them all. The scores are
    read from the fields of the sums, less what the biases added. Numbers too
    wide for that are worked on as Python integers, of which scores beyond 64
    bits become the nearest 64-bit number.
    """
    dimension = anchors.shape[1]
    if not dimension or not len(anchors) or not len(candidates):
        return np.zeros((len(anchors), len(candidates)), np.int64)
    a_bias, c_bias = int(min(anchors.min(), 0)), int(min(candidates.min(), 0))
    width = (dimension * (int(anchors.max()) - a_bias + 1) * (int(candidates.max()) - c_bias + 1)).bit_length()
    narrow = width <= EXACT_BITS
    fields = EXACT_BITS // width if narrow else 4
    if narrow:
        a, c, multiplied = anchors.astype(np.int64), candidates.astype(np.int64), np.float64
    else:
        whole = np.frompyfunc(int, 1, 1)
        a, c, multiplied = whole(anchors), whole(candidates), object

    padded = np.concatenate([c - c_bias, np.zeros((-len(c) % fields, dimension), c.dtype)])
    packed = sum(padded[k::fields] << k * width for k in range(fields))
    sums = (a - a_bias).astype(multiplied) @ packed.astype(multiplied).T
    sums = sums.astype(c.dtype)
    scores = np.empty((len(a), len(padded)), c.dtype)
    for k in range(fields):
        scores[:, k::fields] = sums >> k * width & (1 << width) - 1
    scores = scores[:, : len(c)] + a_bias * c.sum(axis=1) + c_bias * a.sum(axis=1)[:, None] - dimension * a_bias * c_bias
    return scores if narrow else np.clip(scores, LOWEST, HIGHEST).astype(np.int64)


def blocks(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` (vec_id, label, embedding, wishes) as blocks of up to ``size`` vectors of one length.

    A wish asks for vectors with a score from ``low`` to ``high`` for its row.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            vectors, wishes = batch.column(2), batch.column(3)
            lengths = vectors.value_lengths().to_numpy()
            packed = []
            for dimension in np.unique(lengths):
                own = np.flatnonzero(lengths == dimension)
                for at in range(0, len(own), size):
                    some = own[at : at + size]
                    taken = vectors.take(pa.array(some)).flatten().to_numpy().reshape(len(some), dimension)
                    asked = [
                        (i, wish["id"], wish["score"], wish["low"], wish["high"])
                        for i, of_row in enumerate(wishes.take(pa.array(some)).to_pylist())
                        for wish in of_row
                    ]
                    packed.append(
                        (
                            int(dimension), int(labels[some].min()), int(labels[some].max()), ids[some].tobytes(),
                            labels[some].tobytes(), np.floor(SCALE * taken).tobytes(), np.array(asked, np.int64).tobytes(),
                        )
                    )
            types = [pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 4]
            columns = zip(*packed) if packed else [()] * len(types)
            names = [field.split()[0] for field in BLOCK.split(", ")]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    return rows.select("vec_id", "label", "embedding", "wishes").mapInArrow(pack, BLOCK)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to the shared folder and read again, so that no later use computes it anew."""
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class Wishes:
    """The k best candidates so far for each wish of one block of anchors."""

    def __init__(self, ids: bytes, labels: bytes, vectors: bytes, wishes: bytes, dimension: int, k: int):
        self.ids, self.labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
        self.vectors = np.frombuffer(vectors).reshape(len(self.ids), dimension)
        self.row, self.wish_id, self.wish_score, self.low, self.high = np.frombuffer(wishes, np.int64).reshape(-1, 5).T
        self.k, self.least = k, self.low.copy()
        self.found = np.empty((3, 0), np.int64)  # wish, vec_id, score

    def offer(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same_label: bool) -> None:
        """Compare a block of candidates, of the anchor's own label or of others."""
        scores = exact_products(self.vectors, vectors)
        allowed = ((self.labels[:, None] == labels) == same_label) & (self.ids[:, None] != ids)
        scores, allowed = scores[self.row], allowed[self.row]
        allowed &= (scores >= self.least[:, None]) & (scores <= self.high[:, None])
        if np.count_nonzero(allowed) > 2 * self.k * len(allowed):
            # the k-th best of this block alone is a lower bound already
            ranked = np.where(allowed, scores, LOWEST)
            allowed &= scores >= np.partition(ranked, -self.k, axis=1)[:, -self.k][:, None]
        wish, column = np.nonzero(allowed)
        if len(wish):
            self.keep(np.stack([wish, ids[column], scores[wish, column]]))

    def keep(self, new: np.ndarray) -> None:
        found = np.concatenate([self.found, new], axis=1)
        found = found[:, np.lexsort((found[1], ~found[2], found[0]))]
        rank = np.arange(found.shape[1]) - np.searchsorted(found[0], np.arange(len(self.row)))[found[0]]
        self.found = found[:, rank < self.k]
        last = found[:, rank == self.k - 1]
        self.least[last[0]] = last[2]


def best_matches(anchors: DataFrame, candidates: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For every wish of the anchor blocks, the k best candidates of the same label or of others.

    Blocks are sorted by label, so those that cannot hold a match are never
    paired. Every task returns at most k rows per wish.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_blocks: dict[bytes, Wishes] = {}
        for batch in batches:
            for row in zip(*batch.columns):
                dimension, own_ids, own_labels, own, wishes, ids, labels, vectors = (x.as_py() for x in row)
                if own_ids not in open_blocks:
                    open_blocks[own_ids] = Wishes(own_ids, own_labels, own, wishes, dimension, k)
                other_ids = np.frombuffer(ids, np.int64)
                matrix = np.frombuffer(vectors).reshape(len(other_ids), dimension)
                open_blocks[own_ids].offer(other_ids, np.frombuffer(labels, np.int64), matrix, same_label)
        for block in open_blocks.values():
            wish, vec_id, score = block.found
            columns = [block.ids[block.row[wish]], block.wish_id[wish], block.wish_score[wish], vec_id, score]
            yield pa.record_batch([pa.array(c) for c in columns], [field.split()[0] for field in FOUND.split(", ")])

    a, c = anchors.alias("a"), candidates.alias("c")
    if same_label:
        fits = F.expr("a.first_label <= c.last_label AND c.first_label <= a.last_label")
    else:
        fits = F.expr("least(a.first_label, c.first_label) < greatest(a.last_label, c.last_label)")
    pairs = a.crossJoin(c).where(fits & F.expr("a.dimension = c.dimension"))
    found = pairs.select(
        "a.dimension", "a.ids", "a.labels", "a.vectors", "a.wishes",
        F.col("c.ids").alias("other_ids"), F.col("c.labels").alias("other_labels"), F.col("c.vectors").alias("others"),
    ).mapInArrow(search, FOUND)
    order = Window.partitionBy("anchor_id", "wish_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """Negatives that are close to their anchor, but not as close as the positive.

    ``vectors`` holds vec_id, label and embedding; scores are inner products of
    floor(256 * x). The positives of an anchor are the rows of its label with
    the highest scores. For each of them the best rows of other labels are
    returned whose score is ``low`` to ``high`` percent of the positive's:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    Ties go to the smaller vec_id.

    Rows with a null id or label, a null vector or a component that is null or
    not finite take no part. Of rows with the same vec_id the one with the
    smallest label and vector counts. Vectors of different lengths are not
    compared. An anchor without positives, or a positive without negatives in
    its range, gives no rows; other columns are ignored.
    """
    rows = (
        vectors.where("vec_id IS NOT NULL AND label IS NOT NULL")
        .where(usable(F.col("embedding")))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))).alias("row"))
        .select("vec_id", "row.label", "row.embedding")
    )
    wish = "array<struct<id:long,score:long,low:long,high:long>>"
    candidates = stored(
        blocks(rows.sortWithinPartitions("label").withColumn("wishes", F.array().cast(wish)), CANDIDATES), "candidates"
    )
    anchors = stored(rows.where(is_anchor), "anchors")
    anything = F.array(F.struct(F.col("vec_id"), F.lit(0), F.lit(LOWEST), F.lit(HIGHEST))).cast(wish)
    first = stored(blocks(anchors.sortWithinPartitions("label").withColumn("wishes", anything), ANCHORS), "positives-wanted")
    closest = best_matches(first, candidates, positives, same_label=True)

    part = lambda percent: F.col("score").cast("decimal(20,0)") * percent / 100
    wanted = F.struct("vec_id", "score", F.ceil(part(low)).cast("long"), F.floor(part(high)).cast("long"))
    ranges = closest.groupBy("anchor_id").agg(F.collect_list(wanted).cast(wish).alias("wishes"))
    asked = anchors.join(ranges, F.col("vec_id") == F.col("anchor_id")).sortWithinPartitions("label")
    second = stored(blocks(asked, ANCHORS), "negatives-wanted")
    return best_matches(second, candidates, negatives, same_label=False).select(
        "anchor_id",
        F.col("wish_id").alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("wish_score").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
