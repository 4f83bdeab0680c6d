"""Exact nearest vectors by inner product, pruned with segment means and deviations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from quarry.session import read_table, scratch_path, spread

#: Numbers of segments per vector, coarse to fine.
LEVELS = (8, 32)
BLOCK_ROWS = 1024
#: Blocks of queries that one task compares with its candidates.
QUERY_BLOCKS = 128
SCALE = 256

BLOCKS = "dimension int, ids binary, vectors binary"
FOUND = "query_id long, vec_id long, score long"


def usable(vector: Column) -> Column:
    """True for vectors that are not null and hold finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def vector_blocks(vectors: DataFrame) -> DataFrame:
    """``vectors`` (vec_id, embedding) as matrices of whole numbers, floor(256 * x), of bounded size."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            lists = batch.column(1)
            sizes = lists.value_lengths().to_numpy()
            values = np.floor(SCALE * lists.flatten().to_numpy().astype(np.float64))
            starts = np.cumsum(sizes) - sizes
            rows = []
            for dimension in np.unique(sizes):
                own = np.flatnonzero(sizes == dimension)
                for at in range(0, len(own), BLOCK_ROWS):
                    some = own[at : at + BLOCK_ROWS]
                    matrix = values[starts[some][:, None] + np.arange(dimension)]
                    rows.append((int(dimension), ids[some].tobytes(), matrix.tobytes()))
            columns = zip(*rows) if rows else ((), (), ())
            types = (pa.int32(), pa.binary(), pa.binary())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["dimension", "ids", "vectors"])

    rows = vectors.where("vec_id IS NOT NULL").where(usable(F.col("embedding")))
    return rows.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(pack, BLOCKS)


def written_blocks(vectors: DataFrame) -> DataFrame:
    """``vector_blocks``, packed once and kept in the shared folder."""
    path = scratch_path(vectors.sparkSession, "vector-blocks")
    vector_blocks(vectors).write.parquet(path)
    return vectors.sparkSession.read.schema(BLOCKS).parquet(path)


def outline(matrix: np.ndarray, segments: int) -> np.ndarray:
    """Per segment the scaled mean and the deviation from it.

    The inner product of two outlines is never below that of the vectors: the
    means give their part exactly and deviations are at most parallel.
    """
    parts = np.array_split(matrix, min(segments, max(matrix.shape[1], 1)), axis=1)
    means = [part.sum(axis=1) / np.sqrt(max(part.shape[1], 1)) for part in parts]
    rest = [np.sqrt(np.maximum((part**2).sum(axis=1) - mean**2, 0)) for part, mean in zip(parts, means)]
    return np.stack(means + rest, axis=1)


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` with all of ``b``, exact; beyond 64 bits the nearest 64-bit number."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(a.shape[1], 1)
    if largest < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = [[int(x) for x in row] for row in b]
    sums = [[sum(int(x) * y for x, y in zip(row, other)) for other in whole] for row in a]
    return np.clip(np.array(sums, object), -(2**63), 2**63 - 1).astype(np.int64)


class Best:
    """The k best candidates so far for each query of one block."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, k: int):
        self.ids, self.matrix, self.k = ids, matrix, k
        self.outlines = [outline(matrix, n) for n in LEVELS]
        self.floor = np.full(len(ids), -np.inf)
        self.found = np.empty((3, 0), np.int64)  # query row, vec_id, score

    def offer(self, ids: np.ndarray, matrix: np.ndarray) -> None:
        """Compare a block of candidates: bounds coarse to fine, exact scores for survivors."""
        alive = self.ids[:, None] != ids[None, :]
        for own, segments in zip(self.outlines, LEVELS):
            bound = own @ outline(matrix, segments).T
            alive &= bound + 1e-9 * np.abs(bound) + 1e-3 >= self.floor[:, None]
        rows, columns = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
        if not len(rows):
            return
        alive = alive[np.ix_(rows, columns)]
        scores = exact_scores(self.matrix[rows], matrix[columns])
        least = self.floor[rows]
        if len(columns) > self.k + 1 and len(np.unique(ids)) == len(ids):
            # a row has one dead entry of its own at most among the k + 1 highest
            least = np.maximum(least, np.partition(scores, -self.k - 1, axis=1)[:, -self.k - 1])
        r, c = np.nonzero(alive & (scores >= least[:, None]))
        self.keep(np.stack([rows[r], ids[columns[c]], scores[r, c]]))

    def keep(self, new: np.ndarray) -> None:
        """Merge new candidates; a vec_id counts once, with its best score."""
        row, vec_id, score = found = np.concatenate([self.found, new], axis=1)
        found = found[:, np.lexsort((~score, vec_id, row))]
        again = (found[0, 1:] == found[0, :-1]) & (found[1, 1:] == found[1, :-1])
        found = found[:, np.concatenate([[True], ~again])[: found.shape[1]]]
        found = found[:, np.lexsort((found[1], ~found[2], found[0]))]
        first = np.searchsorted(found[0], np.arange(len(self.ids)))
        rank = np.arange(found.shape[1]) - first[found[0]]
        self.found = found[:, rank < self.k]
        last = self.found[:, rank[rank < self.k] == self.k - 1]
        self.floor[last[0]] = last[2]


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product for each query: query_id, rank, vec_id, score.

    Both tables hold vec_id and embedding; scores are those of floor(256 * x).
    A query never finds its own vec_id; ties go to the smaller vec_id. Rows
    with a null id, a null vector or a component that is null or not finite
    take no part; vectors of another length than the query's are not compared
    with it; repeated ids count once. Both tables are read once and written as
    blocks. Queries meet candidates block by block, and each task returns at
    most k rows per query. Candidate blocks are read again only for every
    128 blocks of queries, or once if Spark finds the queries small enough to
    broadcast.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, Best] = {}
        for batch in batches:
            for dimension, own_ids, own, size, ids, others in zip(*(c for c in batch.columns)):
                if dimension != size:
                    continue
                width, key = dimension.as_py(), own_ids.as_py() + own.as_py()[:64]
                if key not in best:
                    query_ids = np.frombuffer(own_ids.as_py(), np.int64)
                    best[key] = Best(query_ids, np.frombuffer(own.as_py()).reshape(len(query_ids), width), k)
                candidate_ids = np.frombuffer(ids.as_py(), np.int64)
                best[key].offer(candidate_ids, np.frombuffer(others.as_py()).reshape(len(candidate_ids), width))
        for block in best.values():
            row, vec_id, score = block.found
            columns = [pa.array(block.ids[row]), pa.array(vec_id), pa.array(score)]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

    asked = written_blocks(queries)
    asked = asked.coalesce(max(1, asked.count() // QUERY_BLOCKS))
    blocks = spread(written_blocks(vectors)).toDF("size", "other_ids", "others")
    found = asked.crossJoin(blocks).mapInArrow(search, FOUND).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vec_id among all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors)
