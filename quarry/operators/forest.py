"""A random forest of two classes for wide vectors that are mostly zeros, such as weighted words.

A row costs what its non-zero entries cost, not the width of its vector. The
entries are sorted into bins once. Then, level by level, every partition counts
them for the features that each node of each tree has drawn; Spark brings the
counts of a tree together, and the tree chooses its splits from the sums. Every
tree sees all rows, each as often as a Poisson draw says (a bootstrap sample).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from quarry.session import checkpointed, spread_for_forest

#: Rows that are worked on at once; their places fit 16 bits.
BLOCK_ROWS = 32_768
#: Weights of a bootstrap sample stay below this.
WEIGHTS = 16
NEVER = 255

BLOCKS = "block long, n int, n_positive int, ends binary, places binary, bins binary"
SPLITS = "tree int, node int, negative long, positive long, feature int, bin int, negative_right long, positive_right long"
NODES = "tree int, node int, feature int, threshold double, share double"


class Cuts(NamedTuple):
    """Where the bins of each feature end: sorted complex numbers, feature + threshold * i."""

    points: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, features: np.ndarray, thresholds: np.ndarray, width: int) -> Cuts:
        points = np.unique(features + 1j * thresholds)
        return cls(points, np.searchsorted(points.real, np.arange(width + 1)))

    def bins(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """How many thresholds of its feature each value exceeds."""
        return (np.searchsorted(self.points, features + 1j * values) - self.first[features]).astype(np.uint8)

    def zeros(self) -> np.ndarray:
        """The bin of zero for every feature."""
        features = np.arange(len(self.first) - 1)
        return self.bins(features, np.zeros(len(features)))


class Trees(NamedTuple):
    """Splits of all trees by place in the tree: the root, its two children, their four, and so on."""

    feature: np.ndarray
    bin: np.ndarray

    def reached(
        self, level: int, zeros: np.ndarray, n: int, features: np.ndarray, places: np.ndarray, bins: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each tree, the nodes of ``level`` that ``n`` rows with these entries reach."""
        used, slots = np.unique(self.feature, return_inverse=True)
        slots = slots.reshape(self.feature.shape)
        slot = np.full(len(zeros), -1)
        slot[used] = np.arange(len(used))
        some = slot[features] >= 0
        dense = np.repeat(zeros[used, None], n, axis=1)
        dense[slot[features[some]], places[some]] = bins[some]
        for tree in range(len(self.feature)):
            node = np.zeros(n, np.uint8)
            for depth in range(level):
                right = np.zeros(n, bool)
                for k in range(2**depth):
                    at = 2**depth - 1 + k
                    if self.bin[tree, at] != NEVER:
                        right |= (node == k) & (dense[slots[tree, at]] > self.bin[tree, at])
                node = 2 * node + right
            yield node


def with_entries(df: DataFrame, vector: str) -> DataFrame:
    """``df`` with the vector column as two arrays, ``at`` and ``value``."""
    parts = F.unwrap_udt(F.col(vector))
    every = F.sequence(F.lit(0), F.size(parts["values"]) - 1)
    return df.withColumns({"at": F.coalesce(parts["indices"], every), "value": parts["values"]}).drop(vector)


def entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value of all entries of a batch."""
    at, value = batch.column("at"), batch.column("value")
    sizes = at.value_lengths().to_numpy()
    return np.repeat(np.arange(len(sizes)), sizes), at.flatten().to_numpy(), value.flatten().to_numpy()


def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``BLOCK_ROWS``."""
    held, n = [], 0
    for batch in batches:
        while batch.num_rows:
            held.append(batch.slice(0, BLOCK_ROWS - n))
            n, batch = n + held[-1].num_rows, batch.slice(BLOCK_ROWS - n)
            if n == BLOCK_ROWS:
                yield pa.concat_batches(held)
                held, n = [], 0
    if held:
        yield pa.concat_batches(held)


def find_cuts(rows: DataFrame, width: int, bins: int) -> Cuts:
    """Thresholds between all values of a feature, or between equally full bins if there are more than ``bins``.

    Values are told apart by their first three digits or so, which bounds their number.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, features, values = entries(batch)
            short = (values.astype(np.float32).view(np.uint32) >> 13).astype(np.int64)
            found, n = np.unique(features.astype(np.int64) << 32 | short, return_counts=True)
            value = ((found & 0xFFFFFFFF) << 13).astype(np.uint32).view(np.float32).astype(np.float64)
            yield pa.record_batch([(found >> 32).astype(np.int32), value, n.astype(np.int64)], ["feature", "value", "n"])

    counts = rows.select("at", "value").mapInArrow(counted, "feature int, value double, n long")
    counts = checkpointed(counts.groupBy("feature", "value").agg(F.sum("n").alias("n")))
    total = rows.count()
    zeros = counts.groupBy("feature").agg(F.lit(0.0).alias("value"), (F.lit(total) - F.sum("n")).alias("n")).where("n > 0")
    merged = counts.unionByName(zeros).groupBy("feature", "value").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("feature").orderBy("value")
    ranked = merged.select(
        "feature", "value", "n", F.lead("value").over(order).alias("next"), F.sum("n").over(order).alias("rank"),
        F.count("*").over(Window.partitionBy("feature")).alias("values"),
    )
    full = F.floor(F.col("rank") * bins / total) > F.floor((F.col("rank") - F.col("n")) * bins / total)
    cuts = ranked.where(F.col("next").isNotNull() & ((F.col("values") <= bins) | full))
    found = cuts.select("feature", ((F.col("value") + F.col("next")) / 2).alias("threshold")).toPandas()
    return Cuts.of(found["feature"].to_numpy(np.int64), found["threshold"].to_numpy(np.float64), width)


def binned_blocks(rows: DataFrame, cuts: Cuts) -> DataFrame:
    """``rows`` (positive, at, value) as blocks of binned entries in the order of features, positive rows first."""
    width = len(cuts.first) - 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in in_blocks(batches):
            positive = batch.column("positive").to_numpy(zero_copy_only=False)
            place = np.empty(len(positive), np.uint16)
            place[np.argsort(~positive, kind="stable")] = np.arange(len(positive))
            row, features, values = entries(batch)
            order = np.argsort(features, kind="stable")
            ends = np.searchsorted(features[order], np.arange(width + 1)).astype(np.int32)
            packed = [ends, place[row[order]], cuts.bins(features, values)[order]]
            numbers = [pa.array([block]), pa.array([len(positive)], pa.int32()), pa.array([int(positive.sum())], pa.int32())]
            yield pa.record_batch(
                [*numbers, *[pa.array([x.tobytes()]) for x in packed]],
                ["block", "n", "n_positive", "ends", "places", "bins"],
            )
            block += 1

    return rows.select("positive", "at", "value").mapInArrow(pack, BLOCKS)


def bootstrap(seed: int, block: int, n: int, trees: int) -> np.ndarray:
    """How often each row of a block is seen by each tree: Poisson numbers of mean 1, the same in every pass."""
    upto = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(WEIGHTS - 1)])
    table = np.searchsorted(upto, (np.arange(65_536) + 0.5) / 65_536).astype(np.uint8)
    drawn = np.random.default_rng([seed, block]).integers(0, 2**64, -(-n * trees // 4), np.uint64)
    return table[drawn.view(np.uint16)[: n * trees]].reshape(n, trees)


def grow_level(
    blocks: DataFrame, cuts: Cuts, trees: Trees, level: int, drawn: np.ndarray, reached: np.ndarray | None, seed: int
) -> DataFrame:
    """The best split of every node of ``level`` among the features ``drawn`` (by tree, node and number).

    ``reached`` has the negative and positive rows of each node; those of the roots are counted here.
    """
    n_trees, n_nodes, n_drawn = drawn.shape
    sizes = np.diff(cuts.first) + 1
    zeros = cuts.zeros()
    cells = sizes[drawn].reshape(n_trees, -1)
    # A tree's counts: negative and positive rows, then the same for every bin of every drawn feature.
    length = cells.sum(1)
    starts = np.cumsum(cells, axis=1) - cells

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.cumsum(length) - length
        by_feature = np.argsort(drawn, axis=None, kind="stable")
        of = np.searchsorted(drawn.ravel()[by_feature], np.arange(len(sizes) + 1))
        tree, rest = np.divmod(by_feature, n_nodes * n_drawn)
        cell = first[tree] + starts.ravel()[by_feature]
        # A number for node and weight together.
        kind = np.min_scalar_type(n_nodes * WEIGHTS - 1)
        node = (rest // n_drawn * WEIGHTS).astype(kind)
        totals, found = np.zeros((n_trees, 2), np.int32), {}
        for batch in batches:
            for b in batch.to_pylist():
                ends, bins = np.frombuffer(b["ends"], np.int32), np.frombuffer(b["bins"], np.uint8)
                places = np.frombuffer(b["places"], np.uint16).astype(np.int64)
                state = bootstrap(seed, b["block"], b["n"], n_trees)
                positive = places < b["n_positive"]
                totals[:, 1] += state[: b["n_positive"]].sum(0, np.int32)
                totals[:, 0] += state[b["n_positive"] :].sum(0, np.int32)
                if level:
                    features = np.repeat(np.arange(len(sizes)), np.diff(ends))
                    nodes = np.stack(list(trees.reached(level, zeros, b["n"], features, places, bins)))
                    state = state + nodes.T.astype(kind, order="C") * kind.type(WEIGHTS)
                cell_of = 2 * bins.astype(np.int32) + positive
                for f in np.flatnonzero((np.diff(ends) > 0) & (np.diff(of) > 0) & (sizes > 1)):
                    mine, some = slice(of[f], of[f + 1]), slice(ends[f], ends[f + 1])
                    # Rows at another node end up above all weights.
                    weight = state.take(places[some], axis=0).take(tree[mine], axis=1) - node[mine]
                    weight *= weight < WEIGHTS
                    in_cell = np.arange(2 * sizes[f])[:, None] == cell_of[some]
                    found[f] = found.get(f, 0) + (in_cell.astype(np.float32) @ weight.astype(np.float32)).astype(np.int32)
        sums = np.zeros((length.sum(), 2), np.int32)
        for f, counted in found.items():
            sums[cell[of[f] : of[f + 1], None] + np.arange(sizes[f])] = counted.T.reshape(-1, sizes[f], 2)
        counts = [totals[t].tobytes() + sums[first[t] : first[t] + length[t]].tobytes() for t in range(n_trees)]
        yield pa.record_batch([pa.array(range(n_trees), pa.int32()), pa.array(counts)], ["tree", "counts"])

    def choose(group: pa.Table) -> pa.Table:
        t = group.column("tree")[0].as_py()
        summed = sum(np.frombuffer(x.as_py(), np.int32).astype(np.int64) for x in group.column("counts")).reshape(-1, 2)
        rows = []
        for k in range(n_nodes):
            features, total = drawn[t, k], reached[t, k] if level else summed[0]
            own = sizes[features]
            begin = np.cumsum(own) - own
            counts = summed[1 + starts[t, k * n_drawn] :][: own.sum()].copy()
            # Zeros are not among the entries.
            counts[begin + zeros[features]] += total - np.add.reduceat(counts, begin)
            left = np.cumsum(counts, axis=0)
            left -= np.repeat(left[begin] - counts[begin], own, axis=0)
            right = total - left
            purity = lambda x: (x**2).sum(-1) / np.maximum(x.sum(-1), 1)
            gain = np.where((left.sum(1) > 0) & (right.sum(1) > 0), purity(left) + purity(right) - purity(total), 0)
            best = int(np.argmax(gain))
            slot = int(np.searchsorted(begin, best, "right")) - 1
            split = (int(features[slot]), int(best - begin[slot])) if gain[best] > 1e-9 * total.sum() else (-1, -1)
            rows.append((t, k, *map(int, total), *split, *map(int, right[best])))
        names = [c.split()[0] for c in SPLITS.split(", ")]
        types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
        return pa.table([pa.array(c, kind) for c, kind in zip(zip(*rows), types)], names)

    return blocks.mapInArrow(count, "tree int, counts binary").groupBy("tree").applyInArrow(choose, SPLITS)


def fit_forest(
    train: DataFrame, vector: str, positive: str, width: int, trees: int, depth: int, bins: int = 32, seed: int = 42
) -> DataFrame:
    """Trees (``tree, node, feature, threshold, share``) that tell rows with ``positive`` true from the others.

    Every node draws as many features as the square root of ``width``. A node
    without a split sends all rows to its left child; ``share`` is the positive
    share of the training rows at the ends of the trees.
    """
    if not (1 <= depth <= 8 and 2 <= bins < NEVER):
        raise ValueError("depth must lie between 1 and 8, bins between 2 and 254")
    rows = with_entries(spread_for_forest(train.select(vector, F.col(positive).alias("positive"))), vector)
    cuts = find_cuts(rows, width, bins)
    blocks = checkpointed(binned_blocks(rows, cuts))
    grown = Trees(np.zeros((trees, 2**depth - 1), np.int32), np.full((trees, 2**depth - 1), NEVER, np.uint8))
    share, reached = np.zeros((trees, 1)), None
    rng = np.random.default_rng(seed)
    n_drawn = math.ceil(math.sqrt(width))
    for level in range(depth):
        drawn = [np.sort(rng.choice(width, n_drawn, replace=False)) for _ in range(trees * 2**level)]
        drawn = np.array(drawn).reshape(trees, -1, n_drawn)
        found = grow_level(blocks, cuts, grown, level, drawn, reached, seed).toPandas()
        # Below a node that ends here, no rows are left to split.
        share, reached = np.repeat(share, 2, axis=1), np.zeros((trees, 2 ** (level + 1), 2), np.int64)
        for s in found[found["negative"] + found["positive"] > 0].itertuples(index=False):
            left, right = 2 * s.node, 2 * s.node + 1
            if s.feature < 0:
                share[s.tree, left] = s.positive / (s.negative + s.positive)
                continue
            at = 2**level - 1 + s.node
            grown.feature[s.tree, at], grown.bin[s.tree, at] = s.feature, s.bin
            reached[s.tree, left] = s.negative - s.negative_right, s.positive - s.positive_right
            reached[s.tree, right] = s.negative_right, s.positive_right
            for side in (left, right):
                share[s.tree, side] = reached[s.tree, side, 1] / reached[s.tree, side].sum()
    splits = grown.bin != NEVER
    threshold = np.full(splits.shape, np.inf)
    threshold[splits] = cuts.points[cuts.first[grown.feature[splits]] + grown.bin[splits]].imag
    n_inner, n_all = 2**depth - 1, 2 ** (depth + 1) - 1
    nodes = {
        "tree": np.repeat(np.arange(trees), n_all),
        "node": np.tile(np.arange(n_all), trees),
        "feature": np.hstack([grown.feature, np.zeros(share.shape, np.int32)]).ravel(),
        "threshold": np.hstack([threshold, np.full(share.shape, np.inf)]).ravel(),
        "share": np.hstack([np.zeros((trees, n_inner)), share]).ravel(),
    }
    return train.sparkSession.createDataFrame(pa.table(nodes), NODES)


def positive_shares(df: DataFrame, vector: str, width: int, forest: DataFrame, share: str) -> DataFrame:
    """``df`` without its vector and with ``share``, the mean positive share that the trees of ``forest`` give a row."""
    nodes = forest.orderBy("tree", "node").toPandas()
    n_trees = nodes["tree"].nunique()
    feature, threshold, shares = (nodes[c].to_numpy().reshape(n_trees, -1) for c in ("feature", "threshold", "share"))
    level = int(math.log2(shares.shape[1] + 1)) - 1
    splits = np.isfinite(threshold)
    cuts = Cuts.of(feature[splits], threshold[splits], width)
    bins = np.full(splits.shape, NEVER, np.uint8)
    bins[splits] = cuts.bins(feature[splits], threshold[splits])
    trees, ends, zeros = Trees(feature, bins), shares[:, 2**level - 1 :], cuts.zeros()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches):
            row, features, values = entries(batch)
            reached = trees.reached(level, zeros, batch.num_rows, features, row, cuts.bins(features, values))
            found = sum(ends[t][nodes] for t, nodes in enumerate(reached)) / n_trees
            yield batch.drop_columns(["at", "value"]).append_column(share, pa.array(found))

    kept = df.drop(vector)
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema], f"`{share}` double"])
    return with_entries(df, vector).mapInArrow(score, schema)
