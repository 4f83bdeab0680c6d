"""The forest for mostly empty vectors, on small made-up rows."""

import numpy as np
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from quarry.operators import forest
from quarry.operators.forest import binned_blocks, bootstrap, find_cuts, fit_forest, positive_shares, with_entries

SCHEMA = StructType([StructField("id", LongType()), StructField("is_pos", BooleanType()), StructField("v", VectorUDT())])


def grown_by_hand(values, positive, weight, depth):
    """The positive share for every row by the best splits of one tree, all values compared with all thresholds."""
    total = np.array([weight[~positive].sum(), weight[positive].sum()])
    purity = lambda x: (x**2).sum() / x.sum()
    best = (1e-9 * total.sum(), None)
    for f in range(values.shape[1]) if depth and total.sum() else ():
        found = np.unique(values[:, f])
        for cut in (found[1:] + found[:-1]) / 2:
            right = values[:, f] > cut
            sides = [np.array([weight[s & ~positive].sum(), weight[s & positive].sum()]) for s in (~right, right)]
            if min(s.sum() for s in sides):
                best = max(best, (sum(map(purity, sides)) - purity(total), right), key=lambda x: x[0])
    if best[1] is None:
        return np.full(len(values), total[1] / total.sum())
    out = np.empty(len(values))
    for side in (best[1], ~best[1]):
        # Rows of the other side weigh nothing there.
        out[side] = grown_by_hand(values, positive, weight * side, depth - 1)[side]
    return out


def test_trees_make_the_best_splits(spark, monkeypatch):
    rng = np.random.default_rng(4)
    # Few different values, many zeros, some below zero.
    values = np.where(rng.random((300, 2)) < 0.5, 0.0, rng.integers(-6, 12, (300, 2)) / 4)
    positive = rng.random(300) < 0.2 + 0.5 * (values[:, 0] > 0.6) * (values[:, 1] < 1)
    rows = [
        (i, bool(p), Vectors.dense(v) if i % 2 else Vectors.sparse(2, [(k, x) for k, x in enumerate(v) if x]))
        for i, (v, p) in enumerate(zip(values.tolist(), positive))
    ]
    train = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    entries = with_entries(train.withColumnRenamed("is_pos", "positive"), "v")
    assert binned_blocks(entries, find_cuts(entries, 2, 32)).count() == 1

    order = np.argsort(~positive, kind="stable")
    weights = np.empty((300, 5), np.int64)
    weights[order] = bootstrap(7, 0, 300, 5)
    expected = np.mean([grown_by_hand(values, positive, weights[:, t], 3) for t in range(5)], axis=0)
    # All rows in one block, whose draws are known.
    monkeypatch.setattr(forest, "spread_for_forest", lambda df: df)
    trees = fit_forest(train, "v", "is_pos", width=2, trees=5, depth=3, seed=7)
    got = {r.id: r.share for r in positive_shares(train, "v", 2, trees, "share").collect()}
    assert np.allclose([got[i] for i in range(300)], expected)


def test_rows_cost_their_entries_not_their_width(spark):
    width = 50_000
    rows = [(i, i % 2 == 0, Vectors.sparse(width, [i % 2, 2 + i * 7], [1.0, 2.0])) for i in range(2_000)]
    entries = with_entries(spark.createDataFrame(rows, SCHEMA).withColumnRenamed("is_pos", "positive"), "v").coalesce(1)
    block = binned_blocks(entries, find_cuts(entries, width, 32)).first()
    assert len(block.places) == 2 * 4_000 and len(block.bins) == 4_000


def test_forest_without_rows_knows_no_positive(spark):
    rows = spark.createDataFrame([(1, True, Vectors.sparse(3, [0], [1.0]))], SCHEMA)
    none = fit_forest(rows.limit(0), "v", "is_pos", width=3, trees=2, depth=2)
    one = fit_forest(rows, "v", "is_pos", width=3, trees=20, depth=2)
    assert positive_shares(rows, "v", 3, none, "share").first().share == 0
    assert 0 < positive_shares(rows, "v", 3, one, "share").first().share <= 1
