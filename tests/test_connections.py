import math

import pytest

from quarry import session


def test_partitions_of_a_forest_do_not_grow_with_the_input(spark, monkeypatch):
    monkeypatch.setattr(session, "FIT_ROWS", 100)
    for n in (1000, 3000):
        parts = session.spread_for_forest(spark.range(n).coalesce(2)).rdd.glom().map(len).collect()
        assert sum(parts) == n and max(parts) <= 110
    assert session.spread_for_forest(spark.range(0)).count() == 0


def test_rows_dealt_anew_for_a_forest_reach_every_core(spark, monkeypatch):
    monkeypatch.setattr(session, "FIT_ROWS", 600)
    cores = spark.sparkContext.defaultParallelism
    assert session.spread_for_forest(spark.range(1000).coalesce(1)).rdd.getNumPartitions() == max(2, cores)
