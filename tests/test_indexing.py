from pyspark.sql import functions as F

from quarry.operators.indexing import category_index_table, keep_seen_categories, key_in_train


def test_category_index_ranks_by_count_then_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "x string")
    rows = sorted((r.value, r.idx, r.n) for r in category_index_table(df, ["x"]).collect())
    assert rows == [("a", 1, 1), ("b", 2, 1), ("c", 0, 2)]


def test_key_split_is_disjoint_reproducible_and_near_seventy_percent(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("k"))
    a = df.select("k", key_in_train("k").alias("t"))
    b = df.repartition(7).select("k", key_in_train("k").alias("t"))
    assert a.join(b, "k").where(a.t != b.t).count() == 0
    share = a.where("t").count() / 20000
    assert abs(share - 0.7) < 3 * (0.21 / 20000) ** 0.5


def test_keep_seen_categories_drops_unseen_and_null(spark):
    train = spark.createDataFrame([("tcp", "http"), ("udp", None)], "p string, s string")
    test = spark.createDataFrame([("tcp", "http"), ("tcp", "ftp"), ("icmp", "http"), (None, "http")], "p string, s string")
    kept = sorted(tuple(r) for r in keep_seen_categories(test, train, ["p", "s"]).collect())
    assert kept == [("tcp", "http")]


def test_bounded_broadcast_falls_back_to_a_plain_join(spark):
    from quarry.operators.indexing import bounded_broadcast

    small = spark.createDataFrame([("a",), ("b",)], "k string")
    big = spark.createDataFrame([("a", 1), ("c", 2)], "k string, v int")
    for limit in (0, 10):
        assert [tuple(r) for r in big.join(bounded_broadcast(small, limit), "k").collect()] == [("a", 1)]


def test_spread_only_touches_inputs_with_few_partitions(spark):
    from quarry.session import spread

    cores = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == cores
    many = spark.range(100).repartition(cores)
    assert spread(many) is many
