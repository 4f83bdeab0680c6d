"""Unusual connections: how rare each value of a connection is among ordinary ones, added up.

The model needs no examples of attacks. For every column it keeps how often
ordinary connections fall between its quantiles, or have a certain category.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.plans.connections import CATEGORY_COLUMNS, LABEL, NUMERIC_COLUMNS, cast_connections
from quarry.session import checkpointed, read_table, scratch_path, spread

ORDINARY = "normal."
CATEGORIES = [c for c in CATEGORY_COLUMNS if c != LABEL]
#: Quantile steps per number; categories beyond the most frequent ones count as never seen.
STEPS, MAX_CATEGORIES = 20, 1000
#: Share of the ordinary connections at or below the threshold.
ORDINARY_SHARE = 0.975

MODEL_SCHEMA = "name string, value string, upto double, surprise double, threshold double"


def number(name: str) -> Column:
    """A number to compare, NULL for NaN."""
    return F.nanvl(F.col(name).cast("double"), F.lit(None))


def numbers_up_to(name: str, edges: list[float]) -> Column:
    """The smallest edge that a number doesn't exceed; infinite above all of them, NULL without a number."""
    found = F.when(number(name).isNull(), None)
    for edge in edges:
        found = found.when(number(name) <= edge, F.lit(edge))
    return found.otherwise(math.inf)


def novelty_score(model: list) -> Column:
    """The sum over all columns of -ln(share of ordinary connections that are alike in it)."""
    parts = []
    for name in NUMERIC_COLUMNS + CATEGORIES:
        known = sorted((row for row in model if row["name"] == name), key=lambda row: (row["upto"] or 0, row["value"] or ""))
        unseen = next(row["surprise"] for row in known if row["value"] is None and row["upto"] is None)
        found = F.when(F.lit(False), 0.0)
        if name in CATEGORIES:
            for row in known:
                found = found if row["value"] is None else found.when(F.col(name) == row["value"], row["surprise"])
        else:
            missing = next((row["surprise"] for row in known if row["value"] == "missing"), unseen)
            found = found.when(number(name).isNull(), missing)
            for row in known:
                found = found if row["upto"] is None else found.when(number(name) <= row["upto"], row["surprise"])
        parts.append(found.otherwise(unseen))
    return reduce(add, parts)


def learn_ordinary(ordinary: DataFrame, model_path: str) -> None:
    """Learn from typed ordinary connections; the model and its threshold are kept at ``model_path``."""
    rows = checkpointed(spread(ordinary.select(*NUMERIC_COLUMNS, *CATEGORIES)))
    steps = [i / STEPS for i in range(STEPS + 1)]
    quantiles = rows.agg(F.count("*").alias("n"), *[F.percentile_approx(number(c), steps).alias(c) for c in NUMERIC_COLUMNS]).first()
    surprise = lambda n: -math.log((n + 1) / (quantiles["n"] + 1))
    model = [(name, None, None, surprise(0)) for name in NUMERIC_COLUMNS + CATEGORIES]

    edges = {c: sorted(set(quantiles[c] or ())) for c in NUMERIC_COLUMNS}
    cells = F.array(*[F.struct(F.lit(c).alias("name"), numbers_up_to(c, edges[c]).alias("upto")) for c in NUMERIC_COLUMNS])
    counts = {(r["name"], r["upto"]): r["count"] for r in rows.select(F.inline(cells)).groupBy("name", "upto").count().collect()}
    for name in NUMERIC_COLUMNS:
        model.append((name, "missing", None, surprise(counts.get((name, None), 0))))
        # Below the smallest value nothing ordinary was seen.
        low = [math.nextafter(edges[name][0], -math.inf)] if edges[name] else []
        model += [(name, None, upto, surprise(counts.get((name, upto), 0))) for upto in low + edges[name]]
    for name in CATEGORIES:
        frequent = rows.where(F.col(name).isNotNull()).groupBy(name).count().orderBy(F.desc("count"), name).limit(MAX_CATEGORIES)
        model += [(name, r[name], None, surprise(r["count"])) for r in frequent.collect()]

    spark = rows.sparkSession
    known = [dict(zip(("name", "value", "upto", "surprise"), row)) for row in model]
    threshold = rows.agg(F.percentile_approx(novelty_score(known), ORDINARY_SHARE, 10_000)).first()[0]
    spark.createDataFrame([(*row, threshold) for row in model], MODEL_SCHEMA).coalesce(1).write.parquet(model_path)


def flag_unusual(typed: DataFrame, model_path: str) -> DataFrame:
    """``record_id, score, unusual`` of typed connections by the model kept at ``model_path``.

    A missing number and a category never seen are as rare as they were among
    ordinary connections. Without any ordinary connection nothing is unusual.
    """
    model = typed.sparkSession.read.schema(MODEL_SCHEMA).parquet(model_path).collect()
    threshold = model[0]["threshold"]
    scored = typed.select("record_id", novelty_score(model).alias("score"))
    return scored.withColumn("unusual", F.lit(False) if threshold is None else F.col("score") > threshold)


def novelty_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """New connections that are unlike the ordinary ones recorded before."""
    model_path = scratch_path(spark, "ordinary-connections")
    learn_ordinary(cast_connections(read_table(spark, data_dir, "conn_raw")).where(F.col(LABEL) == ORDINARY), model_path)
    return flag_unusual(cast_connections(read_table(spark, data_dir, "conn_new_rows"), "record_id").drop(LABEL), model_path)
