"""Run one job over a data folder and write its result as Parquet.

    python -m quarry tweets.features /data/tables /data/out/tweet_features

The job name is ``<module>.<name>`` for ``quarry.plans.<module>.<name>_job``.
"""

from __future__ import annotations

import importlib
import sys

from pyspark.sql import DataFrame, SparkSession


def job_of(name: str):
    """The ``(spark, data_dir)`` job function named ``<module>.<name>``."""
    module, _, job = name.partition(".")
    if not job:
        raise ValueError(f"job names look like tweets.features, not {name!r}")
    return getattr(importlib.import_module(f"quarry.plans.{module}"), f"{job}_job")


def run(spark: SparkSession, name: str, data_dir: str, out_dir: str) -> DataFrame:
    """Run the job and write its rows to ``out_dir`` (which must not exist)."""
    result = job_of(name)(spark, data_dir)
    result.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def main(argv: list[str] | None = None) -> None:
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) != 3:
        raise SystemExit(__doc__)
    spark = SparkSession.builder.appName(f"quarry {args[0]}").getOrCreate()
    run(spark, *args)


if __name__ == "__main__":
    main()
