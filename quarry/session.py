"""Session helpers: shared scratch folders and table loading.

Intermediate results that must survive the loss of an executor are written
below the folder named by ``spark.checkpoint.dir`` (a shared file system on a
cluster).  A local fallback is created only for local-mode sessions where the
setting is absent, as in unit tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if it is missing."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        root = tempfile.mkdtemp(prefix="quarry-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/quarry/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    Used before iterative model fitting, so a lost executor recomputes from the
    checkpoint instead of from the raw text.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Spread an input whose partitions would keep at most a quarter of the
    cores busy.

    CPU-heavy row work (tokenizing, scoring, forest fitting) on a handful of
    large input splits would otherwise run on a handful of cores. An input
    with more partitions than that, as any large table has, is returned
    untouched: a shuffle of the whole input would cost more than the cores it
    frees.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    n = df.rdd.getNumPartitions()
    if n * 4 <= cores:
        return df.repartition(cores)
    return df


#: Rows that one partition of a forest's input may hold.
FIT_ROWS = 150_000


def spread_for_forest(df: DataFrame) -> DataFrame:
    """``spread`` an input of a forest, with more partitions if they held more than ``FIT_ROWS`` rows each.

    Compressed files hold millions of rows in a few splits. A forest keeps a
    number per row and tree and reads them again for every level, so the size
    of a task must not grow with the input. Rows that are dealt anew go to all
    cores.
    """
    n = -(-df.count() // FIT_ROWS)
    if n > df.rdd.getNumPartitions():
        return df.repartition(max(n, df.sparkSession.sparkContext.defaultParallelism))
    return spread(df)


def dealt(df: DataFrame) -> DataFrame:
    """The rows of ``df`` dealt evenly to all cores, at most ``FIT_ROWS`` to a partition.

    For work that costs far more per row than a shuffle does. The number of
    splits of a file says little about its rows: a row group belongs to one
    split however many rows it holds, and the other splits are then empty.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(-(-df.count() // FIT_ROWS), cores))
