"""Network throughput probe chart tables: a log-size scatter grid and a
throughput curve on a logarithmic time axis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.operators.charts import scatter_grid, xy_curve
from quarry.session import read_table


def scatter_grid_job(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """``x_bin, y_bin, n`` of log10 message size against throughput."""
    probes = read_table(spark, data_dir, "net_probes").where(
        (F.col("msg_bytes") >= 1) & F.col("throughput_mbps").isNotNull()
    )
    return scatter_grid(probes, F.log10(F.col("msg_bytes").cast("double")), F.col("throughput_mbps"), bins)


def throughput_curve_job(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """``bin, x_low, x_high, mean_throughput, n`` along log10 transfer time."""
    probes = read_table(spark, data_dir, "net_probes").where(
        (F.col("seconds") > 0) & F.col("throughput_mbps").isNotNull()
    )
    curve = xy_curve(probes, "seconds", "throughput_mbps", bins, log_x=True)
    return curve.withColumnRenamed("mean", "mean_throughput")


# --- the same results as DuckDB SQL over the tables, registered as views by name ---

SCATTER_GRID_SQL = """
WITH p AS (SELECT log10(msg_bytes) AS x, throughput_mbps AS y FROM net_probes
           WHERE msg_bytes >= 1 AND throughput_mbps IS NOT NULL),
b AS (SELECT MIN(x) AS xlo, MAX(x) AS xhi, MIN(y) AS ylo, MAX(y) AS yhi FROM p)
SELECT CAST(CASE WHEN xhi = xlo THEN 1 ELSE LEAST(floor(20.0 * (x - xlo) / (xhi - xlo)) + 1, 20) END AS INTEGER) AS x_bin,
       CAST(CASE WHEN yhi = ylo THEN 1 ELSE LEAST(floor(20.0 * (y - ylo) / (yhi - ylo)) + 1, 20) END AS INTEGER) AS y_bin,
       CAST(COUNT(*) AS BIGINT) AS n
FROM p, b GROUP BY 1, 2"""

THROUGHPUT_CURVE_SQL = """
WITH p AS (SELECT log10(seconds) AS x, throughput_mbps AS y FROM net_probes
           WHERE seconds > 0 AND throughput_mbps IS NOT NULL),
b AS (SELECT MIN(x) AS lo, MAX(x) AS hi, (MAX(x) - MIN(x)) / 50 AS w FROM p),
k AS (SELECT CAST(CASE WHEN hi = lo THEN 1 ELSE LEAST(floor((x - lo) / w) + 1, 50) END AS INTEGER) AS bin, y, lo, w
      FROM p, b)
SELECT bin, pow(10.0, lo + (bin - 1) * w) AS x_low, pow(10.0, lo + bin * w) AS x_high,
       AVG(y) AS mean_throughput, CAST(COUNT(*) AS BIGINT) AS n
FROM k GROUP BY bin, lo, w"""
