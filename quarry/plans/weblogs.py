"""Reports on delivered web access-log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.functions.access_log import with_request
from quarry.session import read_table
from quarry.streaming.logs import utc


def status_report(lines: DataFrame) -> DataFrame:
    """``host, day, status_class, n_lines`` of log lines (file, line_no, arrived_at, line).

    Each (file, line_no) counts once. A request counts for the day written in
    it; a line that is not in the combined format is ``malformed`` and counts
    for its day of arrival.
    """
    good = F.col("request").isNotNull()
    classed = with_request(lines).select(
        "file",
        "line_no",
        F.when(good, F.col("request.day")).otherwise(F.to_date(utc("arrived_at"))).alias("day"),
        F.when(good, F.concat((F.col("request.status") / 100).cast("int").cast("string"), F.lit("xx")))
        .otherwise("malformed")
        .alias("status_class"),
    )
    # Only the short columns are shuffled to find repeated deliveries.
    once = classed.dropDuplicates(["file", "line_no"])
    host = F.substring_index("file", "/", 1).alias("host")
    return once.groupBy(host, "day", "status_class").agg(F.count(F.lit(1)).alias("n_lines"))


def status_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily request counts per host and status class."""
    return status_report(read_table(spark, data_dir, "weblog_lines"))


# --- the same result as DuckDB SQL over the table, registered as a view by name ---

_QUOTED = r'"(?:[^"\\]|\\.)*"'
_LINE = (
    r"(?s)[^\s\x0B]+ [^\s\x0B]+ [^\s\x0B]+ "
    r"\[(\d\d/[A-Z][a-z][a-z]/\d{4}):((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d) [+-]\d{4}\] "
    + _QUOTED + r" ([1-5])\d\d (\d{1,18}|-) " + _QUOTED + " " + _QUOTED
)

STATUS_REPORT_SQL = f"""
WITH once AS (SELECT DISTINCT ON (file, line_no) * FROM weblog_lines),
parsed AS (
  SELECT split_part(file, '/', 1) AS host, arrived_at,
         CASE WHEN regexp_full_match(line, '{_LINE}')
              THEN CAST(try_strptime(regexp_extract(line, '{_LINE}', 1), '%d/%b/%Y') AS DATE) END AS day,
         regexp_extract(line, '{_LINE}', 3) || 'xx' AS status_class
  FROM once
)
SELECT host, COALESCE(day, CAST(timezone('UTC', arrived_at) AS DATE)) AS day,
       CASE WHEN day IS NULL THEN 'malformed' ELSE status_class END AS status_class,
       CAST(COUNT(*) AS BIGINT) AS n_lines
FROM parsed GROUP BY 1, 2, 3"""

# Well-formed requests; a line feed inside a delivered line splits it.
REQUESTS_SQL = f"""
WITH once AS (SELECT DISTINCT ON (file, line_no) * FROM weblog_lines),
lines AS (SELECT unnest(string_split(line, chr(10))) AS line FROM once),
well AS (SELECT line FROM lines WHERE regexp_full_match(line, '{_LINE}')),
requests AS (
  SELECT split_part(line, ' ', 1) AS client,
         timezone('UTC', try_strptime(regexp_extract(line, '\\[([^\\]]+)\\]', 1), '%d/%b/%Y:%H:%M:%S %z')) AS seen,
         CAST(regexp_extract(line, '{_LINE}', 3) AS INTEGER) * 100 AS status,
         COALESCE(TRY_CAST(regexp_extract(line, '{_LINE}', 4) AS BIGINT), 0) AS bytes
  FROM well
)"""
