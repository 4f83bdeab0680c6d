"""Log shipping with Structured Streaming.

Arriving log files are read incrementally, a bounded number per micro-batch,
and tagged with their arrival time, producing host and log type. Sinks write
text by log type and arrival day, fan out to a raw archive and the partitioned
store, keep running counts, or drop redelivered lines. Every query keeps a
checkpoint, so a restart resumes after the last committed batch without losing
or repeating lines.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.access_log import with_request

T = TypeVar("T")

LOG_SCHEMA = "file string, line_no bigint, arrived_at timestamp, line string"
LOG_TYPE = "apache_access_combined"
ROLL_COUNT = 10000
ROLL_SECONDS = 600
COUNTS_SCHEMA = "host string, log_type string, day date, n_lines bigint, n_bytes bigint"
VISITS_SCHEMA = (
    "client string, started_at timestamp, ended_at timestamp, n_requests bigint, n_errors bigint, n_bytes bigint"
)
# State that grows with the input lies on local disk, not on the heap, and
# sessions of one client are merged before they are shuffled.
LARGE_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# By default every listed folder is a task of its own, which reports kilobytes to the driver.
# A running stream lists by the session's present settings, so keep these while it runs.
FEW_LISTING_TASKS = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"}


def utc(ts: str | F.Column):
    """A timestamp as its UTC wall time, whatever the session time zone."""
    spark = SparkSession.getActiveSession()
    tz = spark.conf.get("spark.sql.session.timeZone") if spark else "UTC"
    return F.to_utc_timestamp(F.col(ts) if isinstance(ts, str) else ts, tz)


def stream_log_lines(spark: SparkSession, landing_dir: str, max_files: int = 4, schema: str = LOG_SCHEMA, fmt: str = "parquet") -> DataFrame:
    """The delivered log records of files arriving in ``landing_dir``, at most
    ``max_files`` new files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).format(fmt).load(landing_dir)


def stream_text_logs(spark: SparkSession, landing_dir: str, max_files: int = 4) -> DataFrame:
    """Lines of plain-text log files arriving in ``landing_dir``, at most
    ``max_files`` new files per micro-batch: ``file, line_no, arrived_at,
    line``. A file's arrival is its modification time; plain text carries no
    line numbers, so ``line_no`` is NULL."""
    reader = spark.readStream.option("maxFilesPerTrigger", max_files).option("lineSep", "\n")
    lines = with_settings(spark, FEW_LISTING_TASKS, lambda: reader.text(landing_dir))
    return lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("line"),
    )


def stream_enrich(df: DataFrame, log_type: str = LOG_TYPE, host: str | None = None, ts: str = "arrived_at") -> DataFrame:
    """Add ``host`` (the producer: an argument, or the part of ``file`` before
    the first ``/``), a constant ``log_type`` and ``ingest_ts`` (arrival time).

    The log line itself is never parsed, so malformed lines pass unchanged.
    """
    host_col = F.lit(host) if host else F.substring_index(F.col("file"), "/", 1)
    return df.select(
        "file", "line_no",
        host_col.alias("host"),
        F.lit(log_type).alias("log_type"),
        F.col(ts).alias("ingest_ts"),
        "line",
    )


def trigger(writer, available_now: bool, seconds: int):
    """Process what is there and stop, or start a batch every ``seconds``."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{seconds} seconds")


def with_settings(spark: SparkSession, settings: dict[str, str], action: Callable[[], T]) -> T:
    """The result of ``action`` under ``settings``; the session gets its own back."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        return action()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def start_with_large_state(spark: SparkSession, start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Start a query under ``LARGE_STATE``; a running query keeps the settings it started with."""
    return with_settings(spark, LARGE_STATE, start)


def write_enriched(enriched: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append enriched records to Parquet files (exactly once through the sink log)."""
    writer = enriched.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return trigger(writer, available_now, ROLL_SECONDS).start(out_dir)


def day_folders(enriched: DataFrame) -> DataFrame:
    """``value, log_type, day``: the line with its log type and ``yyMMdd`` UTC arrival day."""
    return enriched.select(
        F.col("line").alias("value"),
        "log_type",
        F.date_format(utc("ingest_ts"), "yyMMdd").alias("day"),
    )


def stream_partitioned_sink(
    enriched: DataFrame,
    out_dir: str,
    checkpoint: str,
    roll_count: int = ROLL_COUNT,
    roll_seconds: int = ROLL_SECONDS,
    available_now: bool = False,
) -> StreamingQuery:
    """Write lines as text under ``log_type=<t>/day=<yyMMdd>``.

    A file holds at most ``roll_count`` lines, and each micro-batch, fired every
    ``roll_seconds``, closes its files, so files roll by count or time, never
    by size.
    """
    writer = (
        day_folders(enriched).writeStream.format("text")
        .partitionBy("log_type", "day")
        .option("maxRecordsPerFile", roll_count)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return trigger(writer, available_now, roll_seconds).start(out_dir)


def read_partitioned_sink(spark: SparkSession, out_dir: str) -> DataFrame:
    """``log_type, day, line`` read back from a partitioned text sink, day as text."""
    return spark.read.schema("value string, log_type string, day string").text(out_dir, lineSep="\n").select(
        "log_type", "day", F.col("value").alias("line")
    )


def stream_fan_out(
    enriched: DataFrame,
    archive_dir: str,
    partitioned_dir: str,
    checkpoint: str,
    roll_count: int = ROLL_COUNT,
    roll_seconds: int = ROLL_SECONDS,
    available_now: bool = False,
) -> StreamingQuery:
    """Send every event to a raw archive and to the day-partitioned store.

    One ``foreachBatch`` writes both sinks from one persisted batch. Each
    write replaces a folder named by the batch id, so a replayed batch
    rewrites the same folders and nothing is duplicated; one checkpoint covers
    the pair.
    """

    def write_both(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.select(F.col("line").alias("value")).write.mode("overwrite").text(f"{archive_dir}/batch={batch_id}")
        (
            day_folders(batch).write.mode("overwrite")
            .partitionBy("log_type", "day")
            .option("maxRecordsPerFile", roll_count)
            .text(f"{partitioned_dir}/batch={batch_id}")
        )
        batch.unpersist()

    writer = enriched.writeStream.foreachBatch(write_both).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now, roll_seconds).start()


def read_fan_out(spark: SparkSession, archive_dir: str, partitioned_dir: str) -> DataFrame:
    """``sink, line`` from both fan-out sinks."""
    archive = spark.read.schema("value string, batch bigint").text(archive_dir, lineSep="\n")
    partitioned = spark.read.schema("value string, batch bigint, log_type string, day string").text(partitioned_dir, lineSep="\n")
    return archive.select(F.lit("archive").alias("sink"), F.col("value").alias("line")).unionByName(
        partitioned.select(F.lit("partitioned").alias("sink"), F.col("value").alias("line"))
    )


def stream_daily_counts(enriched: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Running ``n_lines`` and ``n_bytes`` per host, log type and UTC arrival day.

    The counts live in the streaming state store (checkpointed) and are
    updated incrementally; after each batch the complete, small result table
    replaces a folder named by the batch id.
    """
    counts = enriched.groupBy("host", "log_type", F.to_date(utc("ingest_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.octet_length("line")).cast("bigint").alias("n_bytes"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now, ROLL_SECONDS).start()


def read_latest_counts(spark: SparkSession, out_dir: str, schema: str = COUNTS_SCHEMA) -> DataFrame:
    """The table published by the latest batch (no rows before the first batch)."""
    try:
        published = spark.read.parquet(out_dir)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    latest = published.agg(F.max("batch")).first()[0]
    return published.where(F.col("batch") == latest).drop("batch")


def stream_visits(
    lines: DataFrame, out_dir: str, checkpoint: str, gap_seconds: int = 1800, available_now: bool = False
) -> StreamingQuery:
    """Group each client's requests into visits without a pause of more than ``gap_seconds``.

    ``lines`` (line) may arrive in any order and any time later: all visits
    stay in the checkpointed state, where a late request can still join two of
    them. After each batch the visits so far replace a folder named by the
    batch id. Lines that are no well-formed requests are left out.
    """
    requests = with_request(lines).where("request IS NOT NULL").select("request.*")
    # Log times are whole seconds, so half a second more lets a pause of exactly the gap join.
    window = F.session_window("at", f"{gap_seconds} seconds 500 milliseconds")
    visits = requests.groupBy("client", window).agg(
        F.min("at").alias("started_at"),
        F.max("at").alias("ended_at"),
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("status") >= 500).alias("n_errors"),
        F.sum("bytes").alias("n_bytes"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.drop("session_window").write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    writer = visits.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return start_with_large_state(
        lines.sparkSession, lambda: trigger(writer, available_now, ROLL_SECONDS).start()
    )


def stream_dedup(
    df: DataFrame,
    out_dir: str,
    checkpoint: str,
    keys: tuple = ("file", "line_no"),
    available_now: bool = False,
    max_delay: str | None = None,
) -> StreamingQuery:
    """Keep the first delivery of every ``keys`` position, across all batches.

    Without ``max_delay`` every seen position stays in the state store, so a
    copy arriving any number of batches later is still dropped. When copies
    are known to arrive within ``max_delay`` of the first delivery (for
    example ``"3 days"``), the state is bounded instead: a watermark on
    ``arrived_at`` lets positions older than that expire. The output is
    appended exactly once.
    """
    if max_delay:
        deduped = df.withWatermark("arrived_at", max_delay).dropDuplicatesWithinWatermark(list(keys))
    else:
        deduped = df.dropDuplicates(list(keys))
    writer = deduped.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return start_with_large_state(
        df.sparkSession, lambda: trigger(writer, available_now, ROLL_SECONDS).start(out_dir)
    )
