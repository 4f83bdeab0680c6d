import datetime


from quarry.session import scratch_path
from quarry.streaming.logs import (
    LOG_SCHEMA,
    read_fan_out,
    read_latest_counts,
    read_partitioned_sink,
    stream_daily_counts,
    stream_dedup,
    stream_enrich,
    stream_fan_out,
    stream_log_lines,
    stream_partitioned_sink,
)


def records(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


def deliver(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


def made_up_rows(day, n, start=1):
    # Made-up access-log lines for the tests.
    t = datetime.datetime(2024, 3, day, 23, 59)
    return [(f"web-{i % 2}.example.test/access.log", start + i, t, f'10.0.0.{i} - - "GET /{i}" 200 {i}') for i in range(n)]


def run(query):
    query.awaitTermination(300)
    assert query.exception() is None


def test_restart_resumes_without_loss_or_repeats(spark):
    landing = scratch_path(spark, "t-landing")
    out, ckpt = scratch_path(spark, "t-out"), scratch_path(spark, "t-ckpt")
    first = made_up_rows(4, 30)
    second = made_up_rows(5, 20, start=100) + [first[0]]
    deliver(records(spark, first), landing)
    run(stream_partitioned_sink(stream_enrich(stream_log_lines(spark, landing)), out, ckpt, roll_count=7, available_now=True))
    deliver(records(spark, second), landing)
    run(stream_partitioned_sink(stream_enrich(stream_log_lines(spark, landing)), out, ckpt, roll_count=7, available_now=True))
    back = read_partitioned_sink(spark, out)
    assert back.count() == 51
    assert {r.day for r in back.select("day").distinct().collect()} == {"240304", "240305"}
    assert back.select("log_type").distinct().first()[0] == "apache_access_combined"


def test_dedup_drops_copies_in_later_batches(spark):
    landing = scratch_path(spark, "t-landing")
    out, ckpt = scratch_path(spark, "t-dedup"), scratch_path(spark, "t-dedup-ckpt")
    rows = made_up_rows(4, 10)
    deliver(records(spark, rows), landing)
    deliver(records(spark, rows[:4]), landing)
    deliver(records(spark, rows[:2] + made_up_rows(6, 3, start=50)), landing)
    run(stream_dedup(stream_log_lines(spark, landing, max_files=1), out, ckpt, available_now=True))
    assert spark.read.parquet(out).count() == 13


def test_fan_out_and_counts(spark):
    landing = scratch_path(spark, "t-landing")
    rows = made_up_rows(4, 12) + made_up_rows(4, 1)
    deliver(records(spark, rows[:6]), landing)
    deliver(records(spark, rows[6:]), landing)
    archive, days, ckpt = (scratch_path(spark, n) for n in ("t-arch", "t-days", "t-fan-ckpt"))
    run(stream_fan_out(stream_enrich(stream_log_lines(spark, landing, max_files=1)), archive, days, ckpt, available_now=True))
    sinks = {r.sink: r["count"] for r in read_fan_out(spark, archive, days).groupBy("sink").count().collect()}
    assert sinks == {"archive": 13, "partitioned": 13}
    out, ckpt2 = scratch_path(spark, "t-counts"), scratch_path(spark, "t-counts-ckpt")
    run(stream_daily_counts(stream_enrich(stream_log_lines(spark, landing, max_files=1)), out, ckpt2, available_now=True))
    counts = {(r.host, str(r.day)): r.n_lines for r in read_latest_counts(spark, out).collect()}
    assert counts == {("web-0.example.test", "2024-03-04"): 7, ("web-1.example.test", "2024-03-04"): 6}


def test_plain_text_log_files_stream_into_day_folders(spark, tmp_path):
    from quarry.streaming.logs import stream_text_logs

    landing = tmp_path / "incoming"
    landing.mkdir()
    # Made-up access-log lines for the test.
    (landing / "a.log").write_text('10.0.0.1 - - "GET /a" 200 1\n10.0.0.2 - - "GET /b" 404 2\n')
    (landing / "b.log").write_text('junk line\n')
    out, ckpt = str(tmp_path / "days"), str(tmp_path / "ckpt")
    enriched = stream_enrich(stream_text_logs(spark, str(landing), max_files=1), host="web-1.example.test")
    run(stream_partitioned_sink(enriched, out, ckpt, available_now=True))
    back = read_partitioned_sink(spark, out)
    assert sorted(r.line for r in back.collect()) == ['10.0.0.1 - - "GET /a" 200 1', '10.0.0.2 - - "GET /b" 404 2', "junk line"]
    assert all(len(r.day) == 6 for r in back.collect())


def test_dedup_with_a_bounded_delay(spark):
    landing = scratch_path(spark, "t-landing")
    out, ckpt = scratch_path(spark, "t-dedup-w"), scratch_path(spark, "t-dedup-w-ckpt")
    rows = made_up_rows(4, 10)
    deliver(records(spark, rows), landing)
    deliver(records(spark, rows[:5]), landing)
    run(stream_dedup(stream_log_lines(spark, landing, max_files=1), out, ckpt, available_now=True, max_delay="3 days"))
    assert spark.read.parquet(out).count() == 10


def test_counts_before_any_batch_are_empty(spark):
    out = scratch_path(spark, "t-no-counts")
    empty = read_latest_counts(spark, out)
    assert empty.count() == 0 and empty.columns == ["host", "log_type", "day", "n_lines", "n_bytes"]


def test_many_log_folders_are_listed_by_few_tasks(spark, tmp_path):
    from quarry.streaming.logs import stream_text_logs

    for i in range(100):
        (tmp_path / f"file={i}").mkdir()
        (tmp_path / f"file={i}" / "access.log").write_text("a made-up line\n")
    spark.sparkContext.setJobGroup("listing", "list log folders")
    stream_text_logs(spark, f"{tmp_path}/file=*")
    spark.sparkContext.setJobGroup("other", "other tests")
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert 0 < sum(tracker.getStageInfo(s).numTasks for s in stages) <= 64
