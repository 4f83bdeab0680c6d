"""Lines of growing files arrive once, wherever the files were cut."""

import io

import pytest

from quarry.streaming.following import follow_logs, lines_ending_in, write_followed

# Made-up log bytes: empty lines, a carriage return, wide letters and an open end.
DATA = "first\n\nzwölf\r\n\n日本語 line\nopen end".encode()


def expected(data):
    *lines, _ = data.split(b"\n")
    return [(sum(len(x) + 1 for x in lines[:i]), line) for i, line in enumerate(lines)]


@pytest.mark.parametrize("block", [1, 3, 100])
def test_every_cut_gives_each_line_once(block):
    for cut in range(len(DATA) + 1):
        found = [x for a, b in ((0, cut), (cut, len(DATA))) for x in lines_ending_in(io.BytesIO(DATA), a, b, block)]
        assert found == expected(DATA)


def test_added_lines_follow_after_a_restart(spark, tmp_path):
    logs, out, checkpoint = tmp_path / "logs", str(tmp_path / "out"), str(tmp_path / "checkpoint")
    (logs / "web1").mkdir(parents=True)
    (logs / "web1" / "_hidden").write_text("not a log\n")

    def run():
        query = write_followed(follow_logs(spark, str(logs)), out, checkpoint, available_now=True)
        query.awaitTermination()
        assert query.exception() is None
        return sorted((r.file, r.line_offset, r.line) for r in spark.read.parquet(out).collect())

    (logs / "web1" / "a.log").write_bytes(DATA[:9])
    assert run() == [("web1/a.log", 0, "first"), ("web1/a.log", 6, "")]
    with (logs / "web1" / "a.log").open("ab") as file:
        file.write(DATA[9:])
    (logs / "b.log").write_text("new file\n")
    lines = [("b.log", 0, "new file"), *[("web1/a.log", at, line.decode()) for at, line in expected(DATA)]]
    assert run() == lines
    assert run() == lines
