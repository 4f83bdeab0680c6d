"""Following log files that keep growing: a streaming source that remembers how far each file was read.

Spark's own file source reads a file once, as it is when it is found. This one
passes on the lines that are added later, too::

    spark.dataSource.register(GrowingLogs)
    lines = spark.readStream.format("growing_logs").load(folder)
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from quarry.streaming.logs import ROLL_SECONDS, trigger

LINES_SCHEMA = "file string, line_offset bigint, line string"

#: A task reads about so many bytes of new lines. Longer stretches are divided, short ones put together.
SPLIT_BYTES = 128 << 20
BLOCK_BYTES = 1 << 20


@dataclass
class Stretches(InputPartition):
    """Bytes ``start`` to ``end`` of some files, (file, start, end), for the lines that end there."""

    parts: list[tuple[str, int, int]]


def line_start(data, before: int, block: int = BLOCK_BYTES) -> int:
    """Where the line begins that is still open at byte ``before``."""
    end = before
    while end > 0:
        start = max(0, end - block)
        data.seek(start)
        found = data.read(end - start).rfind(b"\n")
        if found >= 0:
            return start + found + 1
        end = start
    return 0


def lines_ending_in(data, start: int, end: int, block: int = BLOCK_BYTES) -> Iterator[tuple[int, bytes]]:
    """Offset and bytes of every line whose line feed lies from ``start`` up to ``end``.

    The beginning of the first may lie before ``start``. A line belongs to one
    stretch only, wherever a file is divided.
    """
    at = line_start(data, start, block)
    data.seek(at)
    position, parts = at, []
    while position < end:
        piece = data.read(min(block, end - position))
        if not piece:
            return
        position += len(piece)
        *whole, rest = piece.split(b"\n")
        for line in whole:
            line = b"".join([*parts, line])
            yield at, line
            at, parts = at + len(line) + 1, []
        parts.append(rest)


class GrowingLogReader(DataSourceStreamReader):
    """The offset of the stream is the size that each file had when it was last looked at."""

    def __init__(self, folder: str, split_bytes: int):
        self.folder, self.split_bytes = folder, split_bytes

    def place(self) -> tuple[fs.FileSystem, str]:
        if "://" in self.folder or self.folder.startswith("file:"):
            scheme, _, path = self.folder.partition(":")
            return fs.FileSystem.from_uri(f"file:///{path.lstrip('/')}" if scheme == "file" else self.folder)
        return fs.LocalFileSystem(), self.folder

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        files, root = self.place()
        found = files.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True))
        names = {x.path[len(root.rstrip("/")) + 1 :]: x.size for x in found if x.type == fs.FileType.File}
        hidden = lambda name: any(part.startswith((".", "_")) for part in name.split("/"))
        return {name: size for name, size in sorted(names.items()) if not hidden(name)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        tasks, room = [], 0
        for file, size in end.items():
            # A file that has become shorter is a new one under the old name.
            at = start.get(file, 0) if start.get(file, 0) <= size else 0
            while at < size:
                if room <= 0:
                    tasks.append(Stretches([]))
                    room = self.split_bytes
                stop = min(at + room, size)
                tasks[-1].parts.append((file, at, stop))
                room -= stop - at
                at = stop
        return tasks

    def read(self, partition: Stretches) -> Iterator[tuple]:
        files, root = self.place()
        for file, start, end in partition.parts:
            with files.open_input_file(f"{root.rstrip('/')}/{file}") as data:
                for offset, line in lines_ending_in(data, start, end):
                    yield file, offset, line.decode("utf-8", "replace")


class GrowingLogs(DataSource):
    """``file`` (path below the folder), ``line_offset`` (bytes before the line) and ``line``.

    A line is passed on once, when its line feed is there; carriage returns and
    empty lines stay. Files and folders whose names begin with a dot or an
    underscore are left out.
    """

    @classmethod
    def name(cls) -> str:
        return "growing_logs"

    def schema(self) -> str:
        return LINES_SCHEMA

    def streamReader(self, schema) -> GrowingLogReader:
        return GrowingLogReader(self.options["path"], int(self.options.get("splitbytes", SPLIT_BYTES)))


def follow_logs(spark: SparkSession, folder: str) -> DataFrame:
    """A stream of the lines of all files below ``folder``, also of those added to files already read."""
    spark.dataSource.register(GrowingLogs)
    return spark.readStream.format("growing_logs").load(folder)


def write_followed(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append followed lines to Parquet files; ``checkpoint`` keeps the position reached in each file."""
    writer = lines.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return trigger(writer, available_now, ROLL_SECONDS).start(out_dir)
