"""Fields of web access-log lines in the combined format."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"

# Quoted text in which a backslash protects the character after it. The
# possessive repeats keep very long request lines off the matcher's stack.
_QUOTED = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_WORD = r"[^\s\x0B]++"
LINE = (
    rf"(?s)\A({_WORD}) {_WORD} {_WORD} "
    r"\[(\d\d)/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/(\d{4}):"
    r"((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d) ([+-])(\d\d)(\d\d)\] "
    rf"{_QUOTED} ([1-5]\d\d) (\d{{1,18}}|-) {_QUOTED} {_QUOTED}\z"
)


def with_request(lines: DataFrame, line: str = "line") -> DataFrame:
    """``lines`` with a struct ``request``: client, day, at, status and bytes.

    ``day`` is the date as written, ``at`` the time in UTC; a size of ``-``
    counts as 0 bytes. The struct is NULL for a line that is not in the
    combined format or names a day that does not exist.
    """
    # One pass over the line; the parts hold no spaces.
    parts = F.split(F.regexp_replace(line, LINE, "$1 $4 $3 $2 $5 $6 $7 $8 $9 $10"), " ")
    split = lines.withColumn("_parts", F.when(F.col(line).rlike(LINE), parts))
    part = lambda i: F.get("_parts", F.lit(i))
    month = F.lpad(((F.instr(F.lit(MONTHS), part(2)) + 2) / 3).cast("int").cast("string"), 2, "0")
    dated = split.withColumn("_day", F.concat_ws("-", part(1), month, part(3)).try_cast("date"))
    local = F.concat(F.col("_day").cast("string"), F.lit(" "), part(4), F.lit("+00:00")).try_cast("timestamp")
    ahead = part(6).cast("int") * 3600 + part(7).cast("int") * 60
    seconds = F.unix_timestamp(local) - F.when(part(5) == "-", -ahead).otherwise(ahead)
    request = F.struct(
        part(0).alias("client"),
        F.col("_day").alias("day"),
        F.timestamp_seconds(seconds).alias("at"),
        part(8).cast("int").alias("status"),
        F.coalesce(part(9).try_cast("bigint"), F.lit(0)).cast("bigint").alias("bytes"),
    )
    return dated.withColumn("request", F.when(F.col("_day").isNotNull(), request)).drop("_parts", "_day")
