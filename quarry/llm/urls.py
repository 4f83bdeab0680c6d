"""URL verdicts from host rules and from a list of blocked URLs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

#: Bits set per URL in its 64-bit block, and URLs per block on average.
BITS_PER_URL = 6
URLS_PER_BLOCK = 4
#: A filter of up to so many blocks, 16 bytes each, is broadcast.
BROADCAST_BLOCKS = 4_000_000


class Rule(NamedTuple):
    """A verdict for a host, its subdomains and all paths with a prefix."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.char_length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """One spelling for URLs that name the same page.

    Scheme, leading ``www.``, fragment, campaign parameters and closing slash
    do not count. Null for a URL without ``://``.
    """
    host, path = host_and_path(url)
    query = F.regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(query, r"(?:\A|&)utm_[^&]*", "")
    query = F.regexp_replace(query, r"\A&", "")
    page = F.concat(F.regexp_replace(host, r"\Awww\.", ""), F.regexp_replace(path, r"/+\z", ""))
    return F.when(F.instr(url, "://") > 0, F.when(query == "", page).otherwise(F.concat(page, F.lit("?"), query)))


def url_bits(key: Column) -> Column:
    """The bits that a URL sets in its block."""
    h, bits = F.xxhash64(F.lit("bits"), key), F.lit(0).cast("long")
    for k in range(BITS_PER_URL):
        place = F.shiftrightunsigned(h, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def with_possible_hits(keys: DataFrame, listed: DataFrame) -> DataFrame:
    """``keys`` (key and any others) with ``possible``, false for keys that are surely not ``listed`` (key, distinct).

    The filter is a blocked Bloom filter, one 64-bit block per few URLs. It is
    broadcast while it has at most ``BROADCAST_BLOCKS`` blocks; a longer list
    is reached by a shuffle. A null key is never possible.
    """
    blocks = max(1, listed.count() // URLS_PER_BLOCK)
    block = F.pmod(F.xxhash64("key"), F.lit(blocks))
    bloom = listed.groupBy(block.alias("block")).agg(F.bit_or(url_bits(F.col("key"))).alias("set"))
    if blocks <= BROADCAST_BLOCKS:
        bloom = F.broadcast(bloom)
    # Rows without key go anywhere, so that they don't meet in one task.
    anywhere = F.pmod(F.xxhash64(*keys.columns), F.lit(blocks))
    bits = url_bits(F.col("key"))
    possible = F.col("key").isNotNull() & (F.col("set").bitwiseAND(bits) == bits)
    joined = keys.withColumn("block", F.when(F.col("key").isNull(), anywhere).otherwise(block)).join(bloom, "block", "left")
    return joined.withColumn("possible", F.coalesce(possible, F.lit(False))).drop("block", "set")


def judge_urls(pages: DataFrame, blocked: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages`` (page_id, url).

    The longest fitting rule decides; without one, a URL is blocked if its
    canonical form is that of a ``blocked`` url, else allowed. A URL that is
    null or has no ``://`` has neither host nor rule and is allowed. Repeated
    rows stay; other columns are ignored; a null page_id stays null.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule = verdict = None
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        own_host = (F.col("host") == r.host) | F.col("host").endswith("." + r.host)
        fits = own_host & F.col("path").startswith(r.path)
        rule = F.when(fits, r.host + r.path).otherwise(rule)
        verdict = F.when(fits, r.verdict).otherwise(verdict)
    ruled = parts.withColumns({"rule": F.lit(rule), "verdict": F.lit(verdict)})

    listed = blocked.select(canonical_url(F.col("url")).alias("key")).where("key IS NOT NULL").distinct()
    key = F.when(F.col("rule").isNull(), canonical_url(F.col("url")))
    tested = with_possible_hits(ruled.withColumn("key", key), listed)
    # Only possible hits are shuffled to the exact list; all others are done.
    hits = tested.where("possible").join(listed.withColumn("found", F.lit("block")), "key", "left")
    passed = tested.where("NOT possible").withColumn("found", F.lit(None).cast("string"))
    return hits.unionByName(passed).select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "found", F.lit("allow")).alias("verdict")
    )
