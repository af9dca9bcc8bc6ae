"""URL verdicts from a list of allowed and blocked hosts and paths.

A rule names a host and a path. It fits the host and all its subdomains where the
URL's path starts with the rule's; the longest fitting rule wins. Every URL has a
few places where a rule can stand: each parent of its host with each folder of
its path. A blocked Bloom filter of the listed places lets almost only real hits
through, and an exact join with the list removes the false ones.

All steps are built-in Spark functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 4
BITS_PER_RULE = 16
# The filter is broadcast. With more rules than this many blocks serve well, it lets
# more false hits through, and the result stays the same.
MAX_BLOCKS = 1 << 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^([^/?#]*+)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*+([^?#]*+)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)``, one row per row of ``pages``.

    ``pages`` has ``page_id`` and ``url``, ``rules`` has ``host``, ``path`` and
    ``verdict``. A null URL or one without ``://`` has an empty host and path.
    ``rule`` is the winning rule's host and path, null if none fits; ``verdict``
    is then ``default``. If equal rules disagree, the later verdict in the
    alphabet wins. Rules with a null host, path or verdict are left out, and so
    are other columns.
    """
    listed = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.translate("host", UPPER, LOWER).alias("rule_host"),
        F.col("path").alias("rule_path"),
        F.col("verdict").alias("rule_verdict"),
        F.concat(F.translate("host", UPPER, LOWER), F.regexp_extract("path", r"^(?s)(.*/)?", 0)).alias("place"),
    )
    depth = F.length("rule_path") - F.length(F.replace("rule_path", F.lit("/"), F.lit("")))
    labels = F.size(F.split("rule_host", r"\."))
    size = listed.agg(F.count(F.lit(1)), F.max(labels), F.max(depth)).first()
    n, most_labels, most_depth = size[0], size[1] or 0, size[2] or 0

    blocks = min(MAX_BLOCKS, 1 << max(0, math.ceil(math.log2(max(1, n * BITS_PER_RULE / (64 * WORDS))))))
    bits = listed.select(*_bits("place", blocks)).groupBy("block")
    bloom = bits.agg(*(F.bit_or(f"word{i}").alias(f"listed{i}") for i in range(WORDS)))

    located = pages.select(
        "page_id", F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"), F.coalesce(url_path(F.col("url")), F.lit("")).alias("path")
    )
    urls = located.select("host", "path").distinct()
    places = urls.withColumn("place", F.explode(_places(most_labels, most_depth)))
    probed = places.select("*", *_bits("place", blocks))
    held = [F.col(f"word{i}").bitwiseAND(F.col(f"listed{i}")) == F.col(f"word{i}") for i in range(WORDS)]
    bloom = F.broadcast(bloom.withColumnRenamed("block", "listed_block"))
    possible = probed.join(bloom, [F.col("block") == F.col("listed_block"), *held], "left_semi")
    fits = possible.join(listed, "place").where(F.startswith("path", "rule_path"))
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule), F.length("rule_host"), rule.alias("rule"), "rule_verdict"))
    winners = fits.groupBy("host", "path").agg(best.alias("best"))
    return located.join(winners, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule"), F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict")
    )


def _places(most_labels: int, most_depth: int) -> Column:
    """The host's last labels, one more each time, with the path's first folders,
    one more each time, as far as any rule goes."""
    labels, folders = F.split("host", r"\."), F.split("path", "/")
    one = F.lit(1)
    hosts = F.transform(
        F.sequence(one, F.greatest(one, F.least(F.size(labels), F.lit(most_labels)))),
        lambda k: F.array_join(F.slice(labels, F.size(labels) - k + 1, k), "."),
    )
    paths = F.transform(
        F.sequence(F.lit(0), F.least(F.size(folders) - 1, F.lit(most_depth))),
        lambda k: F.when(k == 0, "").otherwise(F.concat(F.array_join(F.slice(folders, 1, k), "/"), F.lit("/"))),
    )
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def _bits(place: str, blocks: int) -> list[Column]:
    """The Bloom filter's block of a place, and two bits in each word of the block."""
    value = F.xxhash64(F.lit("bits"), F.col(place))
    bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(value, 6 * i).bitwiseAND(63).cast("int"))
    words = [bit(2 * i).bitwiseOR(bit(2 * i + 1)).alias(f"word{i}") for i in range(WORDS)]
    return [F.pmod(F.xxhash64(place), F.lit(blocks)).alias("block"), *words]
