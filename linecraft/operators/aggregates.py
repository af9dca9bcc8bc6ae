"""Keyed aggregations and ordering.

Every aggregation here is expressed with built-in aggregate functions, so
Spark plans a partial aggregation before the shuffle: a hot key (one product
id on a tenth of the lines, or a very common word) is combined map-side and
crosses the network as one partial row per task, not one row per line.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from linecraft.functions.lines import tab_terminated
from linecraft.operators.records import tokenize
from linecraft.session import write_intermediate


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_by_key(df: DataFrame, key: str, value: Column | str, out: str = "total") -> DataFrame:
    """``(key, out)``: the 64-bit sum of ``value`` per key."""
    return df.groupBy(key).agg(F.sum(_c(value).cast("bigint")).alias(out))


def count_by_key(df: DataFrame, keys: str | list[str], out: str = "n") -> DataFrame:
    """``(keys..., out)``: number of rows per key."""
    keys = [keys] if isinstance(keys, str) else keys
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def word_count(
    df: DataFrame, line: str = "line", by: tuple[str, ...] = (), out: str = "n"
) -> DataFrame:
    """``(by..., word, n)``: occurrences of each space-separated token.

    Tokens follow :func:`linecraft.operators.records.tokenize`; ``by`` counts
    separately per group (for example per file).
    """
    tokens = tokenize(df, line=line, keep=list(by))
    return count_by_key(tokens, [*by, "word"], out)


def last_value_by_key(
    df: DataFrame, key: str, value: str, order: str, out: str | None = None
) -> DataFrame:
    """``(key, value)``: per key, the value of the row with the largest ``order``."""
    return df.groupBy(key).agg(F.max_by(value, order).alias(out or value))


def pick_by_key(
    df: DataFrame, key: str, value: str, cond: Column | None = None, default: str = "", out: str | None = None
) -> DataFrame:
    """``(key, value)``: the greatest ``value`` among a key's rows matching ``cond``.

    Keys with no matching row get ``default``. Strings compare by their
    UTF-8 bytes.
    """
    picked = F.col(value) if cond is None else F.when(cond, F.col(value))
    return df.groupBy(key).agg(F.coalesce(F.max(picked), F.lit(default)).alias(out or value))


def sorted_tab_terminated(values: Column | str) -> Column:
    """Aggregate: the group's non-NULL values sorted by bytes, each followed
    by a TAB, concatenated; the empty string for none. Duplicates are kept."""
    return tab_terminated(F.sort_array(F.collect_list(_c(values))))


def hot_keys(df: DataFrame, key: str, min_share: float, min_rows: int = 0) -> DataFrame:
    """``(key)``: non-NULL keys on at least ``min_share`` of ``df``'s rows, and on at
    least ``min_rows`` of them.

    One pass: rows are counted per key (partial aggregation), the total is
    observed while the counts are ranked, and only the top ``1 / min_share``
    keys reach the driver; no more can qualify. The result therefore has a
    proven size bound and is safe to broadcast.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be in (0, 1]")
    spark = df.sparkSession
    observation = Observation(f"linecraft-{uuid.uuid4().hex}")
    counts = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .observe(observation, F.sum("_n").alias("total"))
    )
    top = counts.orderBy(F.col("_n").desc()).limit(int(1 / min_share)).collect()
    total = observation.get["total"] or 0
    keys = [(r[key],) for r in top if r["_n"] >= max(min_share * total, min_rows)]
    schema = df.select(key).schema
    return spark.createDataFrame(keys, schema)


def in_sorted_pieces(
    df: DataFrame, key: str, value: str, piece_rows: int = 100_000, hot_share: float = 0.01
) -> DataFrame:
    """Prepare the concatenation of each key's values by :func:`joined_values`.

    Keys on at least ``hot_share`` of the rows, and on ``piece_rows`` rows or more,
    are sorted over many tasks: their rows come back as ``piece``, a stretch of up to
    ``piece_rows`` sorted and joined values with its place. The rows of other keys
    keep their ``value``. The columns are ``key``, ``value`` and, if there is such a
    key, ``piece``.
    """
    rows = df.select(F.col(key), F.col(value))
    hot = hot_keys(rows, key, hot_share, piece_rows)
    if hot.isEmpty():
        return rows
    hot = F.broadcast(hot)
    placed = sorted_position(
        rows.join(hot, key, "left_semi").withColumn("_place", F.struct(key, value)), "_place"
    )
    pieces = placed.groupBy(key, F.expr(f"pos div {piece_rows}").alias("_at")).agg(
        sorted_tab_terminated(value).alias("_text")
    )
    return rows.join(hot, key, "left_anti").unionByName(
        pieces.select(key, F.struct("_at", "_text").alias("piece")), allowMissingColumns=True
    )


def joined_values(value: str, pieces: bool) -> Column:
    """Aggregate: the group's values as in :func:`sorted_tab_terminated`. With
    ``pieces``, the group may also hold sorted pieces of :func:`in_sorted_pieces`,
    which only have to be put one after the other."""
    joined = sorted_tab_terminated(value)
    if pieces:
        in_order = F.sort_array(F.collect_list("piece"))
        joined = F.concat(joined, F.array_join(F.transform(in_order, lambda p: p["_text"]), ""))
    return joined


def concat_by_key(
    df: DataFrame, key: str, value: str, out: str = "joined", piece_rows: int = 100_000
) -> DataFrame:
    """``(key, out)``: see :func:`sorted_tab_terminated`.

    The whole group becomes one value, which must fit in one task's memory. The
    values of a hot key are sorted in pieces of ``piece_rows`` by many tasks, so the
    last one only joins them.
    """
    rows = in_sorted_pieces(df, key, value, piece_rows)
    return rows.groupBy(key).agg(joined_values(value, "piece" in rows.columns).alias(out))


def sorted_position(
    df: DataFrame, key: str, out: str = "pos", num_partitions: int | None = None
) -> DataFrame:
    """Add ``out``: the zero-based position of each row in ascending ``key`` order.

    Works without funnelling rows through one task: rows are range-partitioned
    by ``key`` and sorted within partitions; each row's position is its index
    inside its partition plus the row count of all earlier partitions. Only
    the per-partition counts (one row per partition) are combined in one place.
    The partitioned rows are written as an intermediate table, with their
    partition and row numbers, so both passes see the same split.
    Ties get distinct consecutive positions; a hash of the whole row is the
    secondary range key, so a key shared by many rows is spread over several
    partitions instead of filling one.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tiebreak = F.xxhash64(*[F.col(c) for c in df.columns])
    local = write_intermediate(
        df.repartitionByRange(n, F.col(key).asc(), tiebreak)
        .sortWithinPartitions(F.col(key).asc(), tiebreak)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id()),
        "positions",
    )
    counts = local.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        local.join(F.broadcast(offsets.select("_part", "_start", "_first")), "_part")
        .withColumn(out, F.col("_start") + F.col("_mid") - F.col("_first"))
        .drop("_part", "_mid", "_start", "_first")
    )
