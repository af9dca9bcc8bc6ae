"""Joins between order lines and the product catalog.

* :func:`load_lookup_table` -- product id to name, as an in-memory lookup
  loader reads a product file: each file up to its first blank line, the
  later line winning for a repeated id.
* :func:`lookup_join` -- many-to-one lookup of each order's product name.
  The lookup side is broadcast only after its size has been measured; a
  lookup above the limit is joined with a shuffle instead, where adaptive
  execution splits the partitions of hot product ids.
* :func:`unmatched_keys` -- referential-integrity report. Orders are counted
  per id before the anti-join, so the join sees one row per distinct id.
* :func:`cogroup` -- full-outer grouped join: one row per id found on either
  side, with the name and every order line, in a single shuffle.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from linecraft.functions.lines import field, field_count, split_fields, strip_cr
from linecraft.operators.aggregates import hot_keys, in_sorted_pieces, joined_values
from linecraft.operators.records import evaluate_once, first_blank_per_group, take_until_blank
from linecraft.session import write_intermediate

# Default upper bound, in bytes of raw column data, for a table to be broadcast.
DEFAULT_BROADCAST_MAX_BYTES = 64 * 1024 * 1024
BROADCAST_MAX_BYTES_CONF = "spark.linecraft.broadcastMaxBytes"


class UnmatchedKeyError(ValueError):
    """Raised when order lines cannot be matched to the product lookup."""


class MalformedInputError(ValueError):
    """Raised when an input line lacks a field that a job requires."""


def broadcast_limit(spark) -> int:
    """The byte limit for broadcasting, from ``spark.linecraft.broadcastMaxBytes``."""
    return int(spark.conf.get(BROADCAST_MAX_BYTES_CONF, str(DEFAULT_BROADCAST_MAX_BYTES)))


def row_size(df: DataFrame) -> Column:
    """Approximate bytes of one row: UTF-8 size of its string columns, 8 per
    other column and 16 of overhead."""
    size = F.lit(16)
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            size = size + F.coalesce(F.octet_length(F.col(f.name)), F.lit(0))
        else:
            size = size + F.lit(8)
    return size


@dataclass
class Materialized:
    """A written intermediate table with its measured size and join hint decision."""

    df: DataFrame
    rows: int
    bytes: int
    broadcast: bool

    def join_side(self, *columns: str) -> DataFrame:
        """The table (only ``columns`` if given), hinted for a broadcast join
        when it is within the limit and for a shuffle (sort-merge) join
        otherwise, so the measured size decides rather than file sizes."""
        df = self.df.select(*columns) if columns else self.df
        return F.broadcast(df) if self.broadcast else df.hint("merge")


def materialize(
    df: DataFrame, max_bytes: int | None = None, *extra: Column
) -> tuple[Materialized, dict]:
    """Write ``df`` as a table under the shared checkpoint folder and measure it.

    The written table cuts lineage (a lost executor does not re-run the
    inputs) and lets every later use read one consistent copy. Its row count
    and size (see :func:`row_size`) and the ``extra`` aggregates are observed
    while the table is written, in the same job, and returned as a dict. The
    table is marked for broadcast only if its measured size is within
    ``max_bytes`` (default :func:`broadcast_limit`).
    """
    spark = df.sparkSession
    observation = Observation(f"linecraft-{uuid.uuid4().hex}")
    observed = df.observe(
        observation,
        F.count(F.lit(1)).alias("_rows"),
        F.sum(row_size(df)).alias("_bytes"),
        *extra,
    )
    stored = write_intermediate(observed, "table")
    metrics = observation.get
    rows, nbytes = int(metrics["_rows"]), int(metrics["_bytes"] or 0)
    limit = broadcast_limit(spark) if max_bytes is None else max_bytes
    return Materialized(stored, rows, nbytes, nbytes <= limit), metrics


@dataclass
class Lookup:
    """The product lookup: ``(pid, name)`` with unique ``pid``."""

    table: Materialized

    @property
    def df(self) -> DataFrame:
        return self.table.df

    def join_side(self, *columns: str) -> DataFrame:
        return self.table.join_side(*columns)


def lookup_rows(
    product_lines: DataFrame,
    id_index: int = 0,
    name_index: int = 1,
    group: str = "file_path",
    order: str = "line_id",
    line: str = "line",
    cuts: DataFrame | None = None,
) -> DataFrame:
    """Unvalidated lookup aggregate: ``(pid, name, bad, bad_line)``.

    Per file, only lines before the first blank line count. Each id's name is
    field ``name_index`` of its line with the largest ``order``. ``bad``
    counts kept lines with too few fields under that id and ``bad_line``
    shows one of them; malformed lines without any field group under NULL.
    """
    kept = take_until_blank(product_lines, group, order, line, cuts=cuts)
    need = max(id_index, name_index) + 1
    fields = evaluate_once(kept, (order, line), _f=split_fields(strip_cr(line)))
    parsed = fields.select(
        F.col(order),
        F.col(line).alias("_line"),
        field("_f", id_index).alias("pid"),
        field("_f", name_index).alias("_name"),
        (field_count("_f") < need).alias("_bad"),
    )
    return parsed.groupBy("pid").agg(
        F.max_by(
            F.when(~F.col("_bad"), F.col("_name")), F.when(~F.col("_bad"), F.col(order))
        ).alias("name"),
        F.sum(F.col("_bad").cast("int")).alias("bad"),
        F.min(F.when(F.col("_bad"), F.col("_line"))).alias("bad_line"),
    )


def load_lookup_table(
    product_lines: DataFrame,
    id_index: int = 0,
    name_index: int = 1,
    group: str = "file_path",
    order: str = "line_id",
    line: str = "line",
    max_bytes: int | None = None,
) -> Lookup:
    """Load the product lookup from product file lines.

    ``product_lines`` needs ``group`` (the file), ``order`` (position in the
    file) and ``line``. Each file is read up to, not including, its first
    blank line; later lines never count, even if malformed. A kept line with
    fewer than two fields fails the load with :class:`MalformedInputError`.
    The lookup is written as an intermediate table and measured in one pass
    (which also finds malformed lines), then reused by every join.
    """
    # One row per file with a blank line: Spark's size-based join selection
    # (and adaptive execution, from the measured shuffle size) decides
    # whether to broadcast it.
    cuts = first_blank_per_group(product_lines, group, order, line)
    rows = lookup_rows(product_lines, id_index, name_index, group, order, line, cuts=cuts)
    agg, check = materialize(
        rows,
        max_bytes,
        F.sum("bad").alias("bad"),
        F.min("bad_line").alias("bad_line"),
    )
    if check["bad"]:
        raise MalformedInputError(
            f"{check['bad']} product lines have fewer than two fields, "
            f"for example {check['bad_line']!r}"
        )
    table = Materialized(agg.df.select("pid", "name"), agg.rows, agg.bytes, agg.broadcast)
    return Lookup(table)


def lookup_join(
    orders: DataFrame,
    lookup: Lookup | DataFrame,
    on_missing: str = "keep",
    key: str = "pid",
    salt_buckets: int | None = None,
    hot_share: float = 0.01,
) -> DataFrame:
    """Label each order row with its product ``name`` by exact ``key`` match.

    ``on_missing``: ``"keep"`` keeps unmatched orders with a NULL name (left
    join), ``"drop"`` drops them (inner join), ``"fail"`` raises
    :class:`UnmatchedKeyError` naming some unmatched ids before returning. The
    lookup has unique keys, so each order row gives at most one row.

    With ``salt_buckets`` and a lookup that is not broadcast, ids carrying at
    least ``hot_share`` of the order rows are spread over that many buckets
    (see :func:`salted_join`), for clusters where adaptive skew handling is
    off; the result is the same.
    """
    if isinstance(lookup, Lookup):
        side = lookup.join_side(key, "name")
    else:
        side = lookup.select(key, "name")
    if on_missing == "fail":
        missing = unmatched_keys(orders, side, key).limit(5).collect()
        if missing:
            shown = ", ".join(f"{r[key]!r} ({r['n']} lines)" for r in missing)
            raise UnmatchedKeyError(
                f"order lines with product ids missing from the lookup: {shown}"
            )
        how = "inner"
    elif on_missing == "keep":
        how = "left"
    elif on_missing == "drop":
        how = "inner"
    else:
        raise ValueError(f"on_missing must be keep, drop or fail, not {on_missing!r}")
    broadcast = isinstance(lookup, Lookup) and lookup.table.broadcast
    if salt_buckets and salt_buckets > 1 and not broadcast:
        plain = lookup.df.select(key, "name") if isinstance(lookup, Lookup) else side
        hot = hot_keys(orders, key, hot_share)
        return salted_join(orders, plain, key, how, hot, salt_buckets)
    return orders.join(side, on=key, how=how)


def salted_join(
    big: DataFrame, small: DataFrame, key: str, how: str, hot: DataFrame, buckets: int
) -> DataFrame:
    """Shuffle join of ``big`` and ``small`` on ``key`` with hot keys salted.

    Rows of ``big`` whose key is in ``hot`` (a small, bounded table of keys)
    get a salt from a hash of the whole row, ``0 .. buckets-1``; the matching
    ``small`` rows are replicated once per salt value. Other keys keep salt
    0 and join as usual, so every row meets exactly the rows it would have
    met without salting, while a hot key's rows spread over ``buckets``
    partitions.
    """
    flags = F.broadcast(hot.select(key).distinct().withColumn("_hot", F.lit(True)))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(buckets))
    big_salted = (
        big.join(flags, key, "left")
        .withColumn("_salt", F.when(F.col("_hot"), salt).otherwise(F.lit(0)))
        .drop("_hot")
    )
    small_salted = (
        small.join(flags, key, "left")
        .withColumn(
            "_salt",
            F.explode(
                F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(
                    F.array(F.lit(0))
                )
            ),
        )
        .drop("_hot")
    )
    return big_salted.join(small_salted, [key, "_salt"], how).drop("_salt")


def unmatched_keys(orders: DataFrame, lookup: Lookup | DataFrame, key: str = "pid") -> DataFrame:
    """``(key, n)``: ids on order rows that the lookup lacks, with their row counts.

    Orders are counted per id first (partial aggregation absorbs hot ids), so
    the anti-join only sees one row per distinct id.
    """
    side = lookup.join_side(key) if isinstance(lookup, Lookup) else lookup.select(key)
    counts = orders.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.join(side, on=key, how="left_anti")


def cogroup(
    orders: DataFrame,
    products: DataFrame,
    key: str = "pid",
    default_name: str = "",
    piece_rows: int = 100_000,
    by_range: bool = False,
) -> DataFrame:
    """Full-outer grouped join: ``(pid, name, orders)``, one row per id on either side.

    ``orders`` has ``(pid, line)``; ``products`` has ``(pid, name)``. ``name``
    is the greatest product name by bytes (``default_name`` if none);
    ``orders`` is every order line sorted by bytes, each followed by a TAB
    ('' if none). Both sides are unioned and grouped in one shuffle; the lines of
    a hot id arrive there as sorted pieces of ``piece_rows`` lines. With ``by_range``
    that shuffle deals ids by ranges, so that sorting the result needs no other.
    """
    lines = in_sorted_pieces(orders, key, "line", piece_rows)
    both = lines.withColumnRenamed("line", "_order").unionByName(
        products.select(F.col(key), F.col("name").alias("_name")), allowMissingColumns=True
    )
    if by_range:
        both = both.repartitionByRange(key)
    return both.groupBy(key).agg(
        F.coalesce(F.max("_name"), F.lit(default_name)).alias("name"),
        joined_values("_order", "piece" in lines.columns).alias("orders"),
    )
