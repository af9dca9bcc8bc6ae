"""The product lookup and the map-side (lookup) join of orders to products.

Product line layout: ``product_id,name,price[,category]``. The lookup reads
each product file up to its first blank line (a file's footer follows one);
for an id that appears twice, the later line wins.

The lookup is written once as an intermediate table under the checkpoint
folder and measured; it is broadcast to the order
scan only when its measured size is within the broadcast limit, so orders
are never shuffled for the join in the usual case. Above the limit the join
falls back to a shuffle join, where adaptive execution splits the partitions
of hot product ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.functions.lines import (
    field,
    field_count,
    is_blank,
    split_fields,
    strip_cr,
)
from linecraft.operators.aggregates import last_value_by_key, sorted_position
from linecraft.operators.joins import Lookup, load_lookup_table, lookup_join, unmatched_keys
from linecraft.operators.records import cut_off_lines, evaluate_once, take_until_blank
from linecraft.plans.orders import checked_quantities, keyed_orders
from linecraft.plans.sql_fragments import (
    BLANK,
    FIRST_BLANK,
    LOOKUP,
    ORDER_FIELDS,
    PRODUCT_FIELDS,
)
from linecraft.session import scratch_path
from linecraft.sinks.text import key_value_line, read_lines, write_lines
from linecraft.sources.tables import order_lines, product_lines


def product_lookup_table(spark: SparkSession, tables_dir: str) -> Lookup:
    """Load, validate, write and measure the product lookup."""
    return load_lookup_table(product_lines(spark, tables_dir))


def product_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(pid, name)``: the loaded product lookup, one row per id."""
    return product_lookup_table(spark, tables_dir).df.select("pid", "name")


def product_lines_until_blank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, file_path, line)``: each product file's lines before its
    first blank line (whole file if none)."""
    return take_until_blank(product_lines(spark, tables_dir)).select(
        "line_id", "file_path", "line"
    )


def lookup_cutoff_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, file_path, line)``: product lines the lookup never reads.

    Lines after their file's first blank line that look like product lines
    (first character 'p' or 'P') and are not blank themselves; footers and
    blank lines are not reported.
    """
    after = cut_off_lines(product_lines(spark, tables_dir))
    looks_like_product = F.col("line").startswith("p") | F.col("line").startswith("P")
    return after.where(looks_like_product & ~is_blank("line")).select(
        "line_id", "file_path", "line"
    )


@dataclass
class LabelledOrders:
    """Result of labelling orders: the labelled lines and the short lines."""

    labelled: DataFrame
    short: DataFrame


def label_orders(
    spark: SparkSession, tables_dir: str, lookup: Lookup | None = None, on_missing: str = "keep"
) -> LabelledOrders:
    """Label order lines with product names.

    ``labelled``: ``(line_id, pid, name, line)`` for every order line with at
    least three fields (``name`` NULL for unknown ids when ``on_missing`` is
    ``"keep"``; see :func:`linecraft.operators.joins.lookup_join`).
    ``short``: ``(line_id, line)`` for the lines without a product id.
    """
    lookup = lookup or product_lookup_table(spark, tables_dir)
    keyed, short = keyed_orders(spark, tables_dir)
    labelled = lookup_join(keyed, lookup, on_missing=on_missing).select(
        "line_id", "pid", "name", "line"
    )
    return LabelledOrders(labelled, short)


def dated_catalog_lookup(products: DataFrame) -> Lookup:
    """The lookup of several catalog files of different age.

    Each file ends at its own first blank line. Where several files name one product,
    the file whose ``file_path`` comes last by bytes wins, so catalogs in dated folders
    replace older ones; within a file the last line wins.
    """
    place = F.struct("file_path", "line_id")
    return load_lookup_table(products.withColumn("place", place), order="place")


def labelled_orders(
    spark: SparkSession,
    tables_dir: str,
    short_path: str | None = None,
    lookup: Lookup | None = None,
) -> DataFrame:
    """``(line_id, pid, name, line)``: every keyed order line with its product
    name, NULL when the id is unknown.

    Lines too short to name a product are written as ``(line_id, line)`` to
    ``short_path``, by default a new folder under the checkpoint folder.
    """
    orders = label_orders(spark, tables_dir, lookup)
    orders.short.write.mode("overwrite").parquet(short_path or scratch_path(spark, "short-orders"))
    return orders.labelled


def matched_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, pid, name, line)``: order lines whose id is in the lookup."""
    return label_orders(spark, tables_dir, on_missing="drop").labelled


def unmatched_product_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(pid, n)``: product ids on order lines that the lookup lacks."""
    keyed, _ = keyed_orders(spark, tables_dir, keep=())
    return unmatched_keys(keyed.select("pid"), product_lookup_table(spark, tables_dir))


def quantity_by_product_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(name, total)``: integer quantities of matched order lines per product name.

    Quantities are summed per id before the join, so the join and the final
    grouping see one row per distinct id instead of one per order line.
    Different ids sharing a name add into one row.
    """
    lookup = product_lookup_table(spark, tables_dir)
    per_id = checked_quantities(order_lines(spark, tables_dir, ("line",))).groupBy("pid").agg(
        F.sum(F.col("value").cast("bigint")).alias("total")
    )
    named = per_id.join(lookup.join_side("pid", "name"), "pid", "inner")
    return named.groupBy("name").agg(F.sum("total").alias("total"))


def sorted_product_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(pid, pos)``: lookup ids in ascending byte order with zero-based positions."""
    ids = product_lookup_table(spark, tables_dir).df.select("pid")
    return sorted_position(ids, "pid").select("pid", "pos")


def latest_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(pid, name)``: per id, field 1 of its last product line in any file.

    Unlike the lookup, every line counts (no blank-line cut-off); lines need
    at least two fields.
    """
    lines = product_lines(spark, tables_dir, columns=("line_id", "line"))
    parsed = evaluate_once(lines, ("line_id",), f=split_fields(strip_cr("line")))
    named = parsed.where(field_count("f") >= 2).select(
        "line_id", field("f", 0).alias("pid"), field("f", 1).alias("name")
    )
    return last_value_by_key(named, "pid", "name", "line_id")


def duplicate_product_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(pid, n, name, first_name)``: ids the lookup load sees more than once.

    Over the lines the lookup reads (each file up to its first blank line,
    at least two fields), one row per id on more than one line: ``n`` such
    lines, ``name`` the name the lookup keeps (from the last line) and
    ``first_name`` the name of the first line, which the load silently
    replaced. Every value is a bounded aggregate with a partial step, so an
    id repeated on a large share of the lines is not collected in one task.
    """
    kept = take_until_blank(product_lines(spark, tables_dir))
    parsed = evaluate_once(kept, ("line_id",), f=split_fields(strip_cr("line")))
    named = parsed.where(field_count("f") >= 2).select(
        "line_id", field("f", 0).alias("pid"), field("f", 1).alias("name")
    )
    grouped = named.groupBy("pid").agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by("name", "line_id").alias("name"),
        F.min_by("name", "line_id").alias("first_name"),
    )
    return grouped.where(F.col("n") > 1)


def export_lookup(lookup: Lookup, path: str, mode: str, only_lowercase_ids: bool = False) -> None:
    """Write the lookup as 'pid TAB name' lines (optionally only ids starting
    with a lowercase 'p')."""
    rows = lookup.df
    if only_lowercase_ids:
        rows = rows.where(F.col("pid").startswith("p"))
    write_lines(rows, key_value_line("pid", "name"), path, mode=mode)


def lookup_export_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line)``: export the lookup, then rerun the export in overwrite mode
    with only lowercase-'p' ids; the folder holds only the second run's lines."""
    lookup = product_lookup_table(spark, tables_dir)
    path = scratch_path(spark, "lookup-export")
    export_lookup(lookup, path, mode="overwrite")
    export_lookup(lookup, path, mode="overwrite", only_lowercase_ids=True)
    return read_lines(spark, path)


def lookup_export_no_clobber(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line)``: export the lookup to a new folder, then try a second export
    to the same folder, which must be refused; the first export remains."""
    lookup = product_lookup_table(spark, tables_dir)
    path = scratch_path(spark, "lookup-export")
    export_lookup(lookup, path, mode="errorifexists")
    try:
        export_lookup(lookup, path, mode="errorifexists", only_lowercase_ids=True)
    except AnalysisException as exc:
        if "PATH_ALREADY_EXISTS" not in str(exc) and "already exists" not in str(exc):
            raise
    else:
        raise RuntimeError(f"a second export to {path} was not refused")
    return read_lines(spark, path)


def all_product_lines_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(pid, name)`` of every product line with at least two fields (no
    cut-off), for the full-outer grouped join."""
    lines = product_lines(spark, tables_dir, columns=("line",))
    parsed = evaluate_once(lines, (), f=split_fields(strip_cr("line")))
    return parsed.where(field_count("f") >= 2).select(
        field("f", 0).alias("pid"), field("f", 1).alias("name")
    )


# Reference SQL (DuckDB, over the tables registered as views) stating what the
# jobs above return; the tests compare each job with it.
PRODUCT_LOOKUP_SQL = LOOKUP

PRODUCT_LINES_UNTIL_BLANK_SQL = f"""
SELECT p.line_id, p.file_path, p.line
FROM product_lines p LEFT JOIN ({FIRST_BLANK}) b USING (file_path)
WHERE b.cut IS NULL OR p.line_id < b.cut
"""

LOOKUP_CUTOFF_REPORT_SQL = f"""
SELECT p.line_id, p.file_path, p.line
FROM product_lines p JOIN ({FIRST_BLANK}) b USING (file_path)
WHERE p.line_id > b.cut AND NOT {BLANK}
  AND (starts_with(p.line, 'p') OR starts_with(p.line, 'P'))
"""

LABELLED_ORDERS_SQL = f"""
SELECT o.line_id, o.f[3] AS pid, l.name, o.c AS line
FROM ({ORDER_FIELDS}) o LEFT JOIN ({LOOKUP}) l ON o.f[3] = l.pid
WHERE len(o.f) >= 3
"""

MATCHED_ORDERS_SQL = f"""
SELECT o.line_id, o.f[3] AS pid, l.name, o.c AS line
FROM ({ORDER_FIELDS}) o JOIN ({LOOKUP}) l ON o.f[3] = l.pid
WHERE len(o.f) >= 3
"""

UNMATCHED_PRODUCT_IDS_SQL = f"""
SELECT o.f[3] AS pid, CAST(count(*) AS BIGINT) AS n
FROM ({ORDER_FIELDS}) o
WHERE len(o.f) >= 3 AND NOT EXISTS (SELECT 1 FROM ({LOOKUP}) l WHERE l.pid = o.f[3])
GROUP BY o.f[3]
"""

QUANTITY_BY_PRODUCT_NAME_SQL = f"""
SELECT l.name, CAST(sum(CAST(o.f[4] AS BIGINT)) AS BIGINT) AS total
FROM ({ORDER_FIELDS}) o JOIN ({LOOKUP}) l ON o.f[3] = l.pid
WHERE len(o.f) >= 4 AND regexp_matches(o.f[4], '^-?[0-9]+$')
GROUP BY l.name
"""

SORTED_PRODUCT_IDS_SQL = f"""
SELECT pid, CAST(row_number() OVER (ORDER BY pid) - 1 AS BIGINT) AS pos FROM ({LOOKUP})
"""

LATEST_PRODUCT_NAMES_SQL = f"""
SELECT f[1] AS pid, arg_max(f[2], line_id) AS name
FROM ({PRODUCT_FIELDS}) WHERE len(f) >= 2 GROUP BY f[1]
"""

DUPLICATE_PRODUCT_IDS_SQL = f"""
SELECT f[1] AS pid, CAST(count(*) AS BIGINT) AS n,
       arg_max(f[2], p.line_id) AS name, arg_min(f[2], p.line_id) AS first_name
FROM ({PRODUCT_FIELDS}) p LEFT JOIN ({FIRST_BLANK}) b USING (file_path)
WHERE (b.cut IS NULL OR p.line_id < b.cut) AND len(p.f) >= 2
GROUP BY f[1]
HAVING count(*) > 1
"""

LOOKUP_EXPORT_RERUN_SQL = f"""
SELECT pid || chr(9) || name AS line FROM ({LOOKUP}) WHERE starts_with(pid, 'p')
"""

LOOKUP_EXPORT_NO_CLOBBER_SQL = f"""
SELECT pid || chr(9) || name AS line FROM ({LOOKUP})
"""

__all__ = [
    "LabelledOrders",
    "all_product_lines_keyed",
    "duplicate_product_ids",
    "keyed_orders",
    "label_orders",
    "labelled_orders",
    "latest_product_names",
    "lookup_cutoff_report",
    "lookup_export_no_clobber",
    "lookup_export_rerun",
    "matched_orders",
    "product_lines_until_blank",
    "product_lookup",
    "product_lookup_table",
    "quantity_by_product_name",
    "sorted_product_ids",
    "unmatched_product_ids",
]
