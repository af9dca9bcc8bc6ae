"""Per-product aggregations over order lines.

Order line layout: ``order_no,yyyyMMdd,product_id,quantity[,extra...]``.
Lines are read with one trailing CR removed and split at every comma
(quotes mean nothing, trailing empty fields vanish). A line needs three
fields to carry a product id (field 2).

Each aggregation runs one shuffle keyed by product id, after a map-side
partial aggregation, so the hot product id costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.functions.lines import is_plain_integer
from linecraft.operators.aggregates import concat_by_key, count_by_key, sum_by_key
from linecraft.operators.records import extract_field, keyed_lines
from linecraft.plans.sql_fragments import ORDER_FIELDS
from linecraft.sources.tables import order_lines

PRODUCT_ID_FIELD = 2
QUANTITY_FIELD = 3


def keyed_orders(
    spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ("line_id",), quantity: bool = False
) -> tuple[DataFrame, DataFrame]:
    """(keyed, short) order lines: ``keep``, ``pid``, ``line`` [, ``value``] and
    the lines too short to carry a product id."""
    lines = order_lines(spark, tables_dir, columns=(*keep, "line"))
    return keyed_lines(
        lines,
        PRODUCT_ID_FIELD,
        PRODUCT_ID_FIELD + 1,
        keep=keep,
        value_index=QUANTITY_FIELD if quantity else None,
    )


def order_product_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, pid)``: field 2 of every order line, NULL where it is missing."""
    lines = order_lines(spark, tables_dir)
    return extract_field(lines, PRODUCT_ID_FIELD, out="pid").select("line_id", "pid")


def order_count_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(pid, n)``: order lines per product id; the per-key load of a keyed shuffle."""
    keyed, _ = keyed_orders(spark, tables_dir, keep=())
    return count_by_key(keyed.select("pid"), "pid")


def integer_quantities(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep``, ``pid``, ``value`` and ``line`` of the order ``lines`` whose field 3 is a
    plain integer, as text."""
    keyed, _ = keyed_lines(lines, PRODUCT_ID_FIELD, PRODUCT_ID_FIELD + 1, keep=keep, value_index=QUANTITY_FIELD)
    return keyed.where(is_plain_integer("value"))


def checked_quantities(lines: DataFrame) -> DataFrame:
    """``(pid, value)`` of the order ``lines`` whose field 3 is a plain integer. One that
    does not fit 64 bits stops the job with an error that names its line;
    :func:`oversized_quantities` lists them all."""
    too_large = F.raise_error(F.concat(F.lit("quantity does not fit 64 bits in order line: "), F.col("line")))
    value = F.coalesce(F.col("value").try_cast("bigint"), too_large)
    return integer_quantities(lines).select("pid", value.alias("value"))


def sum_quantities(lines: DataFrame) -> DataFrame:
    """``(pid, total)``: 64-bit sum of :func:`checked_quantities` per product id."""
    return sum_by_key(checked_quantities(lines), "pid", "value")


def oversized_quantities(lines: DataFrame) -> DataFrame:
    """``(line_id, pid, quantity)``: order lines whose quantity is a plain integer that
    does not fit 64 bits, so that :func:`sum_quantities` refuses them."""
    found = integer_quantities(lines, keep=("line_id",)).where(F.col("value").try_cast("bigint").isNull())
    return found.select("line_id", "pid", F.col("value").alias("quantity"))


def quantity_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(pid, total)``: 64-bit sum of integer quantities per product id,
    known to the catalog or not."""
    return sum_quantities(order_lines(spark, tables_dir, ("line",)))


def orders_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(pid, orders)``: each product id's order lines, sorted by bytes and
    each followed by a TAB. A hot id produces one large value, built whole."""
    keyed, _ = keyed_orders(spark, tables_dir, keep=())
    return concat_by_key(keyed, "pid", "line", out="orders")


# Reference SQL (DuckDB, over the tables registered as views) stating what the
# jobs above return; the tests compare each job with it.
ORDER_PRODUCT_IDS_SQL = f"""
SELECT line_id, f[3] AS pid FROM ({ORDER_FIELDS})
"""

ORDER_COUNT_BY_PRODUCT_SQL = f"""
SELECT f[3] AS pid, CAST(count(*) AS BIGINT) AS n
FROM ({ORDER_FIELDS}) WHERE len(f) >= 3 GROUP BY f[3]
"""

QUANTITY_BY_PRODUCT_SQL = f"""
SELECT f[3] AS pid, CAST(sum(CAST(f[4] AS BIGINT)) AS BIGINT) AS total
FROM ({ORDER_FIELDS})
WHERE len(f) >= 4 AND regexp_matches(f[4], '^-?[0-9]+$')
GROUP BY f[3]
"""

ORDERS_BY_PRODUCT_SQL = f"""
SELECT f[3] AS pid, string_agg(c || chr(9), '' ORDER BY c) AS orders
FROM ({ORDER_FIELDS}) WHERE len(f) >= 3 GROUP BY f[3]
"""
