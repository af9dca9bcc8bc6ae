"""A history of each product's name and price over successive catalogs.

The history is a stored table with one row per product and period. Periods that are
over never change again; only the rows that are still valid are written anew when a
catalog comes. Under the table's folder, ``over/as_of=<date>`` holds the rows that the
catalog of that date ended, ``valid/as_of=<date>`` those valid after it, and
``applied/as_of=<date>`` is written last, so a run that stops halfway does not count.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.functions.lines import field, field_count, split_fields, strip_cr
from linecraft.operators.joins import materialize
from linecraft.operators.records import evaluate_once, take_until_blank
from linecraft.plans.reports import split_order_lines
from linecraft.session import write_intermediate

ROW = "pid string, name string, price string, valid_from date"


def catalog_products(product_lines: DataFrame) -> DataFrame:
    """``(line_id, pid, name, price)``: for each product id the line that its name in the
    lookup comes from; the price is field 2 as text, '' where it is missing."""
    lines = evaluate_once(take_until_blank(product_lines), ("line_id",), f=split_fields(strip_cr("line")))
    line = F.struct("line_id", field("f", 1).alias("name"), F.coalesce(field("f", 2), F.lit("")).alias("price"))
    last = lines.where(field_count("f") >= 2).groupBy(field("f", 0).alias("pid")).agg(F.max_by(line, "line_id").alias("last"))
    return last.select("last.line_id", "pid", "last.name", "last.price")


def last_applied(spark: SparkSession, table: str, before: date | None = None) -> date | None:
    """Date of the newest catalog in the history, of those before ``before`` if given."""
    try:
        applied = spark.read.schema("at date").parquet(f"{table.rstrip('/')}/applied")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    dates = applied if before is None else applied.where(F.col("at") < F.lit(before))
    return dates.agg(F.max("at")).first()[0]


def apply_catalog(catalog: DataFrame, valid_from: date, table: str) -> None:
    """Bring the history in folder ``table`` up to a complete ``catalog`` (``pid``,
    ``name``, ``price``; each pid once) that is valid from ``valid_from``.

    A product that the catalog lacks is withdrawn; one whose name or price differs
    starts a new period. Catalogs must come oldest first. The newest may be applied
    again: it then replaces what it did before.
    """
    spark, root = catalog.sparkSession, table.rstrip("/")
    newest = last_applied(spark, table)
    if newest is not None and valid_from < newest:
        raise ValueError(f"the catalog of {valid_from} is older than that of {newest}")
    earlier = last_applied(spark, table, before=valid_from)
    if earlier is None:
        known = spark.createDataFrame([], ROW)
    else:
        known = spark.read.schema(ROW).parquet(f"{root}/valid/as_of={earlier}")
    known = known.select("pid", F.struct("name", "price", "valid_from").alias("old"))
    listed = catalog.select("pid", F.struct("name", "price").alias("new"))
    same = F.coalesce(F.struct("old.name", "old.price") == F.col("new"), F.lit(False))
    both = write_intermediate(known.join(listed, "pid", "full").withColumn("same", same), "catalog-changes")
    over = both.where("old IS NOT NULL AND NOT same").select("pid", "old.*", F.lit(valid_from).alias("valid_to"))
    since = F.when(F.col("same"), F.col("old.valid_from")).otherwise(F.lit(valid_from))
    valid = both.where("new IS NOT NULL").select("pid", "new.*", since.alias("valid_from"))
    over.write.mode("overwrite").parquet(f"{root}/over/as_of={valid_from}")
    valid.write.mode("overwrite").parquet(f"{root}/valid/as_of={valid_from}")
    applied = spark.range(1).select(F.lit(valid_from).alias("at"))
    applied.write.mode("overwrite").parquet(f"{root}/applied/as_of={valid_from}")


def catalog_history(spark: SparkSession, table: str) -> DataFrame:
    """``(pid, name, price, valid_from, valid_to)`` of the history in folder ``table``.
    A row is valid up to, but not on, ``valid_to``, without end if that is null."""
    newest = last_applied(spark, table)
    if newest is None:
        return spark.createDataFrame([], f"{ROW}, valid_to date")
    root = table.rstrip("/")
    over = spark.read.schema(f"{ROW}, valid_to date, as_of date").parquet(f"{root}/over")
    over = over.where(F.col("as_of") <= F.lit(newest)).drop("as_of")
    valid = spark.read.schema(ROW).parquet(f"{root}/valid/as_of={newest}")
    return over.unionByName(valid.withColumn("valid_to", F.lit(None).cast("date")))


def orders_at_dated_prices(spark: SparkSession, tables_dir: str, history: DataFrame) -> DataFrame:
    """``(line_id, pid, order_date, price, amount)``: readable order lines at the price
    that ``history`` has for the order date.

    Both are null if the product was in no catalog then, or if its price is not an
    amount with two decimals. The history is broadcast if it is small; otherwise the
    shuffle join splits the lines of hot ids.
    """
    price = F.when(F.col("price").rlike(r"\A[0-9]{1,9}\.[0-9]{2}\z"), F.col("price").try_cast("decimal(11,2)"))
    prices, _ = materialize(history.select(F.col("pid").alias("id"), price.alias("price"), "valid_from", "valid_to"))
    orders = split_order_lines(spark, tables_dir).where("readable")
    valid = F.expr("pid = id AND order_date >= valid_from AND (valid_to IS NULL OR order_date < valid_to)")
    amount = (F.col("quantity").cast("decimal(20,0)") * F.col("price")).cast("decimal(38,2)")
    return orders.join(prices.join_side(), valid, "left").select("line_id", "pid", "order_date", "price", amount.alias("amount"))
