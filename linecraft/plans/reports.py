"""Reports and tables that a data team draws from the raw order text.

Order lines are ``order_no,yyyyMMdd,product_id,quantity[,...]``. Jobs that set lines
aside write them to a table of their own in a new folder under the checkpoint folder,
or under ``target`` where one is given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.functions.lines import field, is_plain_integer, split_fields, strip_cr
from linecraft.operators.records import evaluate_once, take_until_blank
from linecraft.plans.lookup import product_lookup_table, unmatched_product_ids
from linecraft.plans.orders import keyed_orders
from linecraft.plans.words import word_counts_per_file
from linecraft.session import files_open_at_once, scratch_path, write_intermediate
from linecraft.sources.tables import order_lines, product_lines, text_lines

DAY_MICROS = 86_400_000_000


def calendar_date(text: Column) -> Column:
    """The date that eight digits ``yyyyMMdd`` name, null for anything else."""
    parts = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    return F.when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), parts.try_cast("date"))


def split_order_lines(spark: SparkSession, tables_dir: str, *keep: str) -> DataFrame:
    """Order lines as ``line_id``, ``keep``, ``line`` (without a final CR), typed
    ``order_no``, ``order_date``, ``pid`` and ``quantity``. A value that cannot be read
    is null. ``readable`` tells whether number, date and quantity could all be read."""
    lines = order_lines(spark, tables_dir, ("line_id", *keep, "line"))
    clean = strip_cr("line")
    split = evaluate_once(lines, ["line_id", *keep], line=clean, fields=split_fields(clean))
    number, quantity = field("fields", 0), field("fields", 3)
    typed = split.select(
        "line_id",
        *keep,
        "line",
        F.when(number.rlike(r"\A[0-9]+\z"), number.try_cast("bigint")).alias("order_no"),
        calendar_date(field("fields", 1)).alias("order_date"),
        field("fields", 2).alias("pid"),
        F.when(is_plain_integer(quantity), quantity.try_cast("bigint")).alias("quantity"),
    )
    known = [F.col(c).isNotNull() for c in ("order_no", "order_date", "quantity")]
    return typed.withColumn("readable", known[0] & known[1] & known[2])


def order_table(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """``(line_id, order_no, order_date, pid, quantity)``: the order lines as a typed table.

    One pass writes the readable lines and, beside them, the others as they are; both
    replace what an earlier run left in ``target``.
    """
    root = target or scratch_path(spark, "order-table")
    lines = split_order_lines(spark, tables_dir)
    lines = lines.withColumn("line", F.when(~F.col("readable"), F.col("line")))
    with files_open_at_once(spark, 2):
        lines.write.mode("overwrite").partitionBy("readable").parquet(root)
    written = spark.read.schema(lines.schema).parquet(root).where("readable")
    return written.select("line_id", "order_no", "order_date", "pid", "quantity")


def late_orders_by_week(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """``(week, lines, late, undated)`` per week of arrival, by its Monday: all lines,
    those that came more than ``days`` days after their order date, and those without a
    date. Days are UTC, whatever the session's time zone."""
    lines = split_order_lines(spark, tables_dir, "arrived_at")
    arrived = F.floor(F.unix_micros("arrived_at") / DAY_MICROS).cast("int")
    ordered = F.unix_date("order_date")
    monday = F.date_from_unix_date(arrived - F.pmod(arrived + 3, F.lit(7)))
    return lines.groupBy(monday.alias("week")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.coalesce(arrived - ordered > days, F.lit(False))).alias("late"),
        F.count_if(ordered.isNull()).alias("undated"),
    )


def resent_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, first_line_id, same_file, gap_seconds)``: order lines whose exact text
    had arrived before. Texts are reduced to their first copy before the shuffle, so a
    very common line is never gathered in one place."""
    columns = ("line_id", "file_path", "line", "arrived_at")
    lines = order_lines(spark, tables_dir, columns).withColumn("line", strip_cr("line")).where("line <> ''")
    copy = F.struct("arrived_at", "line_id", "file_path")
    firsts = lines.groupBy("line").agg(F.min(copy).alias("first"), F.max("arrived_at").alias("last"))
    firsts = firsts.where("last > first.arrived_at").select("line", "first")
    gap = F.unix_micros("arrived_at") - F.unix_micros("first.arrived_at")
    return lines.join(firsts, "line").where(gap > 0).select(
        "line_id",
        F.col("first.line_id").alias("first_line_id"),
        (F.col("file_path") == F.col("first.file_path")).alias("same_file"),
        F.floor(gap / 1_000_000).alias("gap_seconds"),
    )


def grouped_orders_in_parts(spark: SparkSession, tables_dir: str, part_lines: int = 1000) -> DataFrame:
    """``(pid, part, orders)``: each product's order lines, sorted by bytes, in parts of
    ``part_lines`` lines, each line followed by a TAB.

    Lines are sorted over all partitions, so a product with very many lines spreads over
    several; what earlier partitions hold of a product gives its lines their numbers.
    """
    keyed, _ = keyed_orders(spark, tables_dir)
    spread = keyed.repartitionByRange("pid", "line", "line_id").withColumn("slice", F.spark_partition_id())
    spread = write_intermediate(spread, "sorted-orders")
    before = Window.partitionBy("pid").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = spread.groupBy("pid", "slice").count()
    offsets = counts.select("pid", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("pid", "slice").orderBy("line", "line_id")
    placed = spread.withColumn("at", F.row_number().over(within)).join(offsets, ["pid", "slice"])
    at = F.col("offset") + F.col("at") - 1
    parts = placed.select("pid", F.floor(at / part_lines).alias("part"), "line").groupBy("pid", "part")
    joined = F.array_join(F.array_sort(F.collect_list("line")), "\t")
    return parts.agg(F.concat(joined, F.lit("\t")).alias("orders"))


def order_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_path, lines, labelled, unmatched, short)``: what the lookup join does with
    the lines of each order file."""
    lookup = product_lookup_table(spark, tables_dir)
    lines = order_lines(spark, tables_dir, ("file_path", "line"))
    keyed = lines.select("file_path", field(split_fields(strip_cr("line")), 2).alias("pid"))
    counts = keyed.groupBy("file_path", "pid").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.join(lookup.join_side("pid", "name"), "pid", "left")
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    known, short = F.col("name").isNotNull(), F.col("pid").isNull()
    return counts.groupBy("file_path").agg(
        F.sum("n").alias("lines"),
        total(known).alias("labelled"),
        total(~known & ~short).alias("unmatched"),
        total(short).alias("short"),
    )


def unmatched_id_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(pid, n, candidates, suggestion)``: for each product id that the lookup lacks, the
    one known id that differs only in outer spaces and in the case of A to Z, if there is
    exactly one."""
    plain = F.translate(F.trim("pid"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("plain")
    known = product_lookup_table(spark, tables_dir).df.select("pid", plain).groupBy("plain")
    known = known.agg(F.count(F.lit(1)).alias("candidates"), F.min("pid").alias("only"))
    unmatched = unmatched_product_ids(spark, tables_dir).select("pid", "n", plain)
    return unmatched.join(known, "plain", "left").select(
        "pid", "n", F.coalesce("candidates", F.lit(0).cast("long")).alias("candidates"), F.when(F.col("candidates") == 1, F.col("only")).alias("suggestion")
    )


def monthly_sales(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """``(month, category, lines, revenue)`` at the catalog's prices.

    Order lines that cannot be read or whose product has no usable price are written to
    ``target``, replacing what an earlier run left there.
    """
    fields = split_fields(strip_cr("line"))
    products = take_until_blank(product_lines(spark, tables_dir)).select("line_id", fields.alias("f"))
    last = F.max(F.struct("line_id", field("f", 2).alias("price"), field("f", 3).alias("category")))
    catalog = products.groupBy(field("f", 0).alias("pid")).agg(last.alias("last"))
    price = F.when(F.col("last.price").rlike(r"\A[0-9]{1,9}\.[0-9]{2}\z"), F.col("last.price").try_cast("decimal(11,2)"))
    catalog = catalog.select("pid", price.alias("price"), F.coalesce("last.category", F.lit("")).alias("category"))
    priced = split_order_lines(spark, tables_dir).join(catalog, "pid", "left")
    sold = F.col("readable") & F.col("price").isNotNull()
    aside = priced.where(~sold).select("line_id", "line")
    aside.write.mode("overwrite").parquet(target or scratch_path(spark, "orders-without-price"))
    revenue = F.sum(F.col("quantity").cast("decimal(20,0)") * F.col("price")).cast("decimal(38,2)")
    month = F.trunc("order_date", "month").alias("month")
    return priced.where(sold).groupBy(month, "category").agg(F.count(F.lit(1)).alias("lines"), revenue.alias("revenue"))


def order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(pid, order_no)``: the catalog products that each order contains, each once."""
    known = product_lookup_table(spark, tables_dir).join_side("pid")
    keyed, _ = keyed_orders(spark, tables_dir)
    items = keyed.select(field(split_fields("line"), 0).alias("order_no"), "pid").where("order_no <> ''")
    return write_intermediate(items.join(known, "pid", "left_semi").distinct(), "order-items")


def products_bought_together(spark: SparkSession, tables_dir: str, task_rows: int = 500_000) -> DataFrame:
    """``(pid_a, pid_b, orders, lift)``: pairs of products in one order, the number of such
    orders, and how much more often they meet than by chance.

    The counts behind the lift join the products of orders before these are paired, so that
    pairs are shuffled only once. Orders are dealt to so many tasks that each makes about
    ``task_rows`` rows, however many pairs an order has.
    """
    items = order_items(spark, tables_dir)
    size = F.col("count")
    totals = items.groupBy("order_no").count().agg(F.count(size), F.sum(size * (size + 1) / 2))
    order_count, rows = totals.first()
    tasks = max(spark.sparkContext.defaultParallelism, int(rows or 0) // task_rows + 1)

    # Stored, because a join with an aggregate cannot split the rows of a very common product.
    each = write_intermediate(items.groupBy("pid").agg(F.count(F.lit(1)).alias("n")), "orders-by-product")
    # Only the counts are held in memory, a few for each task; the products of orders need no sort.
    counted = items.join(each.hint("shuffle_hash"), "pid")
    later = Window.partitionBy("order_no").orderBy("pid").rowsBetween(1, Window.unboundedFollowing)
    others = F.collect_list(F.struct(F.col("pid").alias("pid_b"), F.col("n").alias("n_b"))).over(later)
    paired = counted.repartition(tasks, "order_no").select(F.col("pid").alias("pid_a"), F.col("n").alias("n_a"), others.alias("others"))
    pairs = paired.select("pid_a", "n_a", F.inline("others"))
    pairs = pairs.groupBy("pid_a", "pid_b", (F.col("n_a") * F.col("n_b")).alias("n_ab")).agg(F.count(F.lit(1)).alias("orders"))
    return pairs.select("pid_a", "pid_b", "orders", (F.col("orders") * F.lit(float(order_count)) / F.col("n_ab")).alias("lift"))


def word_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_path, word, n, files, weight)``: how characteristic each word is of each text
    file: its count there, times the logarithm of how few files have it."""
    counts = write_intermediate(word_counts_per_file(spark, tables_dir), "file-words")
    total = text_lines(spark, tables_dir, ("file_path",)).distinct().count()
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    weight = F.col("n") * F.log(F.lit(float(total)) / F.col("files"))
    return counts.join(files, "word").select("file_path", "word", "n", "files", weight.alias("weight"))
