"""Reports on the catalog's products: misspelt names and bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.plans.lookup import product_lookup
from linecraft.plans.reports import order_items
from linecraft.plans.sql_fragments import LOOKUP
from linecraft.session import write_intermediate


def misspelt_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(name_a, name_b, products_a, products_b)``: pairs of catalog names that differ by
    one inserted, removed, replaced or swapped character, and how many products have
    each name. Names are compared without outer spaces and with A to Z in lower case."""
    lower = F.translate(F.trim("name"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    names = product_lookup(spark, tables_dir).select(lower.alias("name")).where("name <> ''")
    return one_typo_apart(names.groupBy("name").agg(F.count(F.lit(1)).alias("products")))


def one_typo_apart(names: DataFrame) -> DataFrame:
    """``(name_a, name_b, products_a, products_b)`` for the distinct ``name`` values, with
    their ``products``, that are one typo apart; ``name_a`` is smaller by bytes.

    Every name is indexed by what is left of it without one character. Two names that
    differ in one place meet there, so only such pairs are ever formed:

    * replaced: the same rest, with a character missing at the same place;
    * swapped: the same rest, the one character missing one place later;
    * inserted: the rest of the longer name is the shorter one.

    Rests are kept as 64-bit hashes, and the pairs found are checked letter by letter.
    """
    names = write_intermediate(names.select("name", "products"), "names")
    rest = lambda at: f"concat(substring(name, 1, {at} - 1), substring(name, {at} + 1))"
    hashes = F.expr(f"transform(sequence(1, char_length(name)), i -> struct(i AS at, xxhash64({rest('i')}) AS rest, substring(name, i, 1) AS gone))")
    index = write_intermediate(names.select("name", "products", F.inline(hashes)), "names-without-one-letter")
    left = index.select(F.col("name").alias("x"), F.col("products").alias("x_products"), "rest", "at", "gone")
    right = index.select(F.col("name").alias("y"), F.col("products").alias("y_products"), "rest", "at", "gone")
    columns = ("x", "y", "x_products", "y_products", "at", "kind")
    replaced = left.join(right, ["rest", "at"]).where("x < y").withColumn("kind", F.lit("replaced")).select(*columns)
    swapped = left.join(right.withColumn("at", F.col("at") - 1), ["rest", "at", "gone"]).where("x <> y")
    swapped = swapped.withColumn("kind", F.lit("swapped")).select(*columns)
    whole = names.select(F.col("name").alias("x"), F.col("products").alias("x_products"), F.xxhash64("name").alias("rest"))
    inserted = whole.join(right, "rest").withColumn("kind", F.lit("inserted")).select(*columns)
    without = lambda side, at: f"concat(substring({side}, 1, {at} - 1), substring({side}, {at} + 1))"
    same = (
        f"CASE kind WHEN 'replaced' THEN {without('x', 'at')} = {without('y', 'at')} "
        f"WHEN 'swapped' THEN {without('x', 'at')} = {without('y', '(at + 1)')} ELSE x = {without('y', 'at')} END"
    )
    pairs = replaced.union(swapped).union(inserted).where(same)
    first = F.col("x") < F.col("y")
    return pairs.select(
        F.least("x", "y").alias("name_a"),
        F.greatest("x", "y").alias("name_b"),
        F.when(first, F.col("x_products")).otherwise(F.col("y_products")).alias("products_a"),
        F.when(first, F.col("y_products")).otherwise(F.col("x_products")).alias("products_b"),
    ).distinct()


def product_bundles(spark: SparkSession, tables_dir: str, min_orders: int = 10, min_size: int = 3) -> DataFrame:
    """``(pids, size, orders)``: sets of at least ``min_size`` products that ``min_orders``
    orders or more contain together, their ids joined by commas in byte order."""
    return frequent_sets(order_items(spark, tables_dir), min_orders, min_size).select(
        F.array_join(F.array_sort("pids"), ",").alias("pids"), F.size("pids").alias("size"), "orders"
    )


def frequent_sets(items: DataFrame, min_orders: int, min_size: int) -> DataFrame:
    """``(pids, orders)``: every set of at least ``min_size`` products that ``min_orders``
    orders or more contain, from the distinct ``(order_no, pid)`` rows of ``items``.

    Sets grow by one product at a time. Two sets that differ only in their last product
    make a larger one, and only frequent sets that meet in an order are put together. All
    orders are counted in one shuffle for each size, so no task holds more than its share.
    """
    known = _numbered(items.groupBy("pid").agg(F.count(F.lit(1)).alias("orders")), min_orders)
    known = known.select("set", F.array("pid").alias("pids"), "orders")
    held = items.join(known.select("set", F.col("pids")[0].alias("pid")), "pid").groupBy("order_no")
    size, found = 1, known
    while True:
        # Each row holds the sets of one order that share all but their last product. Rows
        # with fewer sets than this can't grow to a set of min_size.
        least = max(2, min_size - size + 1)
        siblings = held.agg(F.sort_array(F.collect_list("set")).alias("sets")).where(F.size("sets") >= least)
        siblings = write_intermediate(siblings.select(F.monotonically_increasing_id().alias("row"), "sets"), "sibling-sets")
        first = siblings.select("row", "sets", F.posexplode("sets").alias("at", "a"))
        pairs = first.select("row", "a", F.explode(F.slice("sets", F.col("at") + 2, F.size("sets"))).alias("b"))
        larger = _numbered(pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders")), min_orders)
        if larger.isEmpty():
            return found.where(F.size("pids") >= min_size).select("pids", "orders")
        last = known.select(F.col("set").alias("b"), F.element_at("pids", -1).alias("last"))
        pids = F.concat("pids", F.array("last")).alias("pids")
        whole = larger.join(known.select(F.col("set").alias("a"), "pids"), "a").join(last, "b")
        known = write_intermediate(whole.select("set", pids, "orders"), "frequent-sets")
        found = found.union(known) if size >= min_size else known
        size += 1
        held = pairs.join(larger.select("a", "b", "set"), ["a", "b"]).groupBy("row", "a")


def _numbered(counts: DataFrame, min_orders: int) -> DataFrame:
    """The ``counts`` of ``min_orders`` or more with a number ``set``. Rare ones come first:
    sets that begin with them are the fewest to grow."""
    frequent = counts.where(F.col("orders") >= min_orders).orderBy("orders", *[c for c in counts.columns if c != "orders"])
    return write_intermediate(frequent.withColumn("set", F.monotonically_increasing_id()), "numbered-sets")


MISSPELT_PRODUCT_NAMES_SQL = f"""
WITH names AS (
    SELECT translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name, count(*) AS products
    FROM ({LOOKUP}) GROUP BY 1
),
letters AS (SELECT name, products, unnest(range(1, length(name) + 1)) AS i FROM names WHERE name <> ''),
rests AS (SELECT *, name[:i - 1] || name[i + 1:] AS rest, name[i] AS gone FROM letters),
pairs AS (
    SELECT a.name AS x, b.name AS y FROM rests a JOIN rests b ON a.rest = b.rest AND a.i = b.i AND a.name <> b.name
    UNION
    SELECT a.name, b.name FROM rests a JOIN rests b ON a.rest = b.rest AND a.i + 1 = b.i AND a.gone = b.gone AND a.name <> b.name
    UNION
    SELECT a.name, b.name FROM names a JOIN rests b ON a.name = b.rest WHERE a.name <> ''
)
SELECT DISTINCT a.name AS name_a, b.name AS name_b, a.products AS products_a, b.products AS products_b
FROM pairs JOIN names a ON a.name = least(x, y) JOIN names b ON b.name = greatest(x, y)
"""
