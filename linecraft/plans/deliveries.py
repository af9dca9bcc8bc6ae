"""Order lines by the weeks and bursts in which they were ordered and delivered."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.functions.lines import field, split_fields, strip_cr
from linecraft.plans.reports import DAY_MICROS, split_order_lines
from linecraft.plans.sql_fragments import ORDER_FIELDS
from linecraft.session import write_intermediate
from linecraft.sources.tables import order_lines


def monday_of(moment: Column) -> Column:
    """The Monday of the week, in UTC, that a timestamp lies in."""
    day = F.floor(F.unix_micros(moment) / DAY_MICROS).cast("int")
    return F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))


def landing_bursts(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """``(order_no, first_at, last_at, lines)``: runs of an order's lines in which each
    arrives at most ``hours`` hours after the one before.

    Lines of one run are combined before the shuffle, so an order number on very many
    lines is not gathered line by line.
    """
    lines = order_lines(spark, tables_dir, ("line", "arrived_at"))
    lines = lines.select(field(split_fields(strip_cr("line")), 0).alias("order_no"), "arrived_at").where("order_no <> ''")
    burst = F.session_window("arrived_at", f"{hours} hours")
    runs = lines.groupBy("order_no", burst).agg(
        F.min("arrived_at").alias("first_at"), F.max("arrived_at").alias("last_at"), F.count(F.lit(1)).alias("lines")
    )
    return runs.select("order_no", "first_at", "last_at", "lines")


def unusual_weeks(
    spark: SparkSession, tables_dir: str, before: int = 8, times: float = 5.0, least_spread: float = 5.0
) -> DataFrame:
    """``(pid, week, quantity, typical, spread)``: weeks in which a product's ordered
    quantity differs from the median of the ``before`` weeks before it (``typical``) by
    more than ``times`` the larger of ``least_spread`` and their median distance from it
    (``spread``). ``before`` must be even.

    The first ``before`` weeks and the latest one are not judged. Weeks without orders
    count as 0. Only a week with orders, or one of the next ``before`` weeks, can be
    unusual, so each weekly sum is sent to these weeks and no others.
    """
    lines = split_order_lines(spark, tables_dir).where("readable")
    weekly = lines.groupBy("pid", F.trunc("order_date", "week").alias("week")).agg(F.sum("quantity").alias("quantity"))
    ends = lines.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    ends = ends.select(F.date_add(F.trunc("first", "week"), 7 * before).alias("from"), F.trunc("last", "week").alias("to"))
    sent = weekly.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(before))))
    sent = sent.withColumn("week", F.expr("date_add(week, 7 * later)")).join(F.broadcast(ends), F.expr("week >= from AND week < to"))
    judged = sent.groupBy("pid", "week").agg(
        F.coalesce(F.sum(F.when(F.col("later") == 0, F.col("quantity"))), F.lit(0)).alias("quantity"),
        F.collect_list(F.when(F.col("later") > 0, F.col("quantity"))).alias("known"),
    )
    known = F.concat("known", F.array_repeat(F.lit(0).cast("long"), F.lit(before) - F.size("known")))

    def median(values: Column) -> Column:
        ordered = F.sort_array(values)
        return (F.get(ordered, F.lit(before // 2 - 1)) + F.get(ordered, F.lit(before // 2))) / 2

    judged = judged.withColumn("known", known).withColumn("typical", median(F.col("known")).cast("double"))
    judged = judged.withColumn("spread", median(F.transform("known", lambda q: F.abs(q - F.col("typical")))))
    unusual = F.abs(F.col("quantity") - F.col("typical")) > times * F.greatest("spread", F.lit(least_spread))
    return judged.where(unusual).select("pid", "week", "quantity", "typical", "spread")


def orders_by_landing_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, week, order_no, order_date, pid, quantity)``: the readable order lines
    with the Monday of the week they arrived in."""
    lines = split_order_lines(spark, tables_dir, "arrived_at").where("readable")
    return lines.select("line_id", monday_of(F.col("arrived_at")).alias("week"), "order_no", "order_date", "pid", "quantity")


def deliver_weeks(table: str, delivery: int, orders: DataFrame, weeks: DataFrame) -> None:
    """Replace ``weeks`` (column ``week``) of the order table in folder ``table`` by the
    rows of ``orders``; a week without rows becomes empty, other weeks stay as they are.

    Rows go to a new folder first. The delivery counts once its list of weeks is
    written, so a run that stops halfway changes nothing, and running it again with
    the same number gives the same table. Of several deliveries of a week the one with
    the largest number counts.
    """
    run = uuid.uuid4().hex
    weeks = write_intermediate(weeks.select("week").distinct(), "delivered-weeks")
    kept = orders.join(weeks, "week", "left_semi").withColumn("run", F.lit(run))
    kept.write.mode("append").partitionBy("run", "week").parquet(f"{table.rstrip('/')}/rows")
    listed = weeks.select("week", F.lit(delivery).cast("long").alias("delivery"), F.lit(run).alias("run"))
    listed.write.mode("append").parquet(f"{table.rstrip('/')}/weeks")


def delivered_orders(spark: SparkSession, table: str) -> DataFrame:
    """The current rows of an order table kept by :func:`deliver_weeks`. Only the folders
    of current weeks are read: their names, one for each week, are looked up first."""
    weeks = spark.read.parquet(f"{table.rstrip('/')}/weeks")
    current = weeks.groupBy("week").agg(F.max_by("run", F.struct("delivery", "run")).alias("run"))
    columns = "line_id long, order_no long, order_date date, pid string, quantity long, run string, week date"
    rows = spark.read.schema(columns).parquet(f"{table.rstrip('/')}/rows")
    folder = F.concat_ws("/", "run", "week")
    folders = [r[0] for r in current.select(folder).collect()]
    return rows.where(folder.isin(folders)).select("line_id", "week", "order_no", "order_date", "pid", "quantity")


LANDING_BURSTS_SQL = f"""
WITH lines AS (
    SELECT f[1] AS order_no, arrived_at
    FROM ({ORDER_FIELDS}) JOIN order_lines USING (line_id) WHERE len(f) > 0 AND f[1] <> ''
),
starts AS (
    SELECT order_no, arrived_at,
           coalesce(arrived_at - lag(arrived_at) OVER (PARTITION BY order_no ORDER BY arrived_at) > INTERVAL 24 HOUR, true) AS new
    FROM lines
),
runs AS (SELECT *, sum(new::INT) OVER (PARTITION BY order_no ORDER BY arrived_at) AS run FROM starts)
SELECT order_no, min(arrived_at) AS first_at, max(arrived_at) AS last_at, count(*) AS lines
FROM runs GROUP BY order_no, run
"""

# Order lines whose number, date and quantity can be read.
READABLE_ORDERS_SQL = f"""
SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS order_no, TRY_CAST(d AS DATE) AS order_date, f[3] AS pid,
       TRY_CAST(f[4] AS BIGINT) AS quantity
FROM (SELECT *, f[2][1:4] || '-' || f[2][5:6] || '-' || f[2][7:8] AS d FROM ({ORDER_FIELDS}))
WHERE len(f) >= 4 AND regexp_matches(f[1], '^[0-9]+$') AND regexp_matches(f[2], '^[0-9]{{8}}$')
  AND f[2][1:4] <> '0000' AND regexp_matches(f[4], '^-?[0-9]+$')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(d AS DATE) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
"""

UNUSUAL_WEEKS_SQL = f"""
WITH orders AS ({READABLE_ORDERS_SQL}),
weekly AS (SELECT pid, date_trunc('week', order_date)::DATE AS week, sum(quantity) AS quantity FROM orders GROUP BY ALL),
weeks AS (
    SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week FROM weekly
),
filled AS (
    SELECT pid, week, coalesce(quantity, 0)::BIGINT AS quantity
    FROM (SELECT DISTINCT pid FROM weekly) CROSS JOIN weeks LEFT JOIN weekly USING (pid, week)
),
before AS (
    SELECT *, list(quantity) OVER (PARTITION BY pid ORDER BY week ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS known
    FROM filled
),
judged AS (SELECT *, list_median(known)::DOUBLE AS typical FROM before WHERE len(known) = 8 AND week < (SELECT max(week) FROM weeks)),
spread AS (SELECT *, list_median(list_transform(known, lambda q: abs(q - typical)))::DOUBLE AS spread FROM judged)
SELECT pid, week, quantity, typical, spread FROM spread WHERE abs(quantity - typical) > 5 * greatest(spread, 5)
"""
