"""Bursts, unusual weeks and reloads of order lines, against rows written by hand."""

from __future__ import annotations

import os
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from linecraft.plans import deliveries
from tests.helpers import diff, duckdb_rows, spark_rows
from tests.tables import write_tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def at(text):
    """Microseconds since 1970 of a moment in UTC."""
    return (datetime.fromisoformat(text).replace(tzinfo=UTC) - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def bursts(spark, folder):
    """The bursts with their moments as numbers, whatever the session's time zone."""
    return deliveries.landing_bursts(spark, folder).selectExpr("order_no", "unix_micros(first_at)", "unix_micros(last_at)", "lines")


def test_bursts(spark, tmp_path):
    # Made-up arrivals: a day apart, a microsecond more, and one moment twice.
    lines = [
        ("1,20210301,p1,1", "2021-03-01T10:00:00"), ("1", "2021-03-02T10:00:00"), ("1,x\r", "2021-03-03T10:00:00.000001"),
        ("2,a", "2021-03-01T00:00:00"), ("2,a", "2021-03-01T00:00:00"), (",a", "2021-03-01T00:00:00"), ("", "2021-03-01T00:00:00"), (",,", "2021-03-01T00:00:00"),
    ]
    assert rows(bursts(spark, write_tables(tmp_path, lines))) == [
        ("1", at("2021-03-01T10:00:00"), at("2021-03-02T10:00:00"), 2),
        ("1", at("2021-03-03T10:00:00.000001"), at("2021-03-03T10:00:00.000001"), 1),
        ("2", at("2021-03-01T00:00:00"), at("2021-03-01T00:00:00"), 2),
    ]


def test_unusual_weeks(spark, tmp_path):
    mondays = [date.fromordinal(date(2021, 3, 1).toordinal() + 7 * k) for k in range(12)]
    lines = [f"1,{d:%Y%m%d},steady,30" for k, d in enumerate(mondays) if k != 9]
    lines += [f"1,{mondays[0]:%Y%m%d},early,900", f"1,{mondays[10]:%Y%m%d},late,26", f"1,{mondays[11]:%Y%m%d},last,900", f"1,{mondays[8]:%Y%m%d},small,25"]
    found = deliveries.unusual_weeks(spark, write_tables(tmp_path, lines))
    assert rows(found) == [("late", mondays[10], 26, 0.0, 0.0), ("steady", mondays[9], 0, 30.0, 0.0)]


def test_reloaded_weeks(spark, tmp_path):
    table = str(tmp_path / "table")
    schema = "line_id long, week date, order_no long, order_date date, pid string, quantity long"
    row = lambda i, day, n: (i, date(2021, 3, day), i, date(2021, 3, day), "p1", n)
    deliver = lambda number, rows, days: deliveries.deliver_weeks(
        table, number, spark.createDataFrame(rows, schema), spark.createDataFrame([(date(2021, 3, d),) for d in days], "week date")
    )
    deliver(1, [row(1, 1, 1), row(2, 8, 1), row(3, 15, 1)], [1, 8, 15])
    again = ([row(1, 1, 7), row(9, 1, 7), row(8, 8, 7)], [1, 15])
    for _ in range(2):
        deliver(2, *again)
        assert [r[:2] + r[5:] for r in rows(deliveries.delivered_orders(spark, table))] == [(1, date(2021, 3, 1), 7), (2, date(2021, 3, 8), 1), (9, date(2021, 3, 1), 7)]
    deliver(1, [row(4, 1, 1)], [1])
    assert deliveries.delivered_orders(spark, table).count() == 3


ORDER_COLUMNS = "line_id long, week date, order_no long, order_date date, pid string, quantity long"


def test_replaced_weeks_are_not_read_again(spark, tmp_path):
    table, first, second = str(tmp_path / "orders"), date(2021, 3, 1), date(2021, 3, 8)
    made = [(1, first, 1, first, "p1", 1), (2, second, 1, first, "p1", 1), (3, second, None, None, None, None), (4, None, 1, first, "p1", 1)]
    orders = spark.createDataFrame(made, ORDER_COLUMNS)
    weeks = spark.createDataFrame([(first,), (second,), (second,), (None,)], "week date")
    deliveries.deliver_weeks(table, 1, orders, weeks)
    replaced = list((tmp_path / "orders" / "rows").glob(f"run=*/week={first}/*.parquet"))
    deliveries.deliver_weeks(table, 2, orders.where("line_id > 1"), weeks.where("week = '2021-03-01'"))
    assert replaced
    for file in replaced:
        file.write_bytes(b"not a table: made up for this test")
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    assert rows(deliveries.delivered_orders(spark, table)) == made[1:3]


def test_delivered_weeks_are_computed_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def monday(number):
        computed.add(1)
        return date(2021, 3, number)

    orders = spark.createDataFrame([(1, date(2021, 3, 1), 1, date(2021, 3, 1), "p1", 1)], ORDER_COLUMNS)
    weeks = spark.createDataFrame([(1,), (8,)], "number int").select(F.udf(monday, "date")("number").alias("week"))
    deliveries.deliver_weeks(str(tmp_path), 1, orders, weeks)
    assert computed.value == 2
    assert deliveries.delivered_orders(spark, str(tmp_path)).count() == 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [(bursts, f"SELECT order_no, epoch_us(first_at), epoch_us(last_at), lines FROM ({deliveries.LANDING_BURSTS_SQL})"), (deliveries.unusual_weeks, deliveries.UNUSUAL_WEEKS_SQL)],
    ids=["bursts", "unusual-weeks"],
)
def test_job_equals_reference_sql(spark, job, sql, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got, want = spark_rows(job(spark, tables_dir)), duckdb_rows(tables_dir, sql)
    assert sum(want.values()) > 0
    assert got == want, diff(got, want)
