"""Jobs over the line tables against rows written by hand."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

import pytest

from linecraft.plans import lookup, orders, reports
from tests.helpers import session_conf
from tests.tables import write_tables

ORDERS = ["1,20210301,p1,2", "1,20210301,p2,3\r", "2,20210302,p1,-1", "3,20210303,P1,4", "4,20210304, p2,1", "5,20210230,p9,1", "6", "", "7,20210305,p2,2.0"]
PRODUCTS = ["p1,apple,1.50,fruit", "p2,pear,2.00", "p1,green apple,2.50,fruit", "P5,", "", "p7,lost,1.00", "# rows"]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_lookup_reports(spark, tmp_path):
    folder = write_tables(tmp_path, ORDERS, ["p1,a", "p1,b", "p2,c", " \t", "p3,d", "# rows", "P4,e", ""])
    assert rows(lookup.lookup_cutoff_report(spark, folder)) == [
        (1004, "product_lines/a.txt", "p3,d"), (1006, "product_lines/a.txt", "P4,e"),
    ]
    assert rows(lookup.duplicate_product_ids(spark, folder)) == [("p1", 2, "b", "a")]


def test_oversized_quantity_names_its_line(spark, tmp_path):
    folder = write_tables(tmp_path, [*ORDERS, "8,20210305,p1,99999999999999999999"])
    with pytest.raises(Exception, match="8,20210305,p1,99999999999999999999"):
        orders.quantity_by_product(spark, folder).collect()


def test_order_table(spark, tmp_path):
    folder = write_tables(tmp_path, [*ORDERS, "99999999999999999999,20210301,p1,1", "8,00000101,p1,1"])
    target = str(tmp_path / "typed")
    for _ in range(2):
        table = rows(reports.order_table(spark, folder, target))
    assert [r[0] for r in table] == [0, 1, 2, 3, 4]
    assert table[1] == (1, 1, date(2021, 3, 1), "p2", 3)
    assert spark.read.parquet(target).where("not readable").count() == 6


def test_late_and_resent_lines(spark, tmp_path):
    # Made-up arrivals: exactly seven days, more than seven, and a Sunday's last moment.
    lines = [
        ("1,20210301,p1,1", "2021-03-08T23:59:59"), ("2,20210301,p1,1", "2021-03-09T00:00:00"),
        ("x", "2021-03-14T23:59:59"), ("1,20210301,p1,1\r", "2021-03-15T00:00:00.5", "other/orders.txt"),
        ("2,20210301,p1,1", "2021-03-09T00:00:00"), ("", "2021-03-15T00:00:00"), ("", "2021-03-16T00:00:00"),
    ]
    folder = write_tables(tmp_path, lines)
    expected = [(date(2021, 3, 15), 3, 1, 2), (date(2021, 3, 8), 4, 2, 1)]
    assert rows(reports.late_orders_by_week(spark, folder)) == expected
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert rows(reports.late_orders_by_week(spark, folder)) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows(reports.resent_orders(spark, folder)) == [(3, 0, False, 6 * 86400 + 1)]


def test_parts_join_to_the_whole(spark, tmp_path):
    lines = [f"{i % 37},20210301,{'hot' if i % 3 else 'p' + str(i % 5)},1" for i in range(400)]
    folder = write_tables(tmp_path, lines)
    parts = rows(reports.grouped_orders_in_parts(spark, folder, part_lines=10))
    joined: dict[str, str] = {}
    for pid, part, text in sorted(parts):
        assert text.count("\t") == 10 or (pid, part + 1) not in {p[:2] for p in parts}
        joined[pid] = joined.get(pid, "") + text
    assert joined == dict(rows(orders.orders_by_product(spark, folder)))


def test_audit_and_repairs(spark, tmp_path):
    folder = write_tables(tmp_path, [*ORDERS, ("1,2,p1", None, "z/x.txt")], ["p1,apple", "p2,pear", "P2,plum"])
    assert rows(reports.order_file_audit(spark, folder)) == [("inbox/2021-03-01/b/orders.txt", 9, 4, 3, 2), ("z/x.txt", 1, 1, 0, 0)]
    assert rows(reports.unmatched_id_repairs(spark, folder)) == [(" p2", 1, 2, None), ("P1", 1, 1, "p1"), ("p9", 1, 0, None)]


def test_monthly_sales(spark, tmp_path):
    folder = write_tables(tmp_path, [*ORDERS, "9,20210401,p1,2"], PRODUCTS)
    target = str(tmp_path / "aside")
    assert rows(reports.monthly_sales(spark, folder, target)) == [
        (date(2021, 3, 1), "", 1, Decimal("6.00")), (date(2021, 3, 1), "fruit", 2, Decimal("2.50")), (date(2021, 4, 1), "fruit", 1, Decimal("5.00")),
    ]
    assert spark.read.parquet(target).count() == 6


def test_bought_together(spark, tmp_path):
    lines = ["1,x,p1", "1,x,p2", "1,x,p2", "2,x,p2", "2,x,p1", "3,x,p3", "3,x,p9", ",x,p1", ",x,p3"]
    folder = write_tables(tmp_path, lines, ["p1,a", "p2,b", "p3,c"])
    assert rows(reports.products_bought_together(spark, folder)) == [("p1", "p2", 2, 1.5)]


def test_bought_together_by_many_tasks(spark, tmp_path):
    # Order n has the products 0 to n, the first of them twice; the rest are odd lines.
    lines = [f"{n},x,p{i}" for n in range(7) for i in (0, *range(n + 1))]
    folder = write_tables(tmp_path, [*lines, (None,), "", "8", ",x,p1", "8,x,", "8,x,q1"], [f"p{i},a" for i in range(7)])
    expected = [(f"p{a}", f"p{b}", 7 - b, (7 - b) * 7.0 / ((7 - a) * (7 - b))) for a in range(7) for b in range(a + 1, 7)]
    assert rows(reports.products_bought_together(spark, folder, task_rows=3)) == expected
    assert rows(reports.products_bought_together(spark, write_tables(tmp_path))) == []


def test_bought_together_shuffles_pairs_once(spark, tmp_path):
    folder = write_tables(tmp_path, ["1,x,p1", "1,x,p2"], ["p1,a", "p2,b"])
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = reports.products_bought_together(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Generate")[0].count("Exchange") == 1


def test_word_weights(spark, tmp_path):
    folder = write_tables(tmp_path, texts=[("a b a", "x"), ("a", "y"), ("   ", "z")])
    weights = {r[:4]: r[4] for r in rows(reports.word_weights(spark, folder))}
    expected = {("x", "a", 2, 2): 2 * math.log(1.5), ("x", "b", 1, 1): math.log(3), ("y", "a", 1, 2): math.log(1.5)}
    assert weights == pytest.approx(expected)
