"""The catalog history and dated prices, against rows written by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from linecraft.plans.catalog_history import (
    apply_catalog,
    catalog_history,
    catalog_products,
    orders_at_dated_prices,
)
from linecraft.sources.tables import product_lines
from tests.tables import write_tables

DAYS = [date(2021, 3, 1), date(2021, 5, 1), date(2021, 7, 1)]
CATALOGS = [
    [("p1", "tea", "1.00"), ("p2", "milk", "2.00"), ("p3", "salt", "3.00")],
    [("p1", "tea", "1.50"), ("p2", "milk", "2.00"), ("p4", "rice", "")],
    [("p1", "tea", "1.50"), ("p3", "salt", "3.00"), ("p2", "oat milk", "2.00")],
]
HISTORY = [
    ("p1", "tea", "1.00", DAYS[0], DAYS[1]),
    ("p1", "tea", "1.50", DAYS[1], None),
    ("p2", "milk", "2.00", DAYS[0], DAYS[2]),
    ("p2", "oat milk", "2.00", DAYS[2], None),
    ("p3", "salt", "3.00", DAYS[0], DAYS[1]),
    ("p3", "salt", "3.00", DAYS[2], None),
    ("p4", "rice", "", DAYS[1], DAYS[2]),
]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def apply(spark, table, at):
    apply_catalog(spark.createDataFrame(CATALOGS[at], "pid string, name string, price string"), DAYS[at], table)


def test_history_of_three_catalogs(spark, tmp_path):
    table = str(tmp_path / "history")
    assert catalog_history(spark, table).collect() == []
    for at in (0, 0, 1, 2, 2):
        apply(spark, table, at)
        valid = [r[:3] for r in rows(catalog_history(spark, table)) if r[3] <= DAYS[at] and r[4] is None]
        assert valid == sorted(CATALOGS[at])
    assert rows(catalog_history(spark, table)) == HISTORY
    with pytest.raises(ValueError, match="older"):
        apply(spark, table, 1)

    nothing = spark.createDataFrame([], "pid string, name string, price string")
    apply_catalog(nothing, date(2021, 9, 1), table)
    assert {r[4] for r in rows(catalog_history(spark, table))} == {DAYS[1], DAYS[2], date(2021, 9, 1)}


def test_orders_take_the_price_of_their_date(spark, tmp_path):
    table = str(tmp_path / "history")
    for at in range(3):
        apply(spark, table, at)
    lines = ["1,20210228,p1,2", "1,20210430,p1,2", "1,20210501,p1,-2\r", "1,20210615,p3,1", "1,20210701,p3,0", "1,20210601,p4,1", "1,x,p1,1", "1,20210601,P1,1"]
    found = rows(orders_at_dated_prices(spark, write_tables(tmp_path, lines), catalog_history(spark, table)))
    cents = lambda text: text and Decimal(text)
    assert [(r[0], r[3], r[4]) for r in found] == [
        (i, cents(price), cents(amount))
        for i, price, amount in [(0, None, None), (1, "1.00", "2.00"), (2, "1.50", "-3.00"), (3, None, None), (4, "3.00", "0.00"), (5, None, None), (7, None, None)]
    ]


def test_products_of_a_catalog(spark, tmp_path):
    folder = write_tables(tmp_path, products=["p1,tea,1.00,x", "p1,green tea\r", "p2", "p3,,2.00", "", "p9,lost,1.00"])
    assert rows(catalog_products(product_lines(spark, folder))) == [(1001, "p1", "green tea", ""), (1003, "p3", "", "2.00")]
