"""Lookup join, grouped join and the two join jobs on small built inputs."""

from __future__ import annotations

import contextlib
import io
from collections import Counter

import pytest

from linecraft.operators.joins import (
    MalformedInputError,
    UnmatchedKeyError,
    cogroup,
    load_lookup_table,
    lookup_join,
    unmatched_keys,
)
from linecraft.operators.records import keyed_lines

# Product and order lines made up for the test.
PRODUCTS = ["p1,apple,10", "p2,pear,20", "p10,plum,30", "p3,apple,40"]
ORDERS = [
    "1001,20190801,p1,2",
    "1002,20190801,p10,1",
    "1003,20190802,p1,5",
    "1004,20190802,p3,1",
]


def product_df(spark, lines, path="catalog/b0/product.txt"):
    return spark.createDataFrame(
        [(i, path, line) for i, line in enumerate(lines)],
        "line_id long, file_path string, line string",
    )


def order_df(spark, lines, path="inbox/w0/orders.txt"):
    return spark.createDataFrame(
        [(1000 + i, path, line) for i, line in enumerate(lines)],
        "line_id long, file_path string, line string",
    )


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def read_text(folder) -> list[str]:
    out = []
    for part in sorted(p for p in folder.iterdir() if p.name.startswith("part-")):
        out.extend(part.read_text(encoding="utf-8").split("\n")[:-1])
    return out


def test_lookup_join_labels_every_order(spark):
    lookup = load_lookup_table(product_df(spark, PRODUCTS))
    keyed, short = keyed_lines(order_df(spark, ORDERS), 2, 3, keep=("line_id",))
    rows = lookup_join(keyed, lookup).select("name", "line").collect()
    assert Counter(tuple(r) for r in rows) == Counter(
        [
            ("apple", ORDERS[0]),
            ("plum", ORDERS[1]),
            ("apple", ORDERS[2]),
            ("apple", ORDERS[3]),
        ]
    )
    assert short.count() == 0


def test_lookup_load_stops_at_first_blank_and_later_line_wins(spark):
    products = ["p1,apple,10", "p1,almond,11", "P5,kiwi", "p6, fig ,1", " \t", "p4,fig,50", ","]
    lookup = load_lookup_table(product_df(spark, products))
    assert sorted(tuple(r) for r in lookup.df.collect()) == [
        ("P5", "kiwi"),
        ("p1", "almond"),
        ("p6", " fig "),
    ]


def test_lookup_load_cut_is_per_file(spark):
    a = product_df(spark, ["p1,a", "", "p2,b"], "catalog/b0/product.txt")
    b = spark.createDataFrame(
        [(10, "catalog/b1/product.txt", "p2,c"), (11, "catalog/b1/product.txt", "p3,d")],
        "line_id long, file_path string, line string",
    )
    lookup = load_lookup_table(a.unionByName(b))
    assert sorted(tuple(r) for r in lookup.df.collect()) == [("p1", "a"), ("p2", "c"), ("p3", "d")]


def test_malformed_kept_product_line_fails_load(spark):
    with pytest.raises(MalformedInputError):
        load_lookup_table(product_df(spark, ["p1,apple", "p2", "", "p3,x"]))


def test_unmatched_keys_counts_each_line(spark):
    orders = ORDERS + ["1005,20190803,p9,1", "1006,20190803,p9,2", "1007,x,,1", "1008,x,P1,1"]
    lookup = load_lookup_table(product_df(spark, PRODUCTS))
    keyed, _ = keyed_lines(order_df(spark, orders), 2, 3)
    got = sorted(tuple(r) for r in unmatched_keys(keyed, lookup).collect())
    assert got == [("", 1), ("P1", 1), ("p9", 2)]
    with pytest.raises(UnmatchedKeyError, match="p9"):
        lookup_join(keyed, lookup, on_missing="fail")
    assert lookup_join(keyed, lookup, on_missing="drop").count() == 4
    assert lookup_join(keyed, lookup, on_missing="keep").count() == 8


def test_lookup_join_broadcasts_and_does_not_shuffle_orders(spark):
    lookup = load_lookup_table(product_df(spark, PRODUCTS))
    assert lookup.table.broadcast
    keyed, _ = keyed_lines(order_df(spark, ORDERS), 2, 3)
    plan = plan_text(lookup_join(keyed, lookup))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan and "Exchange (" not in plan.split("BroadcastExchange")[0]
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_lookup_join_above_the_limit_shuffles_and_agrees(spark):
    small = load_lookup_table(product_df(spark, PRODUCTS))
    large = load_lookup_table(product_df(spark, PRODUCTS), max_bytes=0)
    assert not large.table.broadcast
    orders = ORDERS * 3 + ["1009,x,p404,1"]
    keyed, _ = keyed_lines(order_df(spark, orders), 2, 3, keep=("line_id",))
    joined = lookup_join(keyed, large)
    assert "SortMergeJoin" in plan_text(joined) or "ShuffledHashJoin" in plan_text(joined)
    want = Counter(tuple(r) for r in lookup_join(keyed, small).collect())
    assert Counter(tuple(r) for r in joined.collect()) == want


def test_cogroup_is_full_outer_and_sorted(spark):
    products = spark.createDataFrame(
        [("p1", "apple"), ("p2", "pear"), ("p10", "plum"), ("p3", "apple")], "pid string, name string"
    )
    orders = spark.createDataFrame(
        [("p1", ORDERS[2]), ("p10", ORDERS[1]), ("p1", ORDERS[0]), ("p3", ORDERS[3]), ("p9", "x,y,p9"),
         ("p3", ORDERS[3])],
        "pid string, line string",
    )
    got = {r["pid"]: (r["name"], r["orders"]) for r in cogroup(orders, products).collect()}
    assert got == {
        "p1": ("apple", f"{ORDERS[0]}\t{ORDERS[2]}\t"),
        "p10": ("plum", f"{ORDERS[1]}\t"),
        "p2": ("pear", ""),
        "p3": ("apple", f"{ORDERS[3]}\t{ORDERS[3]}\t"),
        "p9": ("", "x,y,p9\t"),
    }


def write_folder(folder, products, orders):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / "product.txt").write_text("".join(line + "\n" for line in products), encoding="utf-8")
    (folder / "orders.txt").write_text("".join(line + "\n" for line in orders), encoding="utf-8")


BASE_GROUPED = [
    "apple\t1001,20190801,p1,2\t1003,20190802,p1,5\t",
    "plum\t1002,20190801,p10,1\t",
    "pear\t",
    "apple\t1004,20190802,p3,1\t",
]

# Each case: extra product lines, extra order lines, the grouped output
# (None when the job must fail) and the map-join outcome (None for failure,
# otherwise the labelled rows beyond the base four).
EDGE_CASES = {
    "unknown id": ([], ["1005,20190803,p9,1"], BASE_GROUPED + ["\t1005,20190803,p9,1\t"], None),
    "empty id": ([], ["1005,20190803,,1"], ["\t1005,20190803,,1\t"] + BASE_GROUPED, None),
    "duplicate id": (["p1,almond,11"], [], BASE_GROUPED, "almond"),
    "duplicate order": ([], ["1004,20190802,p3,1"], BASE_GROUPED[:3] + [
        "apple\t1004,20190802,p3,1\t1004,20190802,p3,1\t"], ["apple"]),
    "blank product line": (["", "p4,fig,50"], ["1005,20190803,p4,1"],
                           ["\t\t"] + BASE_GROUPED + ["fig\t1005,20190803,p4,1\t"], None),
    "junk after a blank line": (["", ","], [], None, []),
    "product without the prefix": (["P5,kiwi,60"], [], ["\tP5,kiwi,60\t"] + BASE_GROUPED, []),
    "order with the prefix": ([], ["p77,20190803,p9,1"], BASE_GROUPED + ["20190803\t"], None),
    "short order": ([], ["1005,20190803"], None, None),
}
