"""Smaller operator behaviours: strict field extraction, positions with ties,
lookup-miss modes, batch labelling, shared-folder helpers and unions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linecraft.operators.aggregates import sorted_position
from linecraft.operators.joins import load_lookup_table, lookup_join, materialize
from linecraft.operators.records import (
    evaluate_once,
    extract_field,
    key_field,
    keyed_lines,
    tokenize,
    union_sources,
)
from linecraft.session import checkpoint_root, scratch_path
from linecraft.streaming.lookup_join import label_batch


def lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")


def test_extract_field_strict_names_the_short_lines(spark):
    df = lines_df(spark, ["1,2,p1", "1,2", "1,2,p3\r"])
    lenient = extract_field(df, 2, out="pid").select("line_id", "pid").collect()
    assert sorted(tuple(r) for r in lenient) == [(0, "p1"), (1, None), (2, "p3")]
    with pytest.raises(ValueError, match="1,2"):
        extract_field(df, 2, out="pid", strict=True)
    ok = extract_field(lines_df(spark, ["a,b,c"]), 2, strict=True)
    assert ok.first()["field"] == "c"


def test_sorted_position_gives_ties_consecutive_positions(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("c",), ("a",)], "k string")
    got = sorted((r["k"], r["pos"]) for r in sorted_position(df, "k", num_partitions=3).collect())
    assert [p for _, p in got] == [0, 1, 2, 3, 4]
    assert [k for k, _ in got] == ["a", "a", "b", "b", "c"]


def test_lookup_join_rejects_unknown_miss_mode(spark):
    products = spark.createDataFrame([(0, "f", "p1,a")], "line_id long, file_path string, line string")
    lookup = load_lookup_table(products)
    keyed = spark.createDataFrame([("p1", "x")], "pid string, line string")
    with pytest.raises(ValueError, match="on_missing"):
        lookup_join(keyed, lookup, on_missing="ignore")


def test_label_batch_marks_every_outcome(spark):
    products = spark.createDataFrame(
        [(0, "f", "p1,apple"), (1, "f", "p3,pear")], "line_id long, file_path string, line string"
    )
    lookup = load_lookup_table(products)
    batch = lines_df(spark, ["1,x,p1,1\r", "2,x,p9,1", "short", "3,x,p2,1", ""])
    got = sorted((r["line_id"], r["name"], r["outcome"], r["line"]) for r in label_batch(batch, lookup).collect())
    assert got == [
        (0, "apple", "matched", "1,x,p1,1"),
        (1, None, "unmatched", "2,x,p9,1"),
        (2, None, "short", "short"),
        (3, None, "unmatched", "3,x,p2,1"),
        (4, None, "short", ""),
    ]


def test_lookup_keeps_empty_names_and_matches_them(spark):
    products = spark.createDataFrame(
        [(0, "f", "p2,,9"), (1, "f", "p3, ")], "line_id long, file_path string, line string"
    )
    lookup = load_lookup_table(products)
    assert sorted(tuple(r) for r in lookup.df.collect()) == [("p2", ""), ("p3", " ")]
    keyed = key_field(lines_df(spark, ["1,x,p2", "1,x,p3"]), 2, keep=("line_id",))
    names = sorted(r["name"] for r in lookup_join(keyed, lookup, on_missing="fail").collect())
    assert names == ["", " "]


def test_materialize_measures_and_decides(spark):
    df = spark.createDataFrame([("ab", 1), ("", 2)], "s string, n long")
    small, _ = materialize(df, max_bytes=1000)
    assert (small.rows, small.bytes, small.broadcast) == (2, 2 * 16 + 2 + 2 * 8, True)
    big, extra = materialize(df, 10, F.sum("n").alias("total"))
    assert not big.broadcast and extra["total"] == 3


def test_shared_folder_helpers(spark):
    root = checkpoint_root(spark)
    assert root and not root.endswith("/")
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root + "/x-")


def test_evaluate_once_keeps_columns_and_adds_derived(spark):
    df = lines_df(spark, ["a b"])
    out = evaluate_once(df, ("line_id",), upper=F.upper("line"), size=F.length("line"))
    assert out.columns == ["line_id", "upper", "size"]
    assert tuple(out.first()) == (0, "A B", 3)


def test_union_sources_tags_rows_and_keeps_duplicates(spark):
    a = lines_df(spark, ["x", "x"])
    b = lines_df(spark, ["x"])
    got = sorted(tuple(r) for r in union_sources({"orders": a, "products": b}).collect())
    assert got == [("orders", 0, "x"), ("orders", 1, "x"), ("products", 0, "x")]


def test_sorted_position_spreads_a_heavily_shared_key(spark):
    df = spark.range(0, 3000, 1, 6).selectExpr("IF(id % 3 = 0, 'hot', CAST(id AS STRING)) AS k", "id")
    ranked = sorted_position(df, "k", num_partitions=6)
    got = sorted((r["pos"], r["k"]) for r in ranked.collect())
    assert [p for p, _ in got] == list(range(3000))
    keys = [k for _, k in got]
    assert keys == sorted(keys, key=lambda s: s.encode("utf-8"))
    per_part = ranked.where("k = 'hot'").groupBy(F.spark_partition_id()).count().collect()
    assert len(per_part) > 1


def test_null_lines_are_short_and_give_no_tokens(spark):
    df = spark.createDataFrame([(0, None), (1, "1,2,p1")], "line_id long, line string")
    keyed, short = keyed_lines(df, 2, 3, keep=("line_id",))
    assert [r["line_id"] for r in keyed.collect()] == [1]
    assert [r["line_id"] for r in short.collect()] == [0]
    assert tokenize(df).where("line_id = 0").count() == 0


def test_materialize_handles_an_empty_table(spark):
    empty = spark.createDataFrame([], "pid string, name string")
    table, _ = materialize(empty)
    assert (table.rows, table.bytes, table.broadcast) == (0, 0, True)
    assert table.df.count() == 0 and table.df.columns == ["pid", "name"]
    products = spark.createDataFrame([], "line_id long, file_path string, line string")
    assert load_lookup_table(products).df.count() == 0
