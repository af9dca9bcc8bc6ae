"""A product id that carries a third of all order lines, with the lookup
above the broadcast limit: the shuffle join splits the hot partition (by
adaptive execution, or by explicit salting) and the result stays whole."""

from __future__ import annotations

import contextlib
import io
import random

from pyspark.sql import functions as F

from linecraft.operators.aggregates import concat_by_key, in_sorted_pieces
from linecraft.operators.joins import cogroup, hot_keys, load_lookup_table, lookup_join
from linecraft.operators.records import keyed_lines
from tests.helpers import session_conf

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
}


def test_hot_product_id_is_split_in_the_shuffle_join(spark):
    n = 200_000
    ids = F.when(F.col("id") % 3 == 0, F.lit("p10")).otherwise(
        F.concat(F.lit("p"), (F.col("id") % 2000).cast("string"))
    )
    # Order lines made up for the test; the hash keeps them from compressing away.
    orders = spark.range(0, n, 1, 16).select(
        F.col("id").alias("line_id"),
        F.concat_ws(",", F.col("id").cast("string"), F.lit("20210301"), ids, F.lit("1"),
                    F.sha2(F.col("id").cast("string"), 256)).alias("line"),
    )
    products = spark.range(0, 2000, 1, 2).select(
        F.col("id").alias("line_id"),
        F.lit("catalog/product.txt").alias("file_path"),
        F.concat(F.lit("p"), F.col("id").cast("string"), F.lit(",name"), F.col("id").cast("string")).alias("line"),
    )
    with session_conf(spark, SKEW_CONF):
        lookup = load_lookup_table(products, max_bytes=0)
        assert not lookup.table.broadcast
        keyed, _ = keyed_lines(orders, 2, 3, keep=("line_id",))
        joined = lookup_join(keyed, lookup).select("line_id", "pid", "name")
        rows = joined.collect()
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            joined.explain()
    assert "SortMergeJoin(skew=true)" in buf.getvalue()
    assert len(rows) == n
    hot = [r for r in rows if r["pid"] == "p10"]
    expected_hot = sum(1 for i in range(n) if i % 3 == 0 or i % 2000 == 10)
    assert len(hot) == expected_hot and all(r["name"] == "name10" for r in hot)
    assert len({r["line_id"] for r in rows}) == n


def test_salted_lookup_join_spreads_a_hot_id_without_adaptive_skew_handling(spark):
    n = 60_000
    ids = F.when(F.col("id") % 3 == 0, F.lit("p10")).otherwise(
        F.concat(F.lit("p"), (F.col("id") % 500).cast("string"))
    )
    # Order and product lines made up for the test.
    orders = spark.range(0, n, 1, 8).select(
        F.col("id").alias("line_id"),
        F.concat_ws(",", F.col("id").cast("string"), F.lit("x"), ids, F.lit("1")).alias("line"),
    )
    products = spark.range(0, 400, 1, 2).select(
        F.col("id").alias("line_id"),
        F.lit("catalog/product.txt").alias("file_path"),
        F.concat(F.lit("p"), F.col("id").cast("string"), F.lit(",name"), F.col("id").cast("string")).alias("line"),
    )
    conf = dict(
        SKEW_CONF,
        **{
            "spark.sql.adaptive.skewJoin.enabled": "false",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )
    with session_conf(spark, conf):
        lookup = load_lookup_table(products, max_bytes=0)
        keyed, _ = keyed_lines(orders, 2, 3, keep=("line_id",))
        assert [r["pid"] for r in hot_keys(keyed, "pid", 0.05).collect()] == ["p10"]
        plain = lookup_join(keyed, lookup)
        salted = lookup_join(keyed, lookup, salt_buckets=8, hot_share=0.05)
        want = sorted(tuple(r) for r in plain.select("line_id", "pid", "name").collect())
        got = sorted(tuple(r) for r in salted.select("line_id", "pid", "name").collect())
        spread = (
            salted.where(F.col("pid") == "p10")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert got == want and len(got) == n
    assert len(spread) > 1


def test_hot_value_is_joined_from_pieces_sorted_in_several_partitions(spark):
    rng = random.Random(3)
    lines = [("hot", f"{rng.randrange(500)},a") for _ in range(900)] + [(f"p{i % 60}", f"{i},b") for i in range(300)]
    rows = spark.createDataFrame([*lines, ("hot", None), (None, "x")], "pid string, line string")
    pieces = in_sorted_pieces(rows, "pid", "line", piece_rows=100)
    hot = pieces.where("piece IS NOT NULL")
    assert {r["pid"] for r in hot.collect()} == {"hot"}
    assert hot.count() >= 9
    assert max(len(r["piece"]["_text"].split("\t")) for r in hot.collect()) <= 101

    plain = {r["pid"]: r["joined"] for r in concat_by_key(rows, "pid", "line").collect()}
    assert plain["hot"] == "".join(f"{line}\t" for line in sorted(x for pid, x in lines if pid == "hot"))
    assert {r["pid"]: r["joined"] for r in concat_by_key(rows, "pid", "line", piece_rows=100).collect()} == plain
    products = spark.createDataFrame([("hot", "tea"), ("p1", "milk"), ("unsold", "salt")], "pid string, name string")
    expected = {tuple(r) for r in cogroup(rows, products).collect()}
    assert {tuple(r) for r in cogroup(rows, products, piece_rows=100).collect()} == expected
    assert ("hot", "tea", plain["hot"]) in expected
