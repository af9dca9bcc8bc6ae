"""Streaming word count and lookup join: exactly-once results across a
stop, a replayed batch and a restart."""

from __future__ import annotations

import os

from linecraft.operators.joins import load_lookup_table
from linecraft.streaming.lookup_join import (
    _write_batch,
    start_lookup_join_stream,
    streamed_matched_orders,
    streamed_quarantine,
)
from tests.helpers import session_conf

# Text lines made up for the test.
TEXT_FILES = {
    "a.txt": ["hello world", "hello  spark", ""],
    "b.txt": ["   ", "world  ", "a\tb a"],
    "c.txt": ["café café", "hello\r"],
}


def land(folder, name, lines, mtime):
    folder.mkdir(parents=True, exist_ok=True)
    hidden = folder / f".{name}.tmp"
    hidden.write_text("".join(line + "\n" for line in lines), encoding="utf-8")
    os.utime(hidden, (mtime, mtime))
    os.replace(hidden, folder / name)


def finish(query):
    assert query.awaitTermination(300)
    assert query.exception() is None


def forget_last_commit(checkpoint):
    """Drop the newest batch commit, as if the run had died after writing
    that batch's output but before recording it."""
    commits = checkpoint / "commits"
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    (commits / str(last)).unlink()
    checksum = commits / f".{last}.crc"
    if checksum.exists():
        checksum.unlink()
    return last


def test_lookup_join_stream_writes_a_batch_in_one_pass(spark, tmp_path):
    rows = [(1, "p1", "apple", "1,x,p1,1", "matched"), (2, "p2", None, "1,x,p2,1", "unmatched"), (3, None, None, None, "short")]
    batch = spark.createDataFrame(rows, "line_id long, pid string, name string, line string, outcome string")
    context = spark.sparkContext
    context.setJobGroup("one-pass", "write a batch")
    try:
        _write_batch(str(tmp_path))(batch, 0)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(context.statusTracker().getJobIdsForGroup("one-pass")) == 1
    _write_batch(str(tmp_path))(batch.where("false"), 1)
    assert [tuple(r) for r in streamed_matched_orders(spark, str(tmp_path)).collect()] == [rows[0][:4]]
    rest = sorted(tuple(r) for r in streamed_quarantine(spark, str(tmp_path)).collect())
    assert rest == [(2, "1,x,p2,1", "unmatched"), (3, None, "short")]
    _write_batch(str(tmp_path))(batch.where("line_id = 2"), 0)
    assert streamed_matched_orders(spark, str(tmp_path)).collect() == []


def test_lookup_join_stream_survives_replay_and_restart(spark, tmp_path):
    products = spark.createDataFrame(
        [(0, "cat/product.txt", "p1,apple"), (1, "cat/product.txt", "p2,pear"),
         (2, "cat/product.txt", ""), (3, "cat/product.txt", "p3,lost")],
        "line_id long, file_path string, line string",
    )
    lookup = load_lookup_table(products)
    batches = [
        [(10, "1,x,p1,1"), (11, "1,x,p2,1\r"), (12, "short")],
        [(20, "2,x,p3,1"), (21, "2,x,p1,2"), (22, "")],
        [(30, "3,x,P1,1"), (31, "3,x,p2,5")],
    ]
    landing, out, ckpt = tmp_path / "landing", tmp_path / "out", tmp_path / "ckpt"
    schema = "line_id long, line string"
    landing.mkdir()

    def land_batch(i):
        df = spark.createDataFrame(batches[i], schema).coalesce(1)
        staged = tmp_path / f"staged{i}"
        df.write.parquet(str(staged))
        part = next(p for p in staged.iterdir() if p.name.endswith(".parquet"))
        os.utime(part, (2_000 + i, 2_000 + i))
        os.replace(part, landing / f"orders-{i}.parquet")

    land_batch(0)
    land_batch(1)
    finish(start_lookup_join_stream(spark, str(landing), schema, lookup, str(out), str(ckpt), 1))
    forget_last_commit(ckpt)
    land_batch(2)
    finish(start_lookup_join_stream(spark, str(landing), schema, lookup, str(out), str(ckpt), 1))
    matched = sorted(tuple(r) for r in streamed_matched_orders(spark, str(out)).collect())
    assert matched == [
        (10, "p1", "apple", "1,x,p1,1"),
        (11, "p2", "pear", "1,x,p2,1"),
        (21, "p1", "apple", "2,x,p1,2"),
        (31, "p2", "pear", "3,x,p2,5"),
    ]
    quarantine = sorted(tuple(r) for r in streamed_quarantine(spark, str(out)).collect())
    assert quarantine == [
        (12, "short", "short"),
        (20, "2,x,p3,1", "unmatched"),
        (22, "", "short"),
        (30, "3,x,P1,1", "unmatched"),
    ]


def test_lookup_join_stream_with_a_lookup_above_the_broadcast_limit(spark, tmp_path):
    # Product and order lines made up for the test.
    products = spark.createDataFrame(
        [(0, "f", "p1,apple"), (1, "f", "p2,pear")], "line_id long, file_path string, line string"
    )
    no_broadcast = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    with session_conf(spark, no_broadcast):
        lookup = load_lookup_table(products, max_bytes=0)
        assert not lookup.table.broadcast
        landing = tmp_path / "landing"
        spark.createDataFrame(
            [(1, "1,x,p1,1"), (2, "2,x,p9,1"), (3, "short")], "line_id long, line string"
        ).coalesce(1).write.parquet(str(landing))
        out, ckpt = tmp_path / "out", tmp_path / "ckpt"
        finish(start_lookup_join_stream(spark, str(landing), "line_id long, line string", lookup,
                                        str(out), str(ckpt)))
    assert sorted(tuple(r) for r in streamed_matched_orders(spark, str(out)).collect()) == [
        (1, "p1", "apple", "1,x,p1,1")
    ]
    assert sorted(tuple(r) for r in streamed_quarantine(spark, str(out)).collect()) == [
        (2, "2,x,p9,1", "unmatched"),
        (3, "short", "short"),
    ]
