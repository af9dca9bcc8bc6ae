"""Streamed order counts without re-sent lines: the same for any cut of the stream."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

import pytest

from linecraft.streaming.order_counts import counted_orders, split_resent, start_order_count_stream
from tests.test_streaming import finish, forget_last_commit

DAY = 86_400_000_000


@pytest.mark.parametrize(
    ("moments", "last", "expected"),
    [
        ([5, 5, 6], None, (2, 1, 5)),
        ([30 * DAY], 0, (0, 1, 0)),
        ([30 * DAY + 1], 0, (1, 0, 30 * DAY + 1)),
        # A re-sent line does not prolong the 30 days.
        ([20 * DAY, 40 * DAY, 60 * DAY], 0, (1, 2, 40 * DAY)),
        # Equal lines of one moment that come in two batches.
        ([7], 7, (1, 0, 7)),
    ],
)
def test_split_of_equal_lines(moments, last, expected):
    assert split_resent(moments, last, 30 * DAY) == expected


def test_any_cut_and_a_replayed_batch_give_the_same_counts(spark, tmp_path):
    rng = random.Random(1)
    start = datetime(2021, 3, 1, tzinfo=UTC)
    # Made-up lines over half a year, many of them equal, some at one moment.
    moments = sorted(rng.randrange(180 * 24) for _ in range(300))
    lines = [(f"{rng.randrange(25)},20210301,p{rng.randrange(3)},1", start + timedelta(hours=h)) for h in moments]
    lines += [("short", start + timedelta(days=200)), ("1,20210301,p0,1\r", start + timedelta(days=200))]
    expected: dict[str, list[int]] = {}
    by_text: dict[str, list[int]] = {}
    for line, at in lines:
        by_text.setdefault(line.rstrip("\r"), []).append((at - start) // timedelta(microseconds=1))
    for line, times in by_text.items():
        if line != "short":
            counted, resent, _ = split_resent(times, None, 30 * DAY)
            n = expected.setdefault(line.split(",")[2], [0, 0])
            n[0] += counted
            n[1] += resent
    landing, out, checkpoint = (tmp_path / name for name in ("landing", "out", "checkpoint"))
    schema = "line string, arrived_at timestamp"

    def land(number, part):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(str(landing / f"{number}"))

    run = lambda: finish(start_order_count_stream(spark, f"{landing}/*", schema, str(out), str(checkpoint), buckets=3))
    for number, (first, last) in enumerate([(0, 110), (110, 111), (111, len(lines))]):
        land(number, lines[first:last])
        run()
        if number == 1:
            forget_last_commit(checkpoint)
            run()
    assert {r["pid"]: [r["n"], r["resent"]] for r in counted_orders(spark, str(out)).collect()} == expected
    assert sum(resent for _, resent in expected.values()) > 50
