"""Order lines per product as they arrive, without counting re-sent lines.

A line is re-sent if the same text was counted earlier, by at most ``keep_days`` days.
The state store remembers each counted text with its time of arrival and forgets it
once the watermark shows that no later line can be a re-sent copy of it, so the state
holds the texts of that period and no more.

Lines must come in order of arrival; they may be late by ``max_delay`` at most. Each
micro-batch writes its counts to ``<output>/batch_id=<n>`` with overwrite, so a batch
that is replayed after a stop replaces its own rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from linecraft.operators.records import key_field
from linecraft.streaming.word_count import ANY_AGE

if TYPE_CHECKING:
    import pandas as pd

PRODUCT_ID_FIELD = 2
DAY_MICROS = 86_400_000_000


def split_resent(moments: list[int], last: int | None, keep: int) -> tuple[int, int, int | None]:
    """``(counted, resent, last)`` for equal lines that arrived at ``moments``.

    ``last`` is when the text was counted last. A line that comes later, by at most
    ``keep``, is re-sent; lines of one moment are all counted or all re-sent.
    """
    counted = 0
    for moment in sorted(moments):
        if last is None or moment <= last or moment - last > keep:
            counted += 1
            last = moment if last is None else max(last, moment)
    return counted, len(moments) - counted, last


def count_new_lines(
    orders: DataFrame, keep_days: int = 30, max_delay: str = "1 hour", buckets: int = 1024
) -> DataFrame:
    """``(pid, n, resent)`` for the lines of the stream ``orders``, which has ``line`` and
    ``arrived_at``, in one or more rows per product. Lines without a product id are left
    out.

    Texts are dealt to ``buckets`` groups by hash, and a group keeps its texts as 128-bit
    hashes with their times, so the cost of a call to Python is shared by many lines. A
    bucket must fit in memory; their number cannot change while a stream goes on.
    """
    keep = keep_days * DAY_MICROS

    def count(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        import numpy as np
        import pandas as pd

        if state.hasTimedOut:
            state.remove()
            return
        known = np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(-1, 3)
        # Texts that no later line can be a re-sent copy of are forgotten.
        known = known[known[:, 2] + keep >= state.getCurrentWatermarkMs() * 1000]
        last = {(a, b): at for a, b, at in known.tolist()}
        counts: dict[str, list[int]] = {}
        lines = pd.concat(batches)
        moments: dict[tuple, list[int]] = {}
        for pid, *text, at in lines[["pid", "hash", "check", "at"]].itertuples(index=False, name=None):
            moments.setdefault((pid, *text), []).append(at)
        for (pid, *text), times in moments.items():
            counted, resent, last[tuple(text)] = split_resent(times, last.get(tuple(text)), keep)
            total = counts.setdefault(pid, [0, 0])
            total[0] += counted
            total[1] += resent
        state.update((np.array([(*text, at) for text, at in last.items()], np.int64).tobytes(),))
        # Nothing is left to remember once lines come that arrived later than this.
        end = (max(last.values()) + keep) // 1000 + 1
        state.setTimeoutTimestamp(max(end, state.getCurrentWatermarkMs() + 1))
        n, resent = zip(*counts.values(), strict=True)
        yield pd.DataFrame({"pid": list(counts), "n": n, "resent": resent})

    lines = key_field(orders, PRODUCT_ID_FIELD, keep=("arrived_at",)).where("pid IS NOT NULL")
    dealt = lines.withWatermark("arrived_at", max_delay).select(
        "pid",
        "arrived_at",
        F.unix_micros("arrived_at").alias("at"),
        F.xxhash64("line").alias("hash"),
        F.xxhash64(F.lit("check"), "line").alias("check"),
        F.pmod(F.xxhash64("line"), F.lit(buckets)).alias("bucket"),
    )
    return dealt.groupBy("bucket").applyInPandasWithState(
        count, "pid string, n long, resent long", "texts binary", "update", GroupStateTimeout.EventTimeTimeout
    )


def start_order_count_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    keep_days: int = 30,
    max_delay: str = "1 hour",
    buckets: int = 1024,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start counting the Parquet order-line files that land in ``landing_dir``.

    ``schema`` is the landed files' schema; it needs ``line`` and ``arrived_at``.
    Restarting with the same ``checkpoint_dir`` resumes after the last committed batch.
    """
    reader = spark.readStream.schema(schema).format("parquet").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    counts = count_new_lines(reader.load(landing_dir), keep_days, max_delay, buckets)

    def write(batch: DataFrame, batch_id: int) -> None:
        summed = batch.groupBy("pid").agg(F.sum("n").alias("n"), F.sum("resent").alias("resent"))
        summed.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def counted_orders(spark: SparkSession, output_dir: str) -> DataFrame:
    """``(pid, n, resent)``: counted and re-sent order lines per product so far."""
    batches = spark.read.parquet(output_dir)
    return batches.groupBy("pid").agg(F.sum("n").alias("n"), F.sum("resent").alias("resent"))
