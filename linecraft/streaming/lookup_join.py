"""Labelling order lines with product names as they arrive.

Order lines land as files in a folder. The product lookup is loaded once
(each product file up to its first blank line), written as an intermediate
table, measured and,
when small enough, broadcast to every micro-batch (a stream-static join; the
stream is never shuffled for it).

Each micro-batch writes its lines in one pass to ``<output>/batch_id=<n>``, with
overwrite: matched lines to ``outcome=matched`` there, short and unmatched ones to
folders of their own. The file source logs the files of each batch in the
checkpoint; after a stop the query resumes from there, and a replayed batch
rewrites the same folder, so every order line appears exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from linecraft.operators.joins import Lookup
from linecraft.operators.records import key_field
from linecraft.session import files_open_at_once
from linecraft.streaming.word_count import ANY_AGE

PRODUCT_ID_FIELD = 2
LABELLED = "line_id long, pid string, name string, line string, outcome string"


def label_batch(orders: DataFrame, lookup: Lookup) -> DataFrame:
    """``(line_id, pid, name, line, outcome)`` for a batch of order lines.

    ``outcome`` is ``matched``, ``unmatched`` or ``short`` (no field 2, so a
    NULL key that matches nothing); ``line`` has one trailing CR removed.
    One pass over the batch.
    """
    keyed = key_field(orders, PRODUCT_ID_FIELD, keep=("line_id",))
    joined = keyed.join(lookup.join_side("pid", "name"), "pid", "left")
    outcome = (
        F.when(F.col("pid").isNull(), "short")
        .when(F.col("name").isNull(), "unmatched")
        .otherwise("matched")
    )
    return joined.select(F.col("line_id").cast("long"), "pid", "name", "line", outcome.alias("outcome"))


def _write_batch(output_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        with files_open_at_once(batch.sparkSession, 3):
            batch.write.mode("overwrite").partitionBy("outcome").parquet(f"{output_dir.rstrip('/')}/batch_id={batch_id}")

    return write


def start_lookup_join_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str,
    lookup: Lookup,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_file_age: str = ANY_AGE,
) -> StreamingQuery:
    """Start labelling Parquet order-line files landing in ``landing_dir``.

    ``schema`` is the landed files' schema (it needs ``line_id`` and
    ``line``). Restarting with the same ``checkpoint_dir`` resumes after the
    last committed batch.

    A file that lands with an older modification time than ``max_file_age`` before the
    newest file seen is skipped. By default no file is.
    """
    reader = spark.readStream.schema(schema).format("parquet").option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    orders = reader.load(landing_dir).select("line_id", "line")
    writer = (
        label_batch(orders, lookup)
        .writeStream.outputMode("append")
        .foreachBatch(_write_batch(output_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def streamed_matched_orders(spark: SparkSession, output_dir: str) -> DataFrame:
    """``(line_id, pid, name, line)``: every matched order line written so far."""
    written = spark.read.schema(LABELLED).parquet(output_dir)
    return written.where(F.col("outcome") == "matched").select("line_id", "pid", "name", "line")


def streamed_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """``(line_id, line, reason)``: every quarantined order line written so far."""
    written = spark.read.schema(LABELLED).parquet(output_dir)
    return written.where(F.col("outcome") != "matched").select("line_id", "line", F.col("outcome").alias("reason"))
