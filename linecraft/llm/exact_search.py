"""Exact nearest neighbours by inner product, with vector-approximation files.

Vectors lie in blocks. Each block is stored once with its approximation: the range
of every dimension is cut into 256 cells, and a vector is its list of cells, one byte
a dimension. A query first scans the cells. What each cell adds to the score stands in
a small lookup table, and the sums bound the query's score with every vector from above
and below. Exact vectors are then read in the order of their bounds, and reading ends
when no unread vector can reach the k-th best score. The query set meets the vectors
block by block; each pair of blocks gives at most k rows a query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.session import write_intermediate
from linecraft.sources.tables import read_table

CELLS = 256


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, block_rows: int = 8192
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best matches of each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    its columns. Components become ``floor(scale * x)`` and the score is their
    exact inner product, for components up to 2^20 after scaling. Ties go to the
    smaller ``vec_id``. Every other id is a candidate; there may be fewer than
    ``k``. Vectors that are null, empty or hold a null or non-finite component
    take no part, and neither do null ids. Rows that repeat an id count once,
    with the smallest vector. Only vectors of equal length are compared.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long"))
    valid = vectors.where(F.col("vec_id").isNotNull() & (F.size(x) > 0) & finite)
    rows = valid.select(F.col("vec_id").cast("long"), is_query.alias("query"), whole.alias("v"))
    rows = rows.groupBy("vec_id").agg(F.min("v").alias("v"), F.max("query").alias("query"))
    blocks = vectors.count() // block_rows + 1
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    placed = rows.select("vec_id", "v", "query", F.size("v").alias("dims"), block)
    schema = "block long, dims int, ids binary, v binary"
    stored = placed.groupBy("block", "dims").applyInArrow(_approximated, f"{schema}, cells binary, edges binary")
    stored = write_intermediate(stored, "vector-cells")
    asked = placed.where("query").withColumn("block", F.pmod("block", F.lit(blocks // 50 + 1)))
    asked = asked.groupBy("block", "dims").applyInArrow(_pack, schema)
    asked = asked.select(
        "dims",
        F.col("ids").alias("query_ids"),
        F.col("v").alias("queries"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                dims = batch["dims"][row].as_py()
                # Views of the batch: exact vectors that no query needs are not touched.
                array = lambda name, kind=np.int64: np.frombuffer(batch[name][row].as_buffer(), kind)
                block = Block(
                    array("ids"), array("v").reshape(-1, dims), array("cells", np.uint8).reshape(dims, -1), array("edges", np.float64).reshape(2, dims)
                )
                found, _ = block.search(array("query_ids"), array("queries").reshape(-1, dims), k)
                yield pa.record_batch(found, names=["query_id", "vec_id", "score"])

    # Each block gets all queries, so these are far larger than Spark estimates from the rows
    # before they are dealt out. A broadcast would gather them all in the driver.
    pairs = stored.join(asked.hint("merge"), ["block", "dims"]).select("dims", "ids", "v", "cells", "edges", "query_ids", "queries")
    best = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _pack(table: pa.Table) -> pa.Table:
    """One row for all vectors of a block."""
    v = table["v"].combine_chunks().flatten().to_numpy()
    return pa.table(
        {"block": table["block"][:1], "dims": table["dims"][:1], "ids": [table["vec_id"].to_numpy().tobytes()], "v": [v.tobytes()]}
    )


def _approximated(table: pa.Table) -> pa.Table:
    """One row for all vectors of a block, with their cells."""
    packed = _pack(table)
    v = np.frombuffer(packed["v"][0].as_buffer(), np.int64).reshape(table.num_rows, -1)
    block = Block.of(table["vec_id"].to_numpy(), v)
    return packed.append_column("cells", [[block.cells.tobytes()]]).append_column("edges", [[block.edges.tobytes()]])


@dataclass
class Block:
    """Vectors, a row each, and their approximation."""

    ids: np.ndarray
    v: np.ndarray
    cells: np.ndarray  # a row per dimension, a byte per vector
    edges: np.ndarray  # the lowest value and the width of a cell, for each dimension

    @classmethod
    def of(cls, ids: np.ndarray, v: np.ndarray) -> Block:
        low = v.min(axis=0).astype(np.float64)
        width = np.maximum(v.max(axis=0) - low, 1) / CELLS
        cells = np.minimum((v - low) / width, CELLS - 1).astype(np.uint8)
        return cls(ids, v, np.ascontiguousarray(cells.T), np.stack((low, width)))

    def bounds(self, q: np.ndarray) -> tuple[np.ndarray, float]:
        """The highest score that each vector can have with ``q``, and how far below
        it the score can lie at most."""
        low, width = self.edges
        adds = q[:, None] * (low[:, None] + (np.arange(CELLS) + 0.5) * width[:, None])
        total = np.zeros(len(self.ids))
        for table, cells in zip(adds, self.cells, strict=True):
            total += table[cells]
        slack = np.abs(q) @ width * 0.5 + 1e-6 * (1 + np.abs(total).max())
        return total + slack, 2 * slack

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[list[np.ndarray], int]:
        """The ``k`` best vectors for each query, as query ids, vector ids and scores,
        and how many exact vectors were read for them."""
        out: list[list] = [[], [], []]
        reads = 0
        for query_id, q in zip(query_ids, queries.astype(np.float64), strict=True):
            bound, spread = self.bounds(q)
            bound[self.ids == query_id] = -np.inf
            # No vector below the k-th best lower bound can be among the k best.
            floor = np.partition(bound, -k)[-k] - spread if len(bound) > k else -np.inf
            near = np.flatnonzero((bound >= floor) & (bound > -np.inf))
            near = near[np.argsort(-bound[near], kind="stable")]
            score, at, step = np.zeros(0), 0, 2 * k
            while at < len(near):
                score = np.concatenate((score, self.v[near[at : at + step]] @ q))
                at, step = at + step, 2 * step
                if at < len(near) and len(score) >= k and np.partition(score, -k)[-k] > bound[near[at]]:
                    break
            read = near[: len(score)]
            reads += len(read)
            best = np.lexsort((self.ids[read], -score))[:k]
            out[0].append(np.full(len(best), query_id))
            out[1].append(self.ids[read[best]])
            out[2].append(score[best].astype(np.int64))
        return [np.concatenate(x).astype(np.int64) for x in out], reads


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches among all embeddings of every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings", ("vec_id", "embedding"))
    return top_k(vectors, F.col("vec_id") % 50 == 0)
