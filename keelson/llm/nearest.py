"""Nearest neighbours by a block matrix join on quantised vectors.

Queries and candidates are dealt into blocks, and each pair of blocks is one
small matrix product of 8-bit codes.  What the codes leave out of a vector has
a known length, which bounds the error of each product; only pairs that may
still be among a query's nearest are computed again from the original vectors.
The blocks' best are then merged per query.  The answer is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.vectors import matrix, usable_vectors

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 4096


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, their scales, and the lengths of the coded vectors and of what the codes leave out."""
    scale = np.maximum(np.abs(vectors).max(axis=1), 1e-300) / 127
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    coded = codes * scale[:, None]
    return codes, scale, np.linalg.norm(coded, axis=1), np.linalg.norm(vectors - coded, axis=1)


def _tile(k: int):
    def run(rows: pa.Table) -> pa.Table:
        asks = rows.column("asks").to_numpy()
        ids, vectors = rows.column("id").to_numpy(), matrix(rows.column("vector"))
        order = np.argsort(ids, kind="stable")
        ids, vectors, asks = ids[order], vectors[order], asks[order]
        q_ids, q, c_ids, c = ids[asks], vectors[asks], ids[~asks], vectors[~asks]
        out: list[tuple[np.ndarray, ...]] = []
        if len(q) and len(c):
            (q_code, q_scale, q_size, q_rest), (c_code, c_scale, c_size, c_rest) = quantise(q), quantise(c)
            c_code = c_code.astype(np.float32).T  # sums of products below 2**24 are exact in this type
            for first in range(0, len(q), 256):
                part = slice(first, first + 256)
                score = (q_code[part].astype(np.float32) @ c_code) * q_scale[part, None] * c_scale
                slack = q_size[part, None] * c_rest + q_rest[part, None] * (c_size + c_rest) + 1e-9 * (q_size[part, None] * c_size)
                own = q_ids[part, None] == c_ids
                low = np.where(own, -np.inf, score - slack)
                many = min(k, len(c))
                bar = np.partition(low, len(c) - many, axis=1)[:, len(c) - many]
                for row, maybe in enumerate((score + slack >= bar[:, None]) & ~own):
                    at = np.flatnonzero(maybe)
                    exact = (c[at] * q[first + row]).sum(axis=1)
                    best = np.lexsort((c_ids[at], -exact))[:k]
                    out.append((np.full(len(best), q_ids[first + row]), c_ids[at][best], exact[best]))
        columns = zip(*out) if out else ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)])
        return pa.table(dict(zip(("query_id", "id", "score"), map(np.concatenate, columns))))

    return run


def nearest(table: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row: ``query_id, rank, id, score``.

    Candidates are all usable rows but the query's own; with fewer than ``k``,
    all are returned.  Equal scores go to the smaller id.
    """
    rows = usable_vectors(table, id_col, vector_col)
    queries = rows.where(is_query)
    blocks = lambda frame, size: 1 + (frame.count() - 1) // size if frame else 1
    q_blocks, c_blocks = max(1, blocks(queries, QUERY_BLOCK)), max(1, blocks(rows, CANDIDATE_BLOCK))
    place = lambda many: F.pmod(F.xxhash64("id"), F.lit(many)).cast("int")
    each = lambda many: F.explode(F.sequence(F.lit(0), F.lit(many - 1)))
    asked = queries.select("id", "vector", F.lit(True).alias("asks"), place(q_blocks).alias("q"), each(c_blocks).alias("c"))
    offered = rows.select("id", "vector", F.lit(False).alias("asks"), place(c_blocks).alias("c"), each(q_blocks).alias("q"))
    tiles = asked.unionByName(offered).groupBy("q", "c").applyInArrow(_tile(k), "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return tiles.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    found = nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("id") % 20 == 0)
    return found.withColumnRenamed("id", "vec_id")
