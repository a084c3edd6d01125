"""Hard negatives for contrastive training, found through angles to a few directions.

A positive is one of the rows most like an anchor under the same label, a hard
negative a row of another label whose score lies in a window below a positive's.
Every row is stored with its angles to some reference directions.  The angle
between two rows lies between the difference and the sum of theirs to each
direction; with the rows' lengths that bounds their score.  Only rows whose
bounds reach into a window are scored, in whole numbers, so the answer is exact.

Anchors and rows are dealt into blocks, and each pair of blocks is one task's
work, whatever the labels; the blocks' best are merged per anchor.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.storage import stored
from keelson.llm.vectors import matrix

ANCHOR_BLOCK = 2048
ROW_BLOCK = 8192
DIRECTIONS = 8
FINENESS = 256
_LONGEST = 2.0**31  # products of shorter vectors fit into 64 bits
_AT_ONCE = 64


def whole_vectors(table: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id, label, vector`` with components ``floor(256 * x)``, for rows that can take part.

    Left out are null ids, labels and vectors, vectors with null or non-finite
    components or of another length than most, and those whose scores might not
    fit into 64 bits.
    """
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")).dropna()
    broken = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = rows.where((F.size("vector") > 0) & ~F.exists("vector", broken))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (usual["size"] if usual else 0))
    largest = _LONGEST / FINENESS / max(usual["size"] if usual else 1, 1) ** 0.5
    rows = rows.where(~F.exists("vector", lambda x: F.abs(x) >= largest - 1))
    return rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * FINENESS).cast("int")))


def directions(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors along the given ones that aren't zero, or along the first axis."""
    sizes = np.linalg.norm(vectors, axis=1)
    return vectors[sizes > 0] / sizes[sizes > 0, None] if sizes.any() else np.eye(1, vectors.shape[1])


def _angles(towards: np.ndarray) -> Callable[[pa.Array], pa.Array]:
    def run(vectors: pa.Array) -> pa.Array:
        rows = matrix(vectors)
        sizes = np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)
        angles = np.arccos(np.clip(rows @ towards.T / sizes, -1, 1)) if len(rows) else np.zeros((0, len(towards)))
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * len(towards)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(angles.ravel()))

    return run


def score_bounds(sizes: np.ndarray, angles: np.ndarray, other_sizes: np.ndarray, other_angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each pair of rows, given lengths and angles.

    The cosine of two angles' difference bounds a pair's cosine from above and
    that of their sum from below.  Rounding is allowed for.
    """
    low, high = np.full((len(sizes), len(other_sizes)), -1.0), np.full((len(sizes), len(other_sizes)), 1.0)
    for a, b in zip(angles.T, other_angles.T):
        along, across = np.multiply.outer(np.cos(a), np.cos(b)), np.multiply.outer(np.sin(a), np.sin(b))
        np.maximum(low, along - across, out=low)
        np.minimum(high, along + across, out=high)
    both = np.multiply.outer(sizes, other_sizes)
    return both * (low - 1e-6) - 1, both * (high + 1e-6) + 1


class _Block:
    """Anchors and rows that met in one task, and their scores."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("id")
        asks = table.column("asks").to_numpy()
        self.anchors, self.rows = table.filter(pa.array(asks)), table.filter(pa.array(~asks))
        self.ids = self.rows.column("id").to_numpy()
        kinds = table.column("label").combine_chunks().dictionary_encode().indices.to_numpy()
        self.anchor_labels, self.labels = kinds[asks], kinds[~asks]
        vectors = matrix(table.column("vector"))
        sizes = np.linalg.norm(vectors, axis=1)
        if len(sizes) == 0 or sizes.max() ** 2 >= 2**53:  # not exact as doubles
            vectors = vectors.astype(np.int64)
        self.anchor_vectors, self.vectors = vectors[asks], vectors[~asks]
        self.anchor_sizes, self.sizes = sizes[asks], sizes[~asks]
        angles = matrix(table.column("angles"))
        self.anchor_angles, self.angles = angles[asks], angles[~asks]

    def bounds(self):
        """Each anchor's number with the bounds of its scores with all rows."""
        for first in range(0, self.anchors.num_rows if len(self.ids) else 0, _AT_ONCE):
            part = slice(first, first + _AT_ONCE)
            low, high = score_bounds(self.anchor_sizes[part], self.anchor_angles[part], self.sizes, self.angles)
            yield from ((first + k, low[k], high[k]) for k in range(len(low)))

    def scores(self, anchor: int, rows: np.ndarray) -> np.ndarray:
        return (self.vectors[rows] @ self.anchor_vectors[anchor]).astype(np.int64)


def _best(scores: np.ndarray, many: int) -> np.ndarray:
    """Places of the ``many`` largest scores, the earlier row first among equals."""
    if len(scores) > 4 * many:
        few = np.flatnonzero(scores >= np.partition(scores, len(scores) - many)[len(scores) - many])
        return few[np.argsort(-scores[few], kind="stable")[:many]]
    return np.argsort(-scores, kind="stable")[:many]


def _positives(many: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        block, out = _Block(table), []
        anchor_ids = block.anchors.column("id").to_numpy()
        for anchor, low, high in block.bounds():
            alike = np.flatnonzero((block.labels == block.anchor_labels[anchor]) & (block.ids != anchor_ids[anchor]))
            if len(alike) > many:
                bar = np.partition(low[alike], len(alike) - many)[len(alike) - many]
                alike = alike[high[alike] >= bar]
            scores = block.scores(anchor, alike)
            best = _best(scores, many)
            out.append((np.full(len(best), anchor_ids[anchor]), block.ids[alike[best]], scores[best]))
        return _table(out, ("anchor_id", "positive_id", "positive_score"))

    return run


def _negatives(many: int, low_percent: int, high_percent: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        block, out = _Block(table), []
        anchor_ids, positives = block.anchors.column("id").to_numpy(), block.anchors.column("positives").to_pylist()
        for anchor, low, high in block.bounds():
            windows = [(p["positive_id"], p["positive_score"]) for p in positives[anchor] if p["positive_score"] >= 0]
            if not windows:
                continue
            least = min(score for _, score in windows) * low_percent // 100
            most = max(score for _, score in windows) * high_percent // 100
            others = np.flatnonzero((block.labels != block.anchor_labels[anchor]) & (high >= least) & (low <= most))
            scores = block.scores(anchor, others)
            for positive, score in windows:
                inside = np.flatnonzero((scores >= -(-low_percent * score // 100)) & (scores <= high_percent * score // 100))
                best = inside[_best(scores[inside], many)]
                each = np.full(len(best), 1)
                out.append((each * anchor_ids[anchor], each * positive, block.ids[others[best]], each * score, scores[best]))
        return _table(out, ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"))

    return run


def _table(parts: list[tuple[np.ndarray, ...]], names: tuple[str, ...]) -> pa.Table:
    columns = map(np.concatenate, zip(*parts)) if parts else [np.zeros(0, np.int64) for _ in names]
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})


def _tiles(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int]) -> DataFrame:
    """Every anchor together with every row, in blocks of both; to be grouped by ``a, r``."""
    place = lambda many: F.pmod(F.xxhash64("id"), F.lit(many)).cast("int")
    each = lambda many: F.explode(F.sequence(F.lit(0), F.lit(many - 1)))
    asked = anchors.select("*", F.lit(True).alias("asks"), place(blocks[0]).alias("a"), each(blocks[1]).alias("r"))
    offered = rows.select("*", F.lit(False).alias("asks"), place(blocks[1]).alias("r"), each(blocks[0]).alias("a"))
    return asked.unionByName(offered, allowMissingColumns=True)


def hard_negatives(
    table: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Hard negatives per anchor and positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``is_anchor`` chooses anchors by the column ``id``.  Scores are inner
    products of the vectors in steps of 1/256.  An anchor's positives are the
    ``positives`` best other rows with its label; a positive's negatives the
    ``negatives`` best rows with another label whose score is between the
    ``window``'s percentages of the positive's.  Equal scores go to the smaller
    id.  For rows that take no part see :func:`whole_vectors`.  Repeated rows
    each count, but a repeated id asks once, with its greatest label and vector.
    Rows with an anchor's id are never its positives.
    """
    rows = whole_vectors(table, id_col, vector_col, label_col)
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(DIRECTIONS).toArrow()  # a few rows, for directions only
    towards = directions(matrix(chosen.column("vector")))
    rows = stored(rows.withColumn("angles", F.arrow_udf(_angles(towards), "array<double>")("vector")), "angles")
    one = F.max(F.struct("label", "vector", "angles")).alias("row")
    anchors = rows.where(is_anchor).groupBy("id").agg(one).select("id", "row.*")
    blocks = (1 + anchors.count() // ANCHOR_BLOCK, 1 + rows.count() // ROW_BLOCK)
    best = lambda by, score, other: F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), other))
    found = _tiles(anchors, rows, blocks).groupBy("a", "r").applyInArrow(_positives(positives), "anchor_id long, positive_id long, positive_score long")
    found = found.withColumn("rank", best(["anchor_id"], "positive_score", "positive_id")).where(F.col("rank") <= positives)
    windows = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = stored(anchors.join(windows, "id"), "windows")
    found = _tiles(asking, rows, blocks).groupBy("a", "r").applyInArrow(
        _negatives(negatives, *window), "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    )
    found = found.withColumn("rank", best(["anchor_id", "positive_id"], "negative_score", "negative_id")).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
