"""Near-duplicate embeddings by randomly rotated binary codes.

A random rotation followed by taking signs turns a unit vector into a code
that points roughly the same way.  Stored beside it is how much of the vector
the code catches; dividing by that makes the product of a code with another
vector an unbiased estimate of their cosine, and says how far off it may be.
Pairs whose bound stays below the threshold are dropped; the others are
computed again from the original vectors, so no link rests on an estimate.

Codes also choose which pairs meet: vectors that agree in a band of bits share
a bucket.  A pair is counted in the first bucket that it shares, and a bucket
returns one row per member, not per pair.  Large buckets are cut into blocks
that meet two by two.  Equal vectors are compared once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.components import components
from keelson.llm.storage import stored
from keelson.llm.vectors import matrix, usable_vectors

BANDS, BITS = 24, 10
BLOCK = 1024
TASK_ROWS = 20_000
DEVIATIONS = 5.0
_PAIRS = 16_384
_CODED = pa.struct([("bands", pa.list_(pa.int32())), ("code", pa.binary()), ("caught", pa.float64())])


def rotations(size: int, bits: int, seed: int = 7) -> np.ndarray:
    """Random rotations side by side, enough of them for ``bits`` columns."""
    random, out = np.random.default_rng(seed), []
    for _ in range(-(-bits // size)):
        turned, upper = np.linalg.qr(random.standard_normal((size, size)))
        out.append(turned * np.sign(np.diag(upper)))
    return np.hstack(out)


def band_values(unit: np.ndarray, bands: int, bits: int) -> np.ndarray:
    """For each vector, the number that its signs spell in each band."""
    signs = (unit @ rotations(unit.shape[1], bands * bits))[:, : bands * bits] > 0
    return signs.reshape(len(unit), bands, bits) @ (1 << np.arange(bits))


def sign_codes(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors, and how much of each vector its code catches."""
    size = unit.shape[1]
    turned = unit @ rotations(size, size)
    return np.packbits(turned > 0, axis=1), np.maximum(np.abs(turned).sum(axis=1) / np.sqrt(size), 1e-6)


def directions(codes: np.ndarray, size: int) -> np.ndarray:
    """The unit vectors that packed codes stand for, rotated back."""
    signs = np.unpackbits(codes, axis=1, count=size) * 2.0 - 1
    return (signs @ rotations(size, size).T / np.sqrt(size)).astype(np.float32)


def bounded_cosines(pointing: np.ndarray, caught: np.ndarray, two: np.ndarray, deviations: float = DEVIATIONS) -> tuple[np.ndarray, np.ndarray]:
    """Estimates of all cosines between coded and unit vectors, and the bound of each row's error."""
    estimate = (pointing @ two.astype(np.float32).T) / caught[:, None]
    return estimate, deviations * np.sqrt(np.maximum(1 - caught**2, 0)) / caught / np.sqrt(max(two.shape[1] - 1, 1)) + 1e-5


def _coded(bands: int, bits: int):
    def run(vectors: pa.Array) -> pa.Array:
        values = matrix(vectors)
        if not len(values):
            return pa.array([], _CODED)
        unit = values / np.linalg.norm(values, axis=1)[:, None]
        found = pa.array(band_values(unit, bands, bits).astype(np.int32).ravel())
        codes, caught = sign_codes(unit)
        columns = [pa.FixedSizeListArray.from_arrays(found, bands).cast(pa.list_(pa.int32())), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(caught)]
        return pa.StructArray.from_arrays(columns, fields=list(_CODED))

    return run


def _smallest_around(one: np.ndarray, two: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ids on either side of a grid of near pairs, the smallest id reachable over them."""
    most = 2**63 - 1
    while True:
        side = np.minimum(two, np.where(near, one[:, None], most).min(axis=0))
        new = np.minimum(one, np.where(near, side, most).min(axis=1))
        if np.array_equal(new, one):
            return one, side
        one = new


def _near_pairs(one: np.ndarray, two: np.ndarray, maybe: np.ndarray, least: float) -> np.ndarray:
    """Which of the pairs left open have a cosine of at least ``least``, a slice of them at a time."""
    near = np.zeros_like(maybe)
    a, b = np.nonzero(maybe)
    for first in range(0, len(a), _PAIRS):
        i, j = a[first : first + _PAIRS], b[first : first + _PAIRS]
        near[i, j] = np.einsum("ij,ij->i", one[i], two[j]) >= least
    return near


def _links_in_bucket(ids, units, pointing, caught, shared, copies, left, right, band: int, least: float):
    """Rows ``a, b, links`` for members of a bucket that have links across the two sides.

    ``b`` is the smallest id that ``a`` reaches inside the bucket, so these few
    rows connect all that the links connect.  Pairs that met in an earlier band
    were linked there.
    """
    rows, cols = np.flatnonzero(left), np.flatnonzero(right)
    estimate, slack = bounded_cosines(pointing[rows], caught[rows], units[cols])
    maybe = (estimate + slack[:, None] >= least) & (ids[rows][:, None] != ids[cols])
    if left is right:
        maybe = np.triu(maybe | maybe.T)
    if not maybe.any():
        return []
    for k in range(band):
        maybe &= shared[rows, k][:, None] != shared[cols, k]
    near = _near_pairs(units[rows], units[cols], maybe, least)
    if left is right:
        near |= near.T
    top, side = _smallest_around(ids[rows], ids[cols], near)
    out = [(ids[rows], top, near @ copies[cols])]
    if left is not right:
        out.append((ids[cols], side, near.T @ copies[rows]))
    return [tuple(c[near.any(axis=k)] for c in part) for k, part in zip((1, 0), out)]


def _task(least: float):
    def run(table: pa.Table) -> pa.Table:
        columns = {c: table.column(c).to_numpy() for c in ("id", "copies", "caught", "band", "value", "one", "two", "block")}
        vectors, shared = matrix(table.column("vector")), matrix(table.column("bands"))
        codes = np.frombuffer(b"".join(table.column("code").to_pylist()), np.uint8).reshape(len(vectors), -1)
        pointing = directions(codes, vectors.shape[1])
        order = np.lexsort([columns[c] for c in ("id", "two", "one", "value", "band")])
        names = np.column_stack([columns[c] for c in ("band", "value", "one", "two")])[order]
        edges = np.flatnonzero(np.concatenate(([True], (names[1:] != names[:-1]).any(axis=1), [True])))
        out = []
        for first, end in zip(edges[:-1], edges[1:]):
            at, (band, _, one, two) = order[first:end], names[first]
            units = vectors[at] / np.linalg.norm(vectors[at], axis=1)[:, None]
            left = columns["block"][at] == one
            right = left if one == two else ~left
            out += _links_in_bucket(columns["id"][at], units, pointing[at], columns["caught"][at], shared[at], columns["copies"][at], left, right, int(band), least)
        a, b, links = (np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*out)) if out else [np.zeros(0, np.int64)] * 3
        return pa.table({"a": a, "b": b, "links": links.astype(np.int64)})

    return run


def near_embeddings(table: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding", bands: int = BANDS, bits: int = BITS) -> DataFrame:
    """``id, n_links, component`` for every row with an id.

    ``n_links`` counts the other rows found with a cosine of at least ``least``
    and ``component`` is the smallest id reachable over such links.  Vectors
    that can't be compared have no links.  Two vectors miss each other if they
    agree in no band: at a cosine of 0.9 that is 1 pair in 300, at 0.95 less
    than 1 in 10,000.  More bits make smaller buckets for larger tables and
    want more bands.
    """
    usable = usable_vectors(table, id_col, vector_col)
    rows = stored(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    coded = F.arrow_udf(_coded(bands, bits), "bands array<int>, code binary, caught double")
    rows = stored(rows.withColumn("coded", coded("vector")), "codes").select("vector", "id", "copies", "coded.*")

    buckets = rows.select("id", F.posexplode("bands").alias("band", "value"))
    sizes = buckets.groupBy("band", "value").agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    place = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    visits = buckets.join(sizes, ["band", "value"]).withColumn("block", place)
    visits = visits.groupBy("id").agg(F.collect_list(F.struct("band", "value", "blocks", "block")).alias("visits"))
    dealt = rows.join(visits, "id").select("id", "vector", "copies", "bands", "code", "caught", F.inline("visits"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")})
    tasks = 1 + rows.count() * bands // TASK_ROWS
    dealt = dealt.withColumn("task", F.pmod(F.xxhash64("band", "value", "one", "two"), F.lit(tasks)))
    found = stored(dealt.drop("blocks", "other").groupBy("task").applyInArrow(_task(least), "a long, b long, links long"), "vector-links")

    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = rows.join(links, "id", "left").join(components(found), "id", "left")
    groups = groups.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    judged = usable.join(groups, "vector").select("id", "n_links", "component")
    others = table.select(F.col(id_col).cast("long").alias("id")).where("id is not null").join(judged.select("id"), "id", "left_anti")
    return judged.unionByName(others.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component")))


def near_embedding_groups(spark, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9, the smallest id of each kept."""
    found = near_embeddings(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
