"""Near-duplicate documents by MinHash, confirmed on full shingle sets.

One hash per shingle fills all bins of a sketch (one permutation); empty bins
copy a full bin chosen by a fixed order of trials, the same for every document.
Bands of bins name buckets.  Each bucket links its members to one of them, so
it costs as many candidate links as it has members, and the links' components
hold every pair that shares a bucket.

Inside such a component every document is compared with its centre, the member
that shares the most buckets.  Only documents that aren't near the centre are
compared further, in blocks, with the members that share one of their rarest
shingles, so no link is lost to the star shape, a large group of copies stays
linear, and documents with a common template aren't compared pair by pair.  Documents with equal shingle sets are
sketched and compared once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.components import components
from keelson.llm.storage import stored
from keelson.llm.words import frugal, mix, runs_of_words, slices, split_words

BANDS, BINS = 20, 6
BLOCK = 256
_COLUMNS = 4096


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words.

    A shorter text is one shingle; one without words has none.
    """
    words = split_words(texts, lower=True)
    runs = runs_of_words(words.hashes, size)
    for first, end in zip(words.rows[:-1].tolist(), words.rows[1:].tolist()):
        if end - first >= size:
            yield np.unique(runs[first : end - size + 1])
        elif end > first:
            yield runs_of_words(words.hashes[first:end], end - first, seed=2 + end - first)
        else:
            yield np.zeros(0, dtype=np.uint64)


def _trials(bins: int) -> np.ndarray:
    """For each bin, the order in which an empty one tries the others."""
    keys = mix(np.arange(bins * bins, dtype=np.uint64) + np.uint64(77)).reshape(bins, bins)
    return np.argsort(keys, axis=1)


def band_keys(shingles: np.ndarray, bands: int, bins: int, trials: np.ndarray) -> np.ndarray:
    """One bucket name per band of a non-empty shingle set."""
    many = bands * bins
    place = ((shingles >> np.uint64(32)) * np.uint64(many) >> np.uint64(32)).astype(np.int64)
    heads = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    sketch, full = np.zeros(many, dtype=np.uint64), np.zeros(many, dtype=bool)
    sketch[place[heads]], full[place[heads]] = shingles[heads], True
    empty = np.flatnonzero(~full)
    if len(empty):
        tried = trials[empty]
        sketch[empty] = sketch[tried[np.arange(len(empty)), full[tried].argmax(axis=1)]]
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in sketch.reshape(bands, bins).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _sketch(size: int, bands: int, bins: int):
    trials = _trials(bands * bins)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                counts, digests, keys = [], [], []
                for shingles in shingle_sets(part.column("text"), size):
                    counts.append(len(shingles))
                    digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                    keys.append(band_keys(shingles, bands, bins, trials) if len(shingles) else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                    names=["id", "n_shingles", "whole", "bands"],
                )

    return run


def _near(shared, one, two, percent: int):
    """Whether sets of sizes ``one`` and ``two`` share enough; for arrays and for columns."""
    return 100 * shared >= percent * (one + two - shared)


def _with_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                sets = list(shingle_sets(part.column("text"), size))
                offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("cluster"), column], names=["id", "cluster", "shingles"])

    return run


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of each left with each right set."""
    both = [*left, *right]
    values, place = np.unique(np.concatenate(both), return_inverse=True)
    owner = np.repeat(np.arange(len(both)), [len(s) for s in both])
    often = np.bincount(place, minlength=len(values)) > 1
    column = np.cumsum(often) - 1
    keep = often[place]
    place, owner = column[place[keep]], owner[keep]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    out = np.zeros((len(left), len(right)), dtype=np.float64)
    for first in range(0, int(often.sum()), _COLUMNS):
        a, b = np.searchsorted(place, [first, first + _COLUMNS])
        holds = np.zeros((len(both), _COLUMNS), dtype=np.float32)
        holds[owner[a:b], place[a:b] - first] = 1
        out += holds[: len(left)] @ holds[len(left) :].T
    return out


def _link_blocks(percent: int):
    """Links between the far and all members in a pair of blocks, thinned to a forest."""

    def run(rows: pa.Table) -> pa.Table:
        a: list[int] = []
        b: list[int] = []
        for key in set(zip(*(rows.column(c).to_pylist() for c in ("cluster", "far_block", "block")))):
            mask = np.ones(rows.num_rows, dtype=bool)
            for c, value in zip(("cluster", "far_block", "block"), key):
                mask &= rows.column(c).to_numpy() == value
            part = rows.filter(pa.array(mask))
            ids, far = part.column("id").to_numpy(), part.column("far").to_numpy()
            sets = [x.values.to_numpy(zero_copy_only=False) for x in part.column("shingles")]
            left, right = np.flatnonzero(far), np.flatnonzero(~far)
            if not len(left) or not len(right):
                continue
            sizes = np.array([len(s) for s in sets])
            near = _near(_shared([sets[k] for k in left], [sets[k] for k in right]), sizes[left][:, None], sizes[right], percent)
            top, most = np.minimum(ids[left], np.where(near, ids[right], 2**63 - 1).min(axis=1)), 2**63 - 1
            while True:  # the smallest id around each member spreads until nothing changes
                side = np.where(near, top[:, None], most).min(axis=0, initial=most)
                new = np.minimum(top, np.where(near, np.minimum(side, ids[right]), most).min(axis=1))
                if np.array_equal(new, top):
                    break
                top = new
            linked = near.any(axis=0)
            a += [*ids[left].tolist(), *ids[right][linked].tolist()]
            b += [*top.tolist(), *side[linked].tolist()]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _by_rare_shingles(members: DataFrame, percent: int) -> DataFrame:
    """Deal the members of clusters with far documents into clusters that may hold links.

    Two sets that share enough also share one of their rarest shingles: of a set
    of n, those that remain if ``percent`` of n are taken away, and one more.
    Documents that only share a template have rare shingles of their own, so
    they are compared with nothing.  A shingle counts per cluster: in a large
    corpus some shingles recur by chance, and would chain most clusters together.
    """
    open_ones = members.where("not near").select("cluster").distinct()
    # Each set is hashed here, not once per shingle.
    hashed = members.join(open_ones, "cluster", "left_semi").select("id", "cluster", "shingles", F.xxhash64("shingles").alias("text"), F.size("shingles").alias("n"))
    sets = hashed.select("id", "text", "n", "cluster", F.explode("shingles").alias("shingle"))
    sets = sets.select("id", "text", "n", F.xxhash64("cluster", "shingle").alias("shingle"))
    common = sets.groupBy("shingle").agg(F.count("*").alias("seen")).where("seen > 1")
    rank = F.row_number().over(Window.partitionBy("id", "text").orderBy("seen", "shingle"))
    ranked = sets.join(common, "shingle", "left").withColumn("seen", F.coalesce("seen", F.lit(1))).withColumn("rank", rank)
    rare = stored(ranked.where((F.col("seen") > 1) & (F.col("rank") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1)).select("id", "shingle"), "rare-shingles")
    stars = rare.groupBy("shingle").agg(F.min("id").alias("star"))
    groups = components(rare.join(stars, "shingle").select(F.col("id").alias("a"), F.col("star").alias("b")))
    return members.drop("cluster").join(groups.withColumnRenamed("component", "cluster"), "id")


def _far_links(members: DataFrame, percent: int) -> DataFrame:
    """Links of documents that aren't near their centre, found in blocks of a cluster."""
    far = members.where("not near").select("cluster", "id", "shingles")
    share = F.lit(BLOCK).cast("double")
    sizes = members.groupBy("cluster").agg(F.ceil(F.count("*") / share).alias("blocks"), F.ceil(F.sum((~F.col("near")).cast("int")) / share).alias("far_blocks")).where("far_blocks > 0")
    place = lambda many: F.pmod(F.xxhash64("id"), F.col(many)).cast("int")
    spread = lambda many: F.explode(F.sequence(F.lit(0), (F.col(many) - 1).cast("int")))
    left = far.join(sizes, "cluster").select("cluster", "id", "shingles", F.lit(True).alias("far"), place("far_blocks").alias("far_block"), spread("blocks").alias("block"))
    right = members.join(sizes, "cluster").select("cluster", "id", "shingles", F.lit(False).alias("far"), place("blocks").alias("block"), spread("far_blocks").alias("far_block"))
    rows = left.unionByName(right).withColumn("task", F.xxhash64("cluster", "far_block", "block") % 100_003)
    return rows.groupBy("task").applyInArrow(_link_blocks(percent), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80, bands: int = BANDS, bins: int = BINS) -> DataFrame:
    """Groups of documents linked by near-equal shingle sets: ``id, n_shingles, component``.

    Two documents are linked if their sets of ``size``-word shingles share at
    least ``percent`` of their union; A-Z count as a-z.  ``component`` is the
    smallest id reachable over links.  Texts without words, and null texts, are
    linked with nothing.  Rows without an id are left out.  A repeated id is
    returned once per row, and a link of any of its texts links that id.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    sketches = stored(texts.mapInArrow(frugal(_sketch(size, bands, bins)), "id long, n_shingles long, whole binary, bands array<long>"), "sketches")
    full = sketches.where("whole is not null")
    sets = stored(full.groupBy("whole").agg(F.min(F.struct("id", "bands")).alias("first")).select("whole", "first.*"), "shingle-sets")

    buckets = sets.select("id", F.explode("bands").alias("key"))
    stars = buckets.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("star")).where("n > 1")
    candidates = stored(buckets.join(stars, "key").groupBy("id", "star").agg(F.sum("n").alias("n")), "candidates")
    clusters = components(candidates.select(F.col("id").alias("a"), F.col("star").alias("b"))).withColumnRenamed("component", "cluster")
    weights = candidates.groupBy("id").agg(F.sum("n").alias("n"))
    clusters = stored(clusters.join(weights, "id"), "clusters")
    centres = clusters.groupBy("cluster").agg(F.max(F.struct("n", -F.col("id"))).alias("top")).select("cluster", (-F.col("top.col2")).alias("centre"))

    members = texts.join(clusters.select("id", "cluster"), "id").mapInArrow(frugal(_with_sets(size)), "id long, cluster long, shingles array<long>")
    members = stored(members, "members")
    heads = members.join(centres, [members["id"] == centres["centre"], members["cluster"] == centres["cluster"]]).select(centres["cluster"], "centre", F.col("shingles").alias("middle"))
    shared = F.size(F.array_intersect("shingles", "middle"))
    judged = members.join(heads, "cluster").select("id", "cluster", "centre", _near(shared, F.size("shingles"), F.size("middle"), percent).alias("near"))
    judged = stored(judged, "near-centre")
    links = judged.where("near").select(F.col("id").alias("a"), F.col("centre").alias("b"))
    if judged.where("not near").limit(1).count():
        links = links.union(_far_links(_by_rare_shingles(members.join(judged.select("id", "near"), "id"), percent), percent))

    groups = sets.select("whole", "id").join(components(links), "id", "left").select("whole", F.coalesce("component", "id").alias("component"))
    return sketches.join(groups, "whole", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component"))


def near_duplicate_groups(spark, tables_dir: str) -> DataFrame:
    """Documents that share 85% of their three-word shingles, the smallest id of each group kept."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = near_duplicates(docs, size=3, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
