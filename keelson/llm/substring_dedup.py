"""Removal of passages that an earlier document already holds.

A window is ``size`` consecutive words of one document.  Every word covered by
a window that also starts in a document with a smaller id is removed; windows
are judged on the texts as given, not on what is left of them.

Each run of consecutive windows that share a minimiser (the least hash among
the word triples inside them) travels as one packed string to the minimiser's
bucket, so a word crosses the shuffle about three times instead of once per
window.  Equal windows have equal minimisers and meet in one bucket, where
sorting them finds the smallest id of each.  Windows repeated within one slice
of the input are settled before the shuffle, so a passage copied into a third
of all documents reaches its bucket once per slice, not once per document.
The number of buckets follows the corpus size.  Triples that many documents hold
rank behind all others, so that the windows around a common phrase go by the
rarer words beside it, to many buckets, instead of all meeting in one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelson.llm.words import Words, distinct, frugal, runs_of_words, slices, split_words, text_bytes

TRIPLE = 3
BUCKET_BYTES = 8 << 20
SAMPLED = 2_000
COMMON = 4  # sampled documents that hold a common triple
SLICE_BYTES = 4 << 20
_PACKED = "bucket long, ids binary, tags binary, firsts binary, sizes binary, text binary"
_CUTS = "id long, tag long, first int, many int"
_ID, _TAG, _COVERED = "_repeats_id", "_repeats_tag", "_repeats_covered"
_PART = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def _squeeze(values: np.ndarray | bytes) -> bytes:
    return zstandard.ZstdCompressor(level=3).compress(values if isinstance(values, bytes) else values.tobytes())


def _expand(packed: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), dtype=dtype)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value among the ``width`` entries from each position on."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _windows(words: Words, size: int) -> np.ndarray:
    """First words of all windows, none of which crosses a row's end."""
    owner_end = np.repeat(words.rows[1:], words.counts)
    return np.flatnonzero(np.arange(len(words.hashes)) + size <= owner_end)


def _repeats(one: np.ndarray, two: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which windows also occur under a smaller id; ``one`` and ``two`` name the window's words."""
    if len(one) == 0:
        return np.zeros(0, dtype=bool)
    order = np.argsort(one, kind="stable")
    a, b = one[order], two[order]
    if np.any((a[1:] == a[:-1]) & (b[1:] != b[:-1])):
        order = np.lexsort((two, one))
        a, b = one[order], two[order]
    heads = np.flatnonzero(np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1]))))
    del a, b, one, two
    least = np.minimum.reduceat(ids[order], heads)
    out = np.zeros(len(order), dtype=bool)
    out[order] = ids[order] > np.repeat(least, np.diff(np.append(heads, len(order))))
    return out


def _stretches(firsts: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Heads and lengths of the runs of consecutive windows that agree in ``same``."""
    if len(firsts) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = firsts[1:] != firsts[:-1] + 1
    for values in same:
        new |= values[1:] != values[:-1]
    heads = np.flatnonzero(np.concatenate(([True], new)))
    return heads, np.diff(np.append(heads, len(firsts)))


def _triples_of_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Upper 48 bits of each document's distinct triples, with the number of documents."""
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            words = split_words(part.column("text"))
            triples = runs_of_words(words.hashes, TRIPLE, 3)
            rows = np.repeat(np.arange(part.num_rows), words.counts)[: len(triples)]
            values, docs = np.unique(distinct(rows, triples)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.astype(np.int64)), pa.array(docs)], names=["triple", "docs"])


def common_triples(source: DataFrame, rows: int) -> np.ndarray:
    """Triples that about one document in 500 or more holds, in ascending order.

    They are estimated on ``SAMPLED`` documents or so, which also bounds their
    number.  They only decide which bucket a window goes to, never the result.
    """
    part = source.where(F.pmod(F.xxhash64("id"), F.lit(1 + rows // SAMPLED)) == 0).select("text")
    docs = part.mapInArrow(frugal(_triples_of_documents), "triple long, docs long").groupBy("triple").agg(F.sum("docs").alias("docs"))
    return np.sort(docs.where(F.col("docs") >= COMMON).select("triple").toArrow().column(0).to_numpy().astype(np.uint64))


def _ranks(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Order of the triples from each word on; common ones come last."""
    triples = runs_of_words(hashes, TRIPLE, 3)
    ranks = triples >> np.uint64(1)
    if len(common):
        keys = triples >> np.uint64(16)
        at = np.minimum(np.searchsorted(common, keys), len(common) - 1)
        ranks |= (common[at] == keys).astype(np.uint64) << np.uint64(63)
    return ranks


def _pack(size: int, buckets: int, common: np.ndarray):
    """Map side: settle repeats within the slice, pack the other windows by minimiser."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("bucket", pa.int64()), *[(c, pa.binary()) for c in ("ids", "tags", "firsts", "sizes", "text")]])
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                words = split_words(part.column("text"))
                at = _windows(words, size)
                if len(at) == 0:
                    continue
                row = np.searchsorted(words.rows, at, side="right") - 1
                ids = part.column("id").to_numpy(zero_copy_only=False)
                tags = part.column("tag").to_numpy(zero_copy_only=False).astype(np.uint32)
                known = _repeats(runs_of_words(words.hashes, size, 1)[at], runs_of_words(words.hashes, size, 2)[at], ids[row])
                out = []

                def add(bucket, rows, firsts, sizes, text):
                    out.append((bucket, _squeeze(ids[rows]), _squeeze(tags[rows]), _squeeze((firsts - words.rows[rows]).astype(np.int32)), _squeeze(sizes.astype(np.int32)), text))

                heads, many = _stretches(at[known])
                if len(heads):
                    firsts = at[known][heads]
                    add(int(words.hashes[0] % np.uint64(buckets)), row[known][heads], firsts, many, None)
                least = _least(_ranks(words.hashes, common), size - TRIPLE + 1)
                at, row = at[~known], row[~known]
                heads, many = _stretches(at, least[at])
                goes = (least[at[heads]] % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(goes, kind="stable")
                heads, many, goes = heads[order], many[order], goes[order]
                firsts, rows = at[heads], row[heads]
                begin, end = words.starts[firsts], words.ends[firsts + many - 1 + size - 1]
                data = memoryview(words.data)
                edges = np.flatnonzero(np.concatenate(([True], goes[1:] != goes[:-1]))) if len(goes) else []
                for a, b in zip(edges, [*edges[1:], len(goes)]):
                    text = b"".join(data[x:y] for x, y in zip(begin[a:b].tolist(), end[a:b].tolist()))
                    add(int(goes[a]), rows[a:b], firsts[a:b], end[a:b] - begin[a:b], _squeeze(text))
                yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*out), schema)], schema=schema)

    return run


def _sift(size: int):
    """Reduce side: sort a bucket's windows and name those that a smaller id holds."""

    def run(rows: pa.Table) -> pa.Table:
        found: dict[str, list[np.ndarray]] = {"id": [], "tag": [], "first": [], "many": []}
        parts: list[tuple[np.ndarray, ...]] = []

        def report(ids, tags, firsts, many):
            for name, values in zip(found, (ids, tags, firsts, many)):
                found[name].append(values)

        for x in rows.select(["ids", "tags", "firsts", "sizes", "text"]).to_pylist():
            ids, tags = _expand(x["ids"], np.int64), _expand(x["tags"], np.uint32)
            firsts, sizes = _expand(x["firsts"], np.int32), _expand(x["sizes"], np.int32)
            if x["text"] is None:
                report(ids, tags, firsts, sizes)
                continue
            offsets = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
            raw = zstandard.ZstdDecompressor().decompress(x["text"])
            texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(raw)])
            words = split_words(texts)
            at = _windows(words, size)
            row = np.searchsorted(words.rows, at, side="right") - 1
            parts.append((runs_of_words(words.hashes, size, 1)[at], runs_of_words(words.hashes, size, 2)[at], ids[row], tags[row], (firsts[row] + at - words.rows[row]).astype(np.int32)))
        if parts:
            one, two, ids, tags, firsts = (np.concatenate(c) for c in zip(*parts))
            again = _repeats(one, two, ids)
            ids, tags, firsts = ids[again], tags[again], firsts[again]
            heads, many = _stretches(firsts, ids, tags)
            report(ids[heads], tags[heads], firsts[heads], many)
        types = {"id": np.int64, "tag": np.int64, "first": np.int32, "many": np.int32}
        return pa.table({k: np.concatenate([np.zeros(0, t), *found[k]]).astype(t) for k, t in types.items()})

    return run


def _cut(size: int, columns: list[str], text_col: str):
    """Drop the covered words, each with the white space after it; other texts stay byte for byte."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col, SLICE_BYTES):
                data, offsets = text_bytes(part.column(text_col))
                n_words, n_removed, kept = [], [], []
                for k, cut in enumerate(part.column(_COVERED).to_pylist()):
                    raw = data[offsets[k] : offsets[k + 1]].tobytes()
                    words = _PART.findall(raw) if cut else raw.split()
                    keep = np.ones(len(words), dtype=bool)
                    for c in cut or ():
                        keep[c["first"] : c["first"] + c["many"] + size - 1] = False
                    n_words.append(len(words))
                    n_removed.append(int(len(words) - keep.sum()))
                    kept.append(b"".join(compress(words, keep)) if cut else raw if part.column(text_col)[k].is_valid else None)
                text = pa.array(kept, pa.binary()).cast(pa.string())
                out = [text if c == text_col else part.column(c) for c in columns]
                yield pa.RecordBatch.from_arrays([*out, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], names=[*columns, "n_words", "n_removed"])

    return run


def _checksum(text: Column) -> Column:
    return F.coalesce(F.crc32(text.cast("binary")), F.lit(0))


def _named(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.col(text_col)
    return docs.select(
        F.col(id_col).cast("long").alias("id"),
        _checksum(text).alias("tag"),
        text.alias("text"),
    )


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 13) -> DataFrame:
    """Stretches of windows that an earlier document holds: ``id, tag, first, many``.

    ``first`` is the first word of the stretch's first window and ``many`` its
    number of windows; ``tag`` is the text's checksum, which tells apart rows
    that share an id.  Rows without an id or text take no part.
    """
    if size < TRIPLE:
        raise ValueError(f"a window needs at least {TRIPLE} words")
    source = _named(docs, id_col, text_col).where("id is not null and text is not null")
    rows, total = source.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    buckets = 1 + 3 * (total or 0) // BUCKET_BYTES
    packed = source.mapInArrow(frugal(_pack(size, buckets, common_triples(source, rows))), _PACKED)
    return packed.groupBy("bucket").applyInArrow(frugal(_sift(size)), _CUTS)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 13) -> DataFrame:
    """Documents without the passages that one with a smaller id already holds.

    Returns the input's columns with the text cut, and ``n_words, n_removed``
    (which replace columns of these names).  A text without such a passage is
    unchanged; null stays null and has no words.  Repeats within one document,
    and among rows that share an id, stay.  A document under ``size`` words is
    never cut.  Rows without an id are kept whole.  Repeated rows are each
    returned.
    """
    docs = docs.drop("n_words", "n_removed")
    cuts = repeated_windows(docs, id_col, text_col, size)
    cuts = cuts.groupBy(F.col("id").alias(_ID), F.col("tag").alias(_TAG)).agg(F.collect_list(F.struct("first", "many")).alias(_COVERED))
    tagged = docs.withColumns({_ID: F.col(id_col).cast("long"), _TAG: _checksum(F.col(text_col))})
    schema = StructType([*docs.schema.fields, *StructType.fromDDL("n_words long, n_removed long").fields])
    return tagged.join(cuts, [_ID, _TAG], "left").drop(_ID, _TAG).mapInArrow(frugal(_cut(size, docs.columns, text_col)), schema)


def substring_dedup_digest(spark, tables_dir: str) -> DataFrame:
    """Words removed per document, and the digest of the words left joined by one space."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
