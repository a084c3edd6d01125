"""Encoding and decoding of whole texts with a SentencePiece model of merge type.

A merge model joins the best-ranked pair again and again, which is not the
best-scoring path that a Viterbi search finds.  But no piece reaches from one
word into the next, so a text's ids are those of its words in a row.  A word
here is a run of spaces with what follows up to the next space.  Words met
before aren't encoded again, and the ids are put together with numpy; a text
of any length needs no more than that.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelson.llm.words import frugal, slices, text_bytes

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
SLICE_BYTES = 2 << 20


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default the merge model in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


class _WordIds:
    """Ids of the words met so far, back to back; begins anew when it holds ``most`` words."""

    def __init__(self, model: bytes, most: int = 100_000) -> None:
        self.processor, self.most = _processor(model), most
        self.clear()

    def clear(self) -> None:
        self.index: dict[bytes, int] = {}
        self.flat, self.starts = array("i"), array("q", [0])

    def find(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words in a row, and where each word's begin."""
        if len(self.index) > self.most:
            self.clear()
        known = len(self.index)
        chosen = np.fromiter((self.index.setdefault(w, len(self.index)) for w in words), dtype=np.int64, count=len(words))
        new = [w.decode() for w in islice(self.index, known, None)]
        for first in range(0, len(new), 10_000):
            part = new[first : first + 10_000]
            for word, ids in zip(part, self.processor.encode(part, num_threads=1)):
                # A text's last space leaves an empty word, which the processor alone would drop.
                self.flat.extend(ids if word else [self.processor.piece_to_id(SPACE)])
                self.starts.append(len(self.flat))
        return _gather(np.array(self.flat, dtype=np.int32), np.array(self.starts, dtype=np.int64), chosen)


@lru_cache(maxsize=1)
def _word_ids(model: bytes) -> _WordIds:
    return _WordIds(model)


@lru_cache(maxsize=2)
def _piece_bytes(model: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that each id stands for, back to back, and where each id's begin."""
    processor, out = _processor(model), []
    for k in range(processor.get_piece_size()):
        piece = processor.id_to_piece(k)
        if processor.is_byte(k):
            out.append(bytes([int(piece[3:-1], 16)]))
        elif processor.is_control(k):
            out.append(b"")
        else:
            out.append((" ⁇ " if processor.is_unknown(k) else piece.replace(SPACE, " ")).encode())
    return np.frombuffer(b"".join(out), dtype=np.uint8), np.concatenate(([0], np.cumsum([len(x) for x in out])))


def check_model(model: bytes) -> None:
    """Refuse a model whose pieces reach over a word's end, or that alters texts before encoding."""
    processor = _processor(model)
    if any(SPACE in processor.id_to_piece(k).lstrip(SPACE) for k in range(processor.get_piece_size())):
        raise ValueError("a piece of this model spans several words")
    if processor.decode(processor.encode("  a\tA ﬁ ")) != "  a\tA ﬁ ":
        raise ValueError("this model normalises texts, which would not decode to what they were")


def _gather(values: np.ndarray, offsets: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen entries of a list column, back to back, and where each begins."""
    sizes = (offsets[1:] - offsets[:-1])[chosen]
    ends = np.cumsum(sizes)
    place = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(offsets[:-1][chosen] - (ends - sizes), sizes)
    return values[place], np.concatenate(([0], ends))


def _encode_slice(texts: pa.Array, model: bytes) -> pa.Array:
    data, offsets = text_bytes(texts)
    space = data == 32
    new = np.zeros(len(data), dtype=bool)
    new[1:] = space[1:] & ~space[:-1]
    new[offsets[:-1][np.diff(offsets) > 0]] = True
    begins = np.flatnonzero(new)
    ends = np.append(begins[1:], len(data))
    heads = np.isin(begins, offsets)  # a text's first word has no space of its own to drop
    raw = data.tobytes()
    words = [raw[a:b] for a, b in zip((begins + ~heads).tolist(), ends.tolist())]
    ids, places = _word_ids(model).find(words)
    rows = places[np.searchsorted(begins, offsets)]
    return pa.LargeListArray.from_arrays(pa.array(rows), pa.array(ids)).cast(pa.list_(pa.int32()))


def _decode(lists: pa.Array, model: bytes) -> pa.Array:
    values, starts = _piece_bytes(model)
    lists = lists.cast(pa.large_list(pa.int32()))
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    text, places = _gather(values, starts, flat)
    rows = places[np.concatenate(([0], np.cumsum(sizes)))]
    raw = text.tobytes()
    out = [raw[a:b].decode("utf-8", "replace") for a, b in zip(rows[:-1].tolist(), rows[1:].tolist())]
    return pa.array([x[1:] if x.startswith(" ") else x for x in out], pa.string())


def encode(text: Column, model: bytes) -> Column:
    """Ids of a text, equal to the model's own; an empty text has none, null stays null."""
    check_model(model)

    def run(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        parts = [_encode_slice(part.column(0), model) for part in slices(batch, "text", SLICE_BYTES)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return F.when(text.isNotNull(), F.arrow_udf(run, "array<int>")(text))


def decode(ids: Column, model: bytes) -> Column:
    """The text that ids stand for; null stays null."""
    return F.when(ids.isNotNull(), F.arrow_udf(lambda lists: _decode(lists, model), "string")(ids))


def encode_documents(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of every text, and whether they decode to exactly that text: ``id_col, ids, n_ids, exact``.

    Null texts have null ids.  Texts that hold the model's own sign for a
    space decode to a space there, so they aren't exact.
    """
    check_model(model)
    key = docs.select(id_col).schema.fields[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                texts = part.column("text")
                ids = _encode_slice(texts, model)
                exact = pc.equal(_decode(ids, model), texts.cast(pa.string())).fill_null(True)
                sizes = ids.value_lengths()
                ids = pc.if_else(texts.is_valid(), ids, pa.scalar(None, ids.type))
                yield pa.RecordBatch.from_arrays([part.column(0), ids, sizes, exact], names=[key.name, "ids", "n_ids", "exact"])

    schema = StructType([key, *StructType.fromDDL("ids array<int>, n_ids int, exact boolean").fields])
    return docs.select(id_col, F.col(text_col).alias("text")).mapInArrow(frugal(run), schema)


def encoded_documents(spark, tables_dir: str) -> DataFrame:
    """Encode every document with the merge model and check that it decodes to itself."""
    return encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), read_model())
