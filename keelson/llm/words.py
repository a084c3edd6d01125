"""Words of whole Arrow text columns, split and hashed with numpy.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; every other character, whatever its
script, belongs to a word.  Null texts have no words.
"""

from __future__ import annotations

import ctypes
import functools
import inspect
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEPARATORS = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MOST_ROWS = 65_535
_PART_BYTES = 1 << 20

PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _letters(breaks: bytes) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[np.frombuffer(breaks, dtype=np.uint8)] = False
    return table


_BYTE_CODES = np.random.default_rng(20260301).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range, one to one."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(count: int, base: np.uint64 = _STEP) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(max(count, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def place_factors(count: int) -> np.ndarray:
    """A factor of its own for every place in a word.

    Unlike the powers of one number, they don't let the differences of two
    long words built from the same letters cancel out.
    """
    return mix(np.arange(1, max(count, 1) + 1, dtype=np.uint64)) | np.uint64(1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each row begins (one more entry than rows)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most_bytes`` of text; no row is cut."""
    if batch.num_rows == 0:
        return
    _, offsets = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1
        end = min(max(end, first + 1), first + MOST_ROWS)
        yield batch.slice(first, end - first)
        first = end


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def frugal(work: Callable) -> Callable:
    """Let a Python worker hand freed memory back to the system when ``work`` is done.

    Spark keeps workers for later tasks.  Each would otherwise hold on to some
    150 MB after large texts, which the executor then lacks in every later stage.
    """
    if inspect.isgeneratorfunction(work):

        @functools.wraps(work)
        def run(batches):
            yield from work(batches)
            _release_memory()

    else:

        @functools.wraps(work)
        def run(rows):
            out = work(rows)
            _release_memory()
            return out

    return run


@dataclass
class Words:
    """Words of a column: byte spans, hashes, and the first word of each row."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray  # index of each row's first word, one more entry than rows

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)


def split_words(texts: pa.Array, lower: bool = False, breaks: bytes = SEPARATORS) -> Words:
    """Split and hash the words of a text column; ``lower`` takes A-Z as a-z.

    ``breaks`` are the bytes that end a word.
    """
    data, offsets = text_bytes(texts)
    letter = _letters(breaks)[data]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = letter[:-1]
    before[inner] = False
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = letter[1:]
    after[inner - 1] = False
    starts = np.flatnonzero(letter & ~before)
    ends = np.flatnonzero(letter & ~after) + 1
    rows = np.searchsorted(starts, offsets)
    if len(starts) == 0:
        return Words(data, starts, ends, np.zeros(0, np.uint64), rows)
    sizes = ends - starts
    heads = np.cumsum(sizes) - sizes
    table, factors, letters = _LOWER_CODES if lower else _BYTE_CODES, place_factors(int(sizes.max())), data[letter]
    hashes = np.empty(len(starts), dtype=np.uint64)
    cuts = np.unique(np.append(np.searchsorted(heads, np.arange(0, len(letters), _PART_BYTES)), len(starts)))
    for first, end in zip(cuts[:-1], cuts[1:]):  # in parts, as a byte takes 20 bytes here
        own, begins = sizes[first:end], heads[first:end] - heads[first]
        place = np.arange(int(own.sum()), dtype=np.int32) - np.repeat(begins.astype(np.int32), own)
        codes = table[letters[heads[first] : heads[first] + len(place)]]
        codes *= factors[place]
        hashes[first:end] = np.add.reduceat(codes, begins)
    return Words(data, starts, ends, mix(hashes), rows)


def distinct(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, value) pairs in ascending order, for rows below 2**16.

    Values are compared by their upper 48 bits, which is enough for counts and
    features but not for exact set sizes.
    """
    keys = np.unique((rows.astype(np.uint64) << np.uint64(48)) | (values >> np.uint64(16)))
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64(2**48 - 1)


def runs_of_words(hashes: np.ndarray, size: int, seed: int = 1) -> np.ndarray:
    """Hash of the ``size`` consecutive words from each position on."""
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64)
    factors = mix(np.arange(seed * 1000 + 1, seed * 1000 + 1 + size, dtype=np.uint64)) | np.uint64(1)
    many = len(hashes) - size + 1
    out = np.zeros(many, dtype=np.uint64)
    for j in range(size):
        out += hashes[j : j + many] * factors[j]
    return mix(out)
