"""Statistics of whole texts, one fixed-length vector per document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from keelson.llm.words import distinct, split_words, text_bytes

_CLASSES = ("lower", "upper", "digit", "space", "newline", "stop", "shout", "quote", "symbol", "pipe", "beyond", "control")
_CLASS_OF = np.full(256, _CLASSES.index("control"), dtype=np.int64)
for _name, _bytes in {
    "lower": bytes(range(97, 123)),
    "upper": bytes(range(65, 91)),
    "digit": bytes(range(48, 58)),
    "space": b" \t",
    "newline": b"\r\n",
    "stop": b".,;:?-",
    "shout": b"!",
    "quote": b"\"'()",
    "symbol": b"#$%&*+/<=>@[\\]^_`{}~",
    "pipe": b"|",
    "beyond": bytes(range(128, 256)),
}.items():
    _CLASS_OF[np.frombuffer(_bytes, dtype=np.uint8)] = _CLASSES.index(_name)

STATISTICS = (
    "log_bytes",
    "log_words",
    "word_bytes",
    "longest_word",
    "distinct_words",
    "distinct_pairs",
    "line_words",
    *(f"share_{name}" for name in _CLASSES),
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; a null or empty text has zeros only."""
    data, offsets = text_bytes(texts)
    rows, size = len(texts), np.diff(offsets)
    words = split_words(texts)
    owner = np.repeat(np.arange(rows), words.counts)
    kinds = np.repeat(np.arange(rows) * len(_CLASSES), size)
    kinds += _CLASS_OF[data]
    shares = np.bincount(kinds, minlength=rows * len(_CLASSES)).reshape(rows, -1)
    many = np.maximum(words.counts, 1)
    longest = np.zeros(rows, dtype=np.int64)
    if len(owner):
        lengths = words.ends - words.starts
        full = words.counts > 0
        longest[full] = np.maximum.reduceat(lengths, words.rows[:-1][full])
    once = np.bincount(distinct(owner, words.hashes)[0], minlength=rows)
    pairs = words.hashes[1:] + words.hashes[:-1] * np.uint64(3)
    inside = owner[1:] == owner[:-1]
    twice = np.bincount(distinct(owner[1:][inside], pairs[inside])[0], minlength=rows)
    lines = shares[:, _CLASSES.index("newline")] + 1
    return np.column_stack(
        [
            np.log1p(size),
            np.log1p(words.counts),
            size / many,
            np.log1p(longest),
            once / many,
            twice / np.maximum(words.counts - 1, 1),
            np.log1p(words.counts / lines),
            shares / np.maximum(size, 1)[:, None],
        ]
    ).astype(np.float32)
