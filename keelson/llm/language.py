"""Language of whole texts from hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three neighbouring letters are
bound into one vector by multiplying theirs, each shifted by its place, so that
``abc`` and ``cab`` have nothing in common.  A text is the sum of its bound
vectors, a language the sum of its texts, and a text gets the language whose
vector has the largest cosine with its own.

Letters are those of any script, without regard to case; everything else is a
gap between words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.quality import held_out
from keelson.llm.words import slices, text_bytes

SIZE = 1024
SLICE_BYTES = 1 << 20
MOST_LANGUAGES = 1000
UNKNOWN = "und"
_TRIPLES = 4096  # bound vectors held at once


@lru_cache(maxsize=1)
def _lower_letters() -> np.ndarray:
    """For every code point the lower-case letter it stands for, or 0."""
    return np.array([ord(chr(k).lower()[0]) if chr(k).isalpha() else 0 for k in range(0x110000)], dtype=np.uint32)


@lru_cache(maxsize=100_000)
def _letter_vector(code: int, size: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, size, dtype=np.int8) * np.int8(2) - np.int8(1)


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The lower-case letters (0 for gaps) of a text column, and where each row begins."""
    data, offsets = text_bytes(texts)
    leads = (data & 0xC0) != 0x80
    at = np.flatnonzero(leads)
    padded = np.append(data, np.zeros(3, np.uint8)).astype(np.uint32)
    first = padded[at]
    codes = first.copy()
    for lowest, mask, extra in ((0xC0, 0x1F, 1), (0xE0, 0x0F, 2), (0xF0, 0x07, 3)):
        wide = np.flatnonzero(first >= lowest)
        code = first[wide] & mask
        for k in range(1, extra + 1):
            code = code << 6 | padded[at[wide] + k] & 0x3F
        codes[wide] = code
    return _lower_letters()[np.minimum(codes, 0x10FFFF)], np.searchsorted(at, offsets)


def _numbered(values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in ascending order, and the place of each value among them."""
    if limit > 1 << 22:
        return np.unique(values, return_inverse=True)
    places = np.zeros(limit, dtype=np.int32)
    places[values] = 1
    kinds = np.flatnonzero(places)
    places[kinds] = np.arange(len(kinds))
    return kinds, places[values]


@dataclass
class Triples:
    """Three neighbouring letters per letter of a column: the row it is in and which triple it is."""

    rows: np.ndarray
    kinds: np.ndarray
    letters: np.ndarray  # one row of three code points per kind


def letter_triples(texts: pa.Array) -> Triples:
    """Each letter of the texts with its neighbours, gaps included."""
    letters, begins = _letters(texts)
    middle = np.flatnonzero(letters)
    rows = np.searchsorted(begins, middle, side="right") - 1
    alphabet, small = _numbered(np.append(np.uint32(0), letters), 0x110000)
    padded = np.zeros(len(letters) + 2, dtype=np.int64)
    padded[1:-1] = small[1:]
    left, right = padded[middle], padded[middle + 2]
    left[middle == begins[rows]] = 0
    right[middle == begins[rows + 1] - 1] = 0
    many = len(alphabet)
    kinds, place = _numbered((left * many + padded[middle + 1]) * many + right, many**3)
    return Triples(rows, place, alphabet[np.column_stack([kinds // many**2, kinds // many % many, kinds % many])])


def bound_vectors(letters: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The product of the vectors of each row's letters, shifted by their places."""
    out = np.ones((len(letters), size), dtype=np.int8)
    for place in range(letters.shape[1]):
        alphabet, which = np.unique(letters[:, place], return_inverse=True)
        out *= np.stack([np.roll(_letter_vector(int(c), size), place) for c in alphabet])[which]
    return out


def bundles(triples: Triples, owners: np.ndarray, many: int, size: int = SIZE) -> np.ndarray:
    """Sums of bound vectors for ``many`` owners; ``owners`` names the owner of each triple."""
    out = np.zeros((many, size), dtype=np.float32)
    for first in range(0, len(triples.letters), _TRIPLES):
        letters = triples.letters[first : first + _TRIPLES]
        span = (triples.kinds >= first) & (triples.kinds < first + len(letters))
        counts = np.bincount(owners[span] * len(letters) + triples.kinds[span] - first, minlength=many * len(letters))
        out += counts.reshape(many, -1).astype(np.float32) @ bound_vectors(letters, size).astype(np.float32)
    return out


def language_profiles(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", size: int = SIZE) -> tuple[list[str], np.ndarray]:
    """Languages in ascending order and a row of ``size`` numbers for each.

    All rows with a language count.  Each task sums its own texts, so only sums
    are shuffled.  Raises an error above ``MOST_LANGUAGES`` languages, as their
    profiles go to every task.
    """

    def summed(batches):
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                languages = part.column("lang").dictionary_encode()
                owner = languages.indices.to_numpy(zero_copy_only=False)
                triples = letter_triples(part.column("text"))
                sums = bundles(triples, owner[triples.rows], len(languages.dictionary), size)
                for name, row in zip(languages.dictionary.to_pylist(), sums.astype(np.int64)):
                    found[name] = found[name] + row if name in found else row
        for name, row in found.items():
            yield pa.RecordBatch.from_pydict({"lang": [name] * size, "place": np.arange(size, dtype=np.int32), "total": row})

    known = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    sums = known.mapInArrow(summed, "lang string, place int, total long").groupBy("lang", "place").agg(F.sum("total").alias("total"))
    rows = sums.limit(size * MOST_LANGUAGES + 1).toArrow().sort_by([("lang", "ascending"), ("place", "ascending")])
    if rows.num_rows > size * MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages in column {lang_col}")
    names = rows.column("lang").to_pylist()[::size]
    return names, rows.column("total").to_numpy().reshape(-1, size).astype(np.float64)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def language_of(languages: list[str], profiles: np.ndarray, text: Column) -> Column:
    """``lang`` and ``score`` of a text: the nearest profile and its cosine, 0 at least.

    Texts that are null or have no letter, and all texts when no profile is
    known, get ``und`` and 0.  Equal cosines go to the first language.
    """
    names, towards = np.array([*languages, UNKNOWN], dtype=object), _unit(profiles).T.astype(np.float32)
    size = len(towards)

    def judge(texts: pa.Array) -> pa.Array:
        found, scores = [], []
        for part in slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text", SLICE_BYTES):
            rows, best, score = part.num_rows, np.full(part.num_rows, len(languages)), np.zeros(part.num_rows)
            triples = letter_triples(part.column(0))
            some = np.unique(triples.rows)
            if len(languages) and len(some):
                cosines = _unit(bundles(triples, triples.rows, rows, size)[some]) @ towards
                best[some] = cosines.argmax(axis=1)
                score[some] = np.clip(cosines.max(axis=1), 0, 1)
            found.append(names[best])
            scores.append(score)
        columns = [pa.array(np.concatenate(found) if found else [], pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())]
        return pa.StructArray.from_arrays(columns, names=["lang", "score"])

    return F.arrow_udf(judge, "lang string, score double")(text)


def document_languages(spark, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    languages, profiles = language_profiles(docs.where(~held_out(F.col("doc_id"))))
    judged = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_of(languages, profiles, F.col("text")).alias("found"))
    return judged.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
