"""Spelling variants: words one letter apart, grouped under their commonest form.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Every word's edits are generated and probed against Bloom filters
of the vocabulary, one filter per word length, which every task holds.  Only
edits that a filter lets through are shuffled, to be joined with the vocabulary
itself, which removes the filters' mistakes.

Filters hold a bounded number of words.  A larger vocabulary is dealt into
parts, each with filters of its own, and the edits are probed part by part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.storage import stored
from keelson.llm.words import mix, powers

LETTERS = r"A-Za-zÀ-ÿ"
BITS_PER_WORD = 20
MOST_WORDS = 8_000_000  # words in one set of filters, about 20 MB
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 2**64))
_PROBES = 1 << 20


def letter_runs(docs: DataFrame, shortest: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, word`` for every longest run of at least ``shortest`` Latin letters, A-Z in lower case."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select(F.col(id_col).alias("id"), F.explode(runs).alias("word")).withColumn("word", F.translate("word", upper, upper.lower()))


def _codes(words: list[str], length: int) -> np.ndarray:
    """Code points of words of one length, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4").reshape(-1, length)


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        yield int(length), np.flatnonzero(lengths == length)


def _values(codes: np.ndarray) -> np.ndarray:
    return mix(codes.astype(np.uint64) + np.uint64(1))


@dataclass
class BlockedFilters:
    """One Bloom filter per word length; each word sets four bits of one 64-bit block."""

    starts: dict[int, int]
    sizes: dict[int, int]
    blocks: np.ndarray | None = None

    @classmethod
    def sized(cls, counts: dict[int, int]) -> "BlockedFilters":
        sizes = {length: 1 + counts[length] * BITS_PER_WORD // 64 for length in sorted(counts)}
        ends = np.cumsum(list(sizes.values())) if sizes else np.zeros(0, np.int64)
        return cls({length: int(end) - sizes[length] for length, end in zip(sizes, ends)}, sizes)

    def places(self, sums: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Block and bits of words of one length, given the sums over their letters."""
        spread = mix(sums)
        block = (spread >> np.uint64(32)) * np.uint64(self.sizes[length]) >> np.uint64(32)
        bits = np.zeros_like(spread)
        for shift in (0, 6, 12, 18):
            bits |= np.uint64(1) << (spread >> np.uint64(shift) & np.uint64(63))
        return block.astype(np.int64) + self.starts[length], bits

    def may_hold(self, sums: np.ndarray, length: int) -> np.ndarray:
        if length not in self.sizes:
            return np.zeros(sums.shape, dtype=bool)
        block, bits = self.places(sums, length)
        return self.blocks[block] & bits == bits


def _edits(words: list[str], alphabet: np.ndarray, filters: BlockedFilters) -> Iterator[tuple[int, str]]:
    """Edits that the filters may hold, with the number of the word they come from.

    Of two near words the longer one finds the shorter, and of two equally long
    ones the one with the greater letter finds the other, each exactly once.
    """
    for length, members in _by_length(words):
        if length == 0:
            continue
        factors = powers(length, _STEP)
        step = max(1, _PROBES // (length * (len(alphabet) + 1)))
        for first in range(0, len(members), step):
            rows = members[first : first + step]
            codes = _codes([words[r] for r in rows], length)
            terms = _values(codes) * factors
            upto = np.cumsum(terms, axis=1, dtype=np.uint64)
            total = upto[:, -1:]
            shorter = filters.may_hold(upto - terms + (total - upto) * _BACK, length - 1)
            shorter[:, 1:] &= codes[:, 1:] != codes[:, :-1]  # deleting either of two equal letters is one edit
            for row, place in zip(*np.nonzero(shorter)):
                word = words[rows[row]]
                yield rows[row], word[:place] + word[place + 1 :]
            row, place, letter = np.nonzero(alphabet < codes[:, :, None])
            sums = total[row, 0] - terms[row, place] + _values(alphabet)[letter] * factors[place]
            for hit in np.flatnonzero(filters.may_hold(sums, length)):
                word, at = words[rows[row[hit]]], place[hit]
                yield rows[row[hit]], word[:at] + chr(alphabet[letter[hit]]) + word[at + 1 :]


def _part_of(word: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(parts))


def _filters(words: DataFrame, counts: dict[int, int]) -> BlockedFilters:
    """Filters of all ``words``; the blocks are put together in Spark."""
    filters = BlockedFilters.sized(counts)

    def placed(batches):
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for length, rows in _by_length(texts):
                if length:
                    sums = (_values(_codes([texts[r] for r in rows], length)) * powers(length, _STEP)).sum(axis=1, dtype=np.uint64)
                    block, bits = filters.places(sums, length)
                    yield pa.RecordBatch.from_pydict({"block": block, "bits": bits.view(np.int64)})

    rows = words.select("word").mapInArrow(placed, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    filters.blocks = np.zeros(sum(filters.sizes.values()), dtype=np.uint64)
    filters.blocks[rows.column("block").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return filters


def near_words(vocabulary: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """``word, n, near, near_n`` for all near pairs, in both directions.

    ``vocabulary`` has distinct words and their counts, ``word, n``.
    """
    spark = vocabulary.sparkSession

    def letters(batches):
        found: set[str] = set()
        for batch in batches:
            found.update(*batch.column(0).to_pylist())
        yield pa.RecordBatch.from_pydict({"letter": pa.array([ord(c) for c in found], pa.int32())})

    # No more rows than there are letters, and than there are word lengths.
    alphabet = np.sort(vocabulary.select("word").mapInArrow(letters, "letter int").distinct().toArrow().column(0).to_numpy()).astype(np.uint32)
    counts = {r["length"]: r["many"] for r in vocabulary.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("many")).collect()}
    parts = 1 + sum(counts.values()) // most_words
    pairs = None
    for part in range(parts):
        members = vocabulary.where(_part_of("word", parts) == part)
        held = spark.sparkContext.broadcast(_filters(members, {length: 1 + many // parts for length, many in counts.items()}))

        def probe(batches, held=held):
            for batch in batches:
                words, n = batch.column(0).to_pylist(), batch.column(1)
                rows, edits = [], []
                for row, edit in _edits(words, alphabet, held.value):
                    rows.append(row)
                    edits.append(edit)
                chosen = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(chosen), n.take(chosen), pa.array(edits, pa.string())], names=["word", "n", "near"])

        maybe = vocabulary.select("word", "n").mapInArrow(probe, "word string, n long, near string")
        sure = stored(maybe.join(members.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near"), "near-words")
        held.destroy()
        pairs = sure if pairs is None else pairs.unionByName(sure)
    there = F.struct("word", "n", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(there, back)))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to; every round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")


def spelling_variants(words: DataFrame, shortest: int = 7, fewest: int = 2, factor: int = 10, most_words: int = MOST_WORDS) -> DataFrame:
    """Words with their commoner form: ``word, form, root, n, n_near, form_n``.

    ``words`` has a row per occurrence in its column ``word``.  Nulls and words
    of fewer than ``shortest`` letters or ``fewest`` occurrences are left out.
    A word's form is its most frequent near word, the first in code-point order
    among equals, if that occurs at least ``factor`` times as often.  Its root
    is the end of the chain of forms, or the word itself.
    """
    counts = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = stored(counts.where(F.col("n") >= fewest), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(vocabulary, most_words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form = F.when(-F.col("best.less") >= factor * F.col("n"), F.col("best.near"))
    found = vocabulary.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form.alias("form"), F.when(form.isNotNull(), -F.col("best.less")).alias("form_n"))
    found = stored(found, "spelling-forms")
    rooted = found.join(_roots(found.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
