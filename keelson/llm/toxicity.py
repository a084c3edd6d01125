"""Toxicity of whole texts: a chain of linear classifiers.

Categories are predicted one after another.  Each linear model sees which of
the most telling words a text holds, the text's statistics, and the
probabilities of the categories before it.  In training those probabilities
come from models that haven't seen the row (out of fold), so later models
learn from chances as uncertain as they will meet.

The chain is fitted, its vocabulary included, on at most ``most_rows`` labelled
rows outside the held-out fifth, chosen by a hash of their ids.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.quality import _over_slices, held_out, labelled_sample
from keelson.llm.storage import stored
from keelson.llm.text_stats import STATISTICS, text_statistics
from keelson.llm.words import PUNCTUATION, SEPARATORS, distinct, split_words

MOST_ROWS = 40_000
WORDS = 200
FOLDS = 5
TOXIC = 0.35


def _word_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, word) pairs; case and punctuation don't matter."""
    words = split_words(texts, lower=True, breaks=SEPARATORS + PUNCTUATION)
    return distinct(np.repeat(np.arange(len(texts)), words.counts), words.hashes)


def _word_sets(texts: pa.Array) -> pa.Array:
    rows, words = _word_rows(texts)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(words.astype(np.int64)))


def _inputs(texts: pa.Array, vocabulary: np.ndarray) -> np.ndarray:
    rows, words = _word_rows(texts)
    out = np.zeros((len(texts), len(vocabulary)), dtype=np.float32)
    if len(vocabulary):
        place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
        hit = vocabulary[place] == words
        out[rows[hit], place[hit]] = 1
    return np.hstack([out, text_statistics(texts)])


def _fit_linear(values: np.ndarray, labels: np.ndarray, rows: np.ndarray, penalty: float = 1.0, steps: int = 12) -> np.ndarray:
    """Logistic regression on some rows by Newton steps; the last weight is the constant.

    Rows are taken a few thousand at a time, so no second copy of them is made.
    """
    share = (labels[rows].sum() + 0.5) / (len(rows) + 1)
    weights = np.zeros(values.shape[1] + 1)
    weights[-1] = np.log(share / (1 - share))
    if len(rows) == 0 or labels[rows].min() == labels[rows].max():
        return weights
    keep = np.full(len(weights), penalty)
    keep[-1] = 1e-6
    for _ in range(steps):
        slope, curve = -keep * weights, np.diag(keep)
        for first in range(0, len(rows), 4096):
            part = rows[first : first + 4096]
            x = np.hstack([values[part], np.ones((len(part), 1))])
            chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope += x.T @ (labels[part] - chance)
            curve += (x * (chance * (1 - chance))[:, None]).T @ x
        step = np.linalg.solve(curve, slope)
        weights += step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _apply(weights: np.ndarray, values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values @ weights[:-1] + weights[-1], -30, 30)))


@dataclass
class ToxicityChain:
    """Categories in order, their linear models, and what the inputs were scaled by."""

    categories: list[str]
    vocabulary: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    models: list[np.ndarray]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Probability of every category for each text."""
        values = (_inputs(texts, self.vocabulary) - self.centre) / self.scale
        chances = np.zeros((len(texts), 0))
        for weights in self.models:
            chances = np.column_stack([chances, _apply(weights, np.hstack([values, chances]))])
        return chances


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], words: int = WORDS, folds: int = FOLDS, most_rows: int = MOST_ROWS) -> ToxicityChain:
    """Fit the chain on documents whose ``categories`` are labelled 0 or 1.

    Without rows every probability is one half.
    """
    sample = labelled_sample(docs, labels, categories, most_rows=most_rows)
    counts = sample.agg(F.count("*").alias("all"), *[F.sum(c).alias(c) for c in categories]).first()
    sets = sample.select(*categories, F.explode(F.arrow_udf(_word_sets, "array<long>")("text")).alias("word"))
    seen = stored(sets.groupBy("word").agg(F.count("*").alias("seen"), *[F.sum(c).alias(c) for c in categories]), "toxicity-words")
    chosen: set[int] = set()
    for c in categories:
        share = (counts[c] or 0) / max(counts["all"], 1)
        spread = F.sqrt(F.col("seen") * F.lit(max(share * (1 - share), 1e-9)) + 1)
        telling = seen.orderBy(F.desc(F.abs(F.col(c) - F.col("seen") * share) / spread), "word").limit(words)
        chosen |= {r["word"] for r in telling.select("word").collect()}
    vocabulary = np.array(sorted(chosen), dtype=np.uint64)
    width = len(vocabulary) + len(STATISTICS)

    def inputs(texts: pa.Array) -> pa.Array:
        rows = _over_slices(texts, width, lambda part: _inputs(part, vocabulary))
        return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), width).cast(pa.list_(pa.float32()))

    table = sample.select("id", *categories, F.arrow_udf(inputs, "array<float>")("text").alias("inputs")).toArrow().sort_by("id")
    values = table.column("inputs").combine_chunks().flatten().to_numpy().reshape(-1, width).copy()
    table = table.drop_columns("inputs")
    centre = values.mean(axis=0) if len(values) else np.zeros(width, np.float32)
    scale = np.ones(width, dtype=np.float32)
    if len(values):
        scale[len(vocabulary) :] = np.maximum(values[:, len(vocabulary) :].std(axis=0), 1e-3)
    values -= centre
    values /= scale
    fold = np.arange(len(values)) % folds
    models = []
    for c in categories:
        labels = table.column(c).to_numpy().astype(np.float64)
        models.append(_fit_linear(values, labels, np.arange(len(values))))
        unseen = np.zeros(len(values), dtype=np.float32)
        for k in range(folds):
            unseen[fold == k] = _apply(_fit_linear(values, labels, np.flatnonzero(fold != k)), values[fold == k])
        values = np.column_stack([values, unseen])
    return ToxicityChain(categories, vocabulary, centre, scale, models)


def toxicity_chances(chain: ToxicityChain, text: Column) -> Column:
    """Probabilities of the chain's categories, in order; null counts as an empty text."""
    many = len(chain.categories)

    def score(texts: pa.Array) -> pa.Array:
        rows = _over_slices(texts, many, chain.predict).astype(np.float64)
        return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), many).cast(pa.list_(pa.float64()))

    return F.arrow_udf(score, "array<double>")(text)


def toxic_documents(spark, tables_dir: str) -> DataFrame:
    """Judge every document: first whether it is unfit prose, then, knowing that, whether it is toxic."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("unfit"), "toxic")
    chain = fit_chain(docs, labels, ["unfit", "toxic"])
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_chances(chain, F.col("text")).alias("chances"))
    return scored.select("doc_id", "held_out", F.col("chances")[0].alias("unfit_score"), F.col("chances")[1].alias("score"), (F.col("chances")[1] >= TOXIC).cast("int").alias("predicted"))
