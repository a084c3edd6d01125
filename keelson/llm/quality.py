"""Quality of whole texts: boosted trees over document statistics.

The model is fitted on at most ``most_rows`` labelled rows, chosen by a hash of
their ids, so its cost doesn't grow with the corpus; every document is scored.
Only the text enters a score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.boosted_trees import BoostedTrees, fit
from keelson.llm.text_stats import STATISTICS, text_statistics
from keelson.llm.words import frugal, slices

MOST_ROWS = 40_000
ACCEPTED = 0.3


def held_out(id_column: Column) -> Column:
    """The fifth of all ids that no model learns from."""
    return F.crc32(id_column.cast("string").cast("binary")) % 5 == 0


def _over_slices(texts: pa.Array, width: int, per_slice) -> np.ndarray:
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    parts = [per_slice(part.column(0)) for part in slices(batch, "text")]
    return np.concatenate(parts) if parts else np.zeros((0, width), np.float32)


def _statistics(texts: pa.Array) -> pa.Array:
    rows = _over_slices(texts, len(STATISTICS), text_statistics)
    return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), len(STATISTICS)).cast(pa.list_(pa.float32()))


def usable_labels(labels: DataFrame, label: list[str], id_col: str = "doc_id") -> DataFrame:
    """``id, *label`` outside the held-out fifth, one row per id, without null ids and labels."""
    chosen = labels.select(F.col(id_col).alias("id"), *label).dropna().where(~held_out(F.col("id")))
    return chosen.groupBy("id").agg(*[F.max(c).alias(c) for c in label])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: list[str], id_col: str = "doc_id", text_col: str = "text", most_rows: int = MOST_ROWS) -> DataFrame:
    """Texts of at most ``most_rows`` labelled documents: ``id, text, *label``.

    Rows without an id or with a null label are left out, and one row speaks for
    a repeated id.  The choice depends on the ids only.
    """
    chosen = usable_labels(labels, label, id_col).orderBy(F.xxhash64("id"), "id").limit(most_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "id")  # no more than most_rows rows


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id", text_col: str = "text", most_rows: int = MOST_ROWS) -> BoostedTrees:
    """Fit on labelled documents outside the held-out fifth; without labels every score is 0.5."""
    sample = labelled_sample(docs, labels, [label], id_col, text_col, most_rows)
    stats = F.arrow_udf(frugal(_statistics), "array<float>")
    table = sample.select("id", F.col(label).cast("double").alias("label"), stats("text").alias("stats")).toArrow().sort_by("id")
    values = table.column("stats").combine_chunks().flatten().to_numpy().reshape(-1, len(STATISTICS))
    return fit(values, table.column("label").to_numpy())


def quality_score(model: BoostedTrees, text: Column) -> Column:
    """Probability that a text is good; null and empty texts are scored as texts without words."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(_over_slices(texts, 0, lambda part: model.predict(text_statistics(part))).ravel(), pa.float64())

    return F.arrow_udf(frugal(score), "double")(text)


def quality_scores(spark, tables_dir: str) -> DataFrame:
    """Score every document and accept those from 0.3 on."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
