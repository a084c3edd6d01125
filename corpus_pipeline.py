"""From raw documents to training ids, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.mixing import mixed_documents
from keelson.llm.near_dedup import near_duplicates
from keelson.llm.quality import ACCEPTED, fit_quality, quality_score
from keelson.llm.sentencepiece_codec import encode_documents, read_model
from keelson.llm.storage import stored
from keelson.llm.substring_dedup import remove_repeats


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(quality_score(model, F.col("text")) >= ACCEPTED)


def one_per_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    extra = near_duplicates(docs).where("id <> component").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those left without any word go."""
    cut = remove_repeats(docs).where("n_removed = 0 or n_words > n_removed")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sources mixed 5 : 2 : 1; a document stands once per copy."""
    return mixed_documents(docs, (5, 2, 1))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, checked to decode to its text."""
    return encode_documents(docs, read_model())


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate removal", one_per_group),
    ("repeated-passage removal", without_repeated_passages),
    ("source mixing", mixed_sources),
    ("SentencePiece encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
