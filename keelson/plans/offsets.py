"""Consumer positions: where each consumer group resumes, and how far behind it is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.latest import latest_by
from keelson.sources.tables import load


def partition_bounds(messages: DataFrame) -> DataFrame:
    """Earliest retained offset and end (last offset + 1) per topic partition."""
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest"), (F.max("offset") + 1).alias("end_offset")
    )


def resume_positions(offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """Resume offset per consumer group and topic partition.

    The saved position is the group's newest commit for the partition (ties
    to the greater offset).  Without one, or when it lies outside the retained
    range, consumption restarts at the earliest offset.

    The group list and the partition bounds are both aggregates whose size is
    the number of consumer groups and topic partitions, so pairing them is
    metadata-sized.
    """
    bounds = partition_bounds(messages)
    groups = offsets.select("group_id").distinct()
    saved = latest_by(
        offsets, ["group_id", "topic", "partition"], ["committed_at", "offset"], ["offset"]
    ).withColumnRenamed("offset", "saved")
    pairs = groups.crossJoin(bounds)
    j = pairs.join(saved, ["group_id", "topic", "partition"], "left")
    out_of_range = (F.col("saved") < F.col("earliest")) | (F.col("saved") > F.col("end_offset"))
    source = (
        F.when(F.col("saved").isNull(), F.lit("earliest"))
        .when(out_of_range, F.lit("reset"))
        .otherwise(F.lit("committed"))
    )
    return j.select(
        "group_id",
        "partition",
        F.when(source == "committed", F.col("saved")).otherwise(F.col("earliest")).alias("resume_offset"),
        source.alias("source"),
        "end_offset",
    )


def topic_resume_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each consumer group resumes in each topic partition."""
    pos = resume_positions(
        load(spark, tables_dir, "feed_offsets"), load(spark, tables_dir, "feed_messages")
    )
    return pos.select("group_id", "partition", "resume_offset", "source")


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets between each group's resume position and the partition end."""
    pos = resume_positions(
        load(spark, tables_dir, "feed_offsets"), load(spark, tables_dir, "feed_messages")
    )
    return pos.select(
        "group_id",
        "partition",
        "resume_offset",
        "end_offset",
        (F.col("end_offset") - F.col("resume_offset")).alias("lag"),
    )
