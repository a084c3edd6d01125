"""Intermediate tables in the shared folder, so that lineage ends there."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keelson.session import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the session's shared folder and read it back."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
