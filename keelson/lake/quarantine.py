"""Quarantine: undecodable input kept with its raw bytes for inspection.

A decode job writes its output once, partitioned by ``is_bad``: the
``is_bad=false`` folder holds the decoded records and the ``is_bad=true``
folder is the quarantine, holding the raw value, the error and the input's
position (topic partition and offset, or file path and line).  One pass over
the input produces both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_decoded(decoded: DataFrame, path: str, raw: str = "value") -> None:
    """Write decoded rows and the quarantine in one pass.

    ``raw`` (the undecoded bytes or line) is kept for bad rows only.  Each
    task writes at most two files (good and bad), so no extra shuffle is
    needed to size the output.
    """
    out = decoded.withColumn(raw, F.when(F.col("is_bad"), F.col(raw)))
    out.write.mode("overwrite").partitionBy("is_bad").parquet(path)


def read_decoded(spark: SparkSession, path: str, schema: StructType, columns: Sequence[str]) -> DataFrame:
    """Read back what :func:`write_decoded` wrote, good and bad rows."""
    return spark.read.schema(schema).parquet(path).select(*columns)


def read_quarantine(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Only the quarantined rows."""
    return spark.read.schema(schema).parquet(f"{path}/is_bad=true")
