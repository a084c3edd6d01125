"""Test-record generation, distributed over ``spark.range``.

Mirrors a small manual producer: each record has an 11-hex-digit key, a fixed
name and age, the current epoch milliseconds and one of ten day labels
``2023-05-00`` .. ``2023-05-09`` (the first is deliberately not a real date).
In repeatable mode the key is the md5 of the row number and the time is
``start_ms + id``, so two runs produce identical rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Fixed values of generated records: the name, age and label prefix.
GENERATED_NAME = "zs"
GENERATED_AGE = 10
LABEL_PREFIX = "2023-05-0"


def random_key(length: int = 11) -> Column:
    """Random hex key: a UUID without dashes, cut to ``length`` characters."""
    return F.substring(F.replace(F.uuid(), F.lit("-"), F.lit("")), 1, length)


def row_key(row_number: Column, length: int = 11) -> Column:
    """Repeatable hex key derived from a row number."""
    return F.substring(F.md5(row_number.cast("string")), 1, length)


def now_millis() -> Column:
    """Current epoch milliseconds; constant within one query."""
    return F.unix_millis(F.current_timestamp())


def generate_records(
    spark: SparkSession,
    n: int,
    *,
    repeatable: bool = False,
    start_ms: int = 1684811424000,
    num_partitions: int | None = None,
) -> DataFrame:
    """``n`` typed records ``uuid, name, age, dt, pt`` built on the executors."""
    ids = spark.range(0, n, 1, num_partitions)
    key = row_key(F.col("id")) if repeatable else random_key()
    dt = F.lit(start_ms) + F.col("id") if repeatable else now_millis()
    return ids.select(
        key.alias("uuid"),
        F.lit(GENERATED_NAME).alias("name"),
        F.lit(GENERATED_AGE).alias("age"),
        dt.cast("bigint").alias("dt"),
        F.concat(F.lit(LABEL_PREFIX), (F.col("id") % 10).cast("string")).alias("pt"),
    )
