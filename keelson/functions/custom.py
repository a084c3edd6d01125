"""Plugging user code into the pipeline: decoders and one-to-one row maps.

A decoder turns the message bytes into a record of a declared type.  The
preferred form is a function from the ``value`` column to a struct column
built from Spark functions, which stays inside generated code.  Opaque
Python decoders are wrapped in a vectorised pandas UDF: Arrow moves whole
batches between the JVM and Python, and the function still sees one record
at a time.  A decoder returns NULL for a record it rejects; the record is
then flagged bad, like with the built-in decoders, and quarantined by the
ingest jobs.

A row map is a one-to-one transform applied to decoded records before the
sinks: either a ``DataFrame -> DataFrame`` function of Spark expressions
(``DataFrame.transform``) or a Python function over rows, run batch-wise in
``mapInPandas``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StructField, StructType

from keelson.session import materialized


@dataclass
class RecordDecoder:
    """A user decoder with its declared output type.

    ``fn`` maps the ``value`` column to a struct column of ``output`` (NULL
    for a record it rejects).  Calling the decoder on a DataFrame adds the
    record's columns plus ``is_bad`` and ``error``, like the built-in ones.
    """

    fn: Callable[[Column], Column]
    output: StructType

    def __call__(self, df: DataFrame, value: str = "value") -> DataFrame:
        staged = df.withColumn("__rec", self.fn(F.col(value)))
        bad = F.col("__rec").isNull()
        return staged.select(
            *[F.col(c) for c in df.columns],
            *[F.col(f"__rec.{f.name}").alias(f.name) for f in self.output.fields],
            bad.alias("is_bad"),
            F.when(bad, F.lit("rejected by the decoder")).alias("error"),
        )


def python_decoder(decode: Callable[[bytes | None], tuple | None], output: StructType) -> RecordDecoder:
    """Wrap a per-message Python function as a vectorised decoder.

    ``decode`` gets the raw bytes (or None) and returns a tuple in the order
    of ``output``'s fields, or None to reject the message.  It runs on the
    executors, so it must be importable there or defined inside a function
    (then it travels with the task).
    """
    names = output.fieldNames()
    flagged = StructType([*output.fields, StructField("__ok", BooleanType())])

    kinds = to_arrow_schema(flagged)

    def run_batch(values: pa.Array) -> pa.Array:
        records = [decode(v) for v in values.to_pylist()]
        rows = [None if r is None else dict(zip(names, r)) for r in records]
        rows = [{"__ok": False} if r is None else {**r, "__ok": True} for r in rows]
        return pa.array(rows, pa.struct(list(kinds)))

    run = F.arrow_udf(run_batch, flagged)

    def fn(value: Column) -> Column:
        rec = run(value)
        return F.when(rec["__ok"], F.struct(*[rec[n].alias(n) for n in names]))

    return RecordDecoder(fn, output)


def split_messages(messages: DataFrame, split: Callable[[bytes], Iterable[bytes]], value: str = "value") -> DataFrame:
    """One row per part that ``split`` finds in each message.

    ``value`` becomes the part's bytes and ``part`` its number, from 1; the
    other columns are repeated.  ``split`` runs as a table function beside each
    message, so parts are passed on one by one, however many there are.
    """

    class Parts:
        def eval(self, message):
            for number, part in enumerate(split(message), 1):
                yield number, part

    parts = F.udtf(Parts, returnType="part int, __part binary")(F.col(value).outer())
    return messages.lateralJoin(parts).drop(value).withColumnRenamed("__part", value)


def decode_bundles(
    messages: DataFrame, split: Callable[[bytes], Iterable[bytes]], decoder: Callable[[DataFrame], DataFrame], quarantine: str
) -> DataFrame:
    """Decode messages that hold several records each, with the user's own code.

    ``split`` cuts a message into records and ``decoder`` decodes each by itself,
    so a bad one leaves its neighbours good.  Bad parts also go to the folder
    ``quarantine`` with their raw bytes and position.
    """
    decoded = materialized(decoder(split_messages(messages, split)), "bundles")
    decoded.where("is_bad").write.parquet(quarantine)
    return decoded


def map_rows(
    df: DataFrame, fn: Callable[[dict], dict], output: StructType | str
) -> DataFrame:
    """Apply a one-to-one Python function over rows, a batch at a time.

    ``fn`` takes a row as a dict and returns the output row as a dict; it
    runs inside ``mapInArrow`` on the executors.
    """

    schema = output if isinstance(output, StructType) else StructType.fromDDL(output)
    kinds = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pylist([fn(r) for r in batch.to_pylist()], schema=kinds)

    return df.mapInArrow(run, schema)
