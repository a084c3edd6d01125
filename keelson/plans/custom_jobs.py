"""User code in the pipeline: a custom message decoder and a custom row map.

Both jobs read the topic table ``feed_messages``.  The decoder job plugs a
user's per-message decoder (plain Python, declared output type) into the
topic source in place of the built-in decoders; the row-map job applies a
user's one-to-one transform to decoded records before they would reach a
table sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from keelson.functions.codecs import RECORD_COLUMNS
from keelson.functions.custom import decode_bundles, map_rows, python_decoder
from keelson.session import new_run_dir
from keelson.sources.tables import load
from keelson.sources.topic import POSITION, distinct_messages, good_records

TYPED = StructType(
    [
        StructField("uuid", StringType()),
        StructField("name", StringType()),
        StructField("age", IntegerType()),
        StructField("dt", LongType()),
        StructField("pt", StringType()),
    ]
)
TEXT = StructType([StructField(c, StringType()) for c in RECORD_COLUMNS])


def comma_record_decoder():
    """A user decoder in plain Python: split on commas into the typed record.

    Drops trailing empty fields, ignores fields after the fifth and rejects
    short records or non-integer age and dt, as a hand-written per-message
    decoder for this topic would.
    """

    def decode(value):
        if not value:
            return None
        try:
            text = value.decode("utf-8")
        except UnicodeDecodeError:
            return None
        parts = text.split(",")
        while parts and parts[-1] == "":
            parts.pop()
        if len(parts) < 5 or not parts[0]:
            return None
        for number in parts[2:4]:
            digits = number[1:] if number[:1] in ("+", "-") else number
            if not (digits.isascii() and digits.isdigit()):
                return None
        age, dt = int(parts[2]), int(parts[3])
        if not (-(2**31) <= age < 2**31 and -(2**63) <= dt < 2**63):
            return None
        return (parts[0], parts[1], age, dt, parts[4])

    return python_decoder(decode, TYPED)


def custom_decoder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic decoded by a user's own decoder plugged into the source."""
    messages = distinct_messages(load(spark, tables_dir, "feed_messages").select(*POSITION, "value"))
    decoded = comma_record_decoder()(messages)
    return decoded.select(*POSITION, *RECORD_COLUMNS, "is_bad")


def decode_line_bundles(bundles: DataFrame) -> DataFrame:
    """Records of bundled messages, one per line, with the user's splitter and decoder.

    Takes ``partition, bundle, value``; parts are numbered from 1 within their
    bundle, empty ones included.
    """

    def lines(value):
        return bytes(value or b"").split(b"\n")

    quarantine = f"{new_run_dir(bundles.sparkSession, 'bundles')}/quarantine"
    decoded = decode_bundles(bundles, lines, comma_record_decoder(), quarantine)
    return decoded.select("partition", "bundle", "part", *RECORD_COLUMNS, "is_bad")


def custom_row_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records passed through a user's one-to-one row transform."""
    good = good_records(load(spark, tables_dir, "feed_messages")).select(*RECORD_COLUMNS)

    def to_text(row):
        return {c: None if row[c] is None else str(row[c]) for c in ("uuid", "name", "age", "dt", "pt")}

    return map_rows(good, to_text, TEXT)
