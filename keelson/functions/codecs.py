"""Record codecs: comma-separated text <-> typed columns.

Two decoders read the same wire format, ``uuid,name,age,dt,pt`` with no
header, and differ on the edges:

* :func:`split_decode` is the strict positional splitter: no quoting, no
  trimming, trailing empty fields dropped, extra fields ignored.
* :func:`csv_decode` parses RFC-4180 style CSV against a declared schema:
  double-quoted fields may hold commas, ``""`` is a quote, an unquoted empty
  field is NULL and the record must have exactly as many fields as the schema.

Both flag a record they reject (``is_bad``/``error``) instead of failing the
job, so a caller can quarantine it.  Both are pure column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from keelson.functions.scalars import split_fields, strict_int, utf8_text

# The typed record of the topic: key uuid, partition pt, event time dt (epoch ms).
TYPED_DDL = "uuid STRING, name STRING, age INT, dt BIGINT, pt STRING"
# The same record with every column kept as text, as the text tables store it.
TEXT_DDL = "uuid STRING, name STRING, age STRING, dt STRING, pt STRING"
RECORD_COLUMNS = ["uuid", "name", "age", "dt", "pt"]

# One CSV field: a double-quoted run (quotes doubled inside) or an unquoted
# run free of commas and quotes.  Possessive quantifiers keep long fields from
# backtracking.
_QUOTED = r'"(?:[^"]++|"")*+"'
_UNQUOTED = r'[^,"]*+'
_FIELD = f"({_QUOTED}|{_UNQUOTED})"


def csv_record_pattern(n_fields: int) -> str:
    """Regular expression matching a whole record of exactly ``n_fields``."""
    return r"\A" + ",".join([_FIELD] * n_fields) + r"\z"


def _unquote(raw: Column) -> Column:
    """Raw CSV field text to its value; an unquoted empty field is NULL."""
    unquoted = F.regexp_replace(
        F.substring(raw, F.lit(2), F.length(raw) - 2), '""', '"'
    )
    return F.when(raw.startswith('"'), unquoted).when(raw != "", raw)


def _typed(text: Column, data_type) -> Column:
    if isinstance(data_type, IntegerType):
        return strict_int(text, "int")
    if isinstance(data_type, LongType):
        return strict_int(text, "bigint")
    if isinstance(data_type, StringType):
        return text
    return text.try_cast(data_type)


def _split_stages(df: DataFrame, value: str) -> DataFrame:
    """Named parse steps of the strict splitter, one projection each."""
    raw = F.col(value)
    staged = df.withColumn("__text", utf8_text(raw)).withColumn(
        "__parts", split_fields(F.col("__text"))
    )
    parts = F.col("__parts")
    staged = staged.select(
        "*",
        F.get(parts, 0).alias("__uuid"),
        strict_int(F.get(parts, 2), "int").alias("__age"),
        strict_int(F.get(parts, 3), "bigint").alias("__dt"),
    )
    ok = (
        (F.size(parts) >= 5)
        & (F.col("__uuid") != "")
        & F.col("__age").isNotNull()
        & F.col("__dt").isNotNull()
    )
    return staged.withColumn("__ok", F.coalesce(ok, F.lit(False)))


def split_decode(df: DataFrame, value: str = "value") -> DataFrame:
    """Decode ``value`` bytes with the strict splitter into the typed record.

    Adds ``uuid, name, age, dt, pt, is_bad, error`` to ``df``.  A record is bad
    when the value is NULL, empty or not UTF-8, has fewer than five fields,
    an empty uuid, or an age/dt that is not a 32/64-bit integer.  Text fields
    are kept exactly (case, blanks, line breaks).  Bad rows have NULL record
    columns and a reason in ``error``.
    """
    raw = F.col(value)
    staged = _split_stages(df, value)
    parts, ok = F.col("__parts"), F.col("__ok")
    error = (
        F.when(ok, F.lit(None).cast("string"))
        .when(raw.isNull(), F.lit("null value"))
        .when(F.col("__text").isNull(), F.lit("invalid utf-8"))
        .when(F.col("__text") == "", F.lit("empty value"))
        .when(
            F.size(parts) < 5,
            F.concat(F.lit("fewer than 5 fields: "), F.size(parts).cast("string")),
        )
        .when(F.col("__uuid") == "", F.lit("empty uuid"))
        .when(F.col("__age").isNull(), F.lit("age is not a 32-bit integer"))
        .otherwise(F.lit("dt is not a 64-bit integer"))
    )
    return staged.select(
        *[F.col(c) for c in df.columns],
        F.when(ok, F.col("__uuid")).alias("uuid"),
        F.when(ok, F.get(parts, 1)).alias("name"),
        F.when(ok, F.col("__age")).alias("age"),
        F.when(ok, F.col("__dt")).alias("dt"),
        F.when(ok, F.get(parts, 4)).alias("pt"),
        (~ok).alias("is_bad"),
        error.alias("error"),
    )


def split_decode_good(df: DataFrame, value: str = "value") -> DataFrame:
    """Only the records the strict splitter accepts, with ``df``'s other columns.

    Rejected rows are dropped by generating zero rows for them rather than
    by a filter, so that the optimizer cannot copy the whole parse into a
    pushed-down predicate and evaluate it twice.
    """
    staged = _split_stages(df, value)
    parts = F.col("__parts")
    record = F.struct(
        F.col("__uuid").alias("uuid"),
        F.get(parts, 1).alias("name"),
        F.col("__age").alias("age"),
        F.col("__dt").alias("dt"),
        F.get(parts, 4).alias("pt"),
    )
    keep = [c for c in df.columns if c != value]
    return staged.select(*keep, F.inline(F.when(F.col("__ok"), F.array(record))))


def csv_decode_text(
    df: DataFrame, text: Column, schema: StructType | str = TYPED_DDL
) -> DataFrame:
    """Parse the text column ``text`` as one CSV record under ``schema``.

    Adds the schema's columns plus ``is_bad`` and ``error``.  The record must
    have exactly ``len(schema)`` fields.  Integer columns accept an optional
    sign and ASCII digits in range; empty gives NULL.  Text columns are kept
    exactly as decoded.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    n = len(schema.fields)
    pattern = csv_record_pattern(n)
    # Each step is its own projection over named columns, so that no
    # expression is repeated inside another one.
    staged = df.withColumn("__csv", text).withColumn("__quoted", F.col("__csv").contains('"'))
    line, quoted = F.col("__csv"), F.col("__quoted")
    # Lines without a quote are plain comma lists: split once.  Only quoted
    # lines pay for the full CSV grammar.
    staged = staged.withColumn("__parts", F.split(line, ",", -1))
    staged = staged.select(
        "*",
        F.when(quoted, line.rlike(pattern))
        .otherwise(F.size(F.col("__parts")) == n)
        .alias("__wf"),
        *[
            F.when(quoted, F.regexp_extract(line, pattern, i + 1))
            .otherwise(F.get(F.col("__parts"), i))
            .alias(f"__r{i}")
            for i in range(n)
        ],
    )
    staged = staged.select("*", *[_unquote(F.col(f"__r{i}")).alias(f"__v{i}") for i in range(n)])
    staged = staged.select(
        "*", *[_typed(F.col(f"__v{i}"), f.dataType).alias(f"__t{i}") for i, f in enumerate(schema.fields)]
    )
    error = F.when(line.isNull(), F.lit("not text")).when(
        ~F.col("__wf"), F.lit(f"not a CSV record of {n} fields")
    )
    for i, f in enumerate(schema.fields):
        if not isinstance(f.dataType, StringType):
            error = error.when(
                (F.col(f"__v{i}") != "") & F.col(f"__t{i}").isNull(),
                F.lit(f"{f.name} is not a valid {f.dataType.simpleString()}"),
            )
    staged = staged.withColumn("error", error)
    ok = F.col("error").isNull()
    return staged.select(
        *[F.col(c) for c in df.columns],
        *[F.when(ok, F.col(f"__t{i}")).alias(f.name) for i, f in enumerate(schema.fields)],
        (~ok).alias("is_bad"),
        F.col("error"),
    )


def csv_decode(
    df: DataFrame, schema: StructType | str = TYPED_DDL, value: str = "value"
) -> DataFrame:
    """Decode ``value`` bytes as one headerless CSV record under ``schema``.

    The bytes must be non-empty UTF-8; one trailing ``\\n`` or ``\\r\\n`` is
    removed before parsing.
    """
    raw = F.col(value)
    text = utf8_text(raw)
    line = F.regexp_replace(text, r"\r?\n\z", "")
    out = csv_decode_text(df, F.when(text != "", line), schema)
    reason = (
        F.when(raw.isNull(), F.lit("null value"))
        .when(text.isNull(), F.lit("invalid utf-8"))
        .when(text == "", F.lit("empty value"))
        .otherwise(F.col("error"))
    )
    return out.withColumn("error", reason)


def clean_file_line(line: Column) -> Column:
    """Strip a leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, r"\A\x{FEFF}", ""), r"\r\z", "")


def is_blank(text: Column) -> Column:
    """True for an empty or all-blank line."""
    return text.rlike(r"\A[ \t]*\z")


def encode_line(cols: Sequence[str | Column] = RECORD_COLUMNS) -> Column:
    """Render columns as one comma-separated line, the inverse of split_decode.

    A NULL field is written as empty text; nothing is quoted or escaped.
    ``concat_ws`` alone would skip NULLs and shift the fields, hence the
    ``coalesce``.
    """
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit("")) for c in cols]
    return F.concat_ws(",", *parts)
