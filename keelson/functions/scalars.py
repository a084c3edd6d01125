"""Strict scalar conversions used by the record decoders.

All of these are plain Spark column expressions, so they run inside
whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

# An optional sign followed by ASCII digits only; \A and \z anchor the whole
# text (a bare $ would also match before a final line break).
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

MILLIS_PER_DAY = 86_400_000


def utf8_text(value: Column) -> Column:
    """Bytes to text, or NULL when the bytes are not valid UTF-8.

    Casting binary to string only relabels the bytes, so validity is checked
    explicitly instead of silently replacing bad sequences.
    """
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def strict_int(text: Column, type_name: str = "int") -> Column:
    """Parse text as a signed integer of the given type, or NULL.

    Accepts an optional ``+``/``-`` and ASCII digits only (no blanks, no
    decimal point); values outside the type's range give NULL.  ``+012``
    gives 12.
    """
    # One pass over the text: the pattern's group is empty unless the whole
    # text matches, and the cast turns empty text into NULL.
    return F.regexp_extract(text, r"\A([+-]?[0-9]+)\z", 1).try_cast(type_name)


def split_fields(text: Column) -> Column:
    """Split at every comma with no quoting, dropping trailing empty fields.

    This is the classic ``String.split(",")`` rule: ``"a,b,,"`` has two
    fields.  An empty or all-comma text gives one empty field here; use
    :func:`field_count` for the number of fields, which is 0 for it.
    """
    return F.split(F.rtrim(text, F.lit(",")), ",", -1)


def field_count(text: Column) -> Column:
    """Number of fields :func:`split_fields` finds; 0 for empty or all-comma text."""
    trimmed = F.rtrim(text, F.lit(","))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, ",", -1)))


def epoch_millis(ts: str, ts_type: DataType) -> Column:
    """Epoch milliseconds of timestamp column ``ts``, independent of the session time zone.

    ``TIMESTAMP_NTZ`` values are read as UTC wall-clock times.
    """
    if isinstance(ts_type, TimestampNTZType):
        return F.expr(
            f"timestampdiff(MILLISECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', `{ts}`)"
        )
    return F.unix_millis(F.col(ts))


def utc_day(ts: Column, ts_type: DataType) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    if isinstance(ts_type, TimestampNTZType):
        return F.to_date(ts)
    return F.date_from_unix_date(floor_div(F.unix_millis(ts), MILLIS_PER_DAY).cast("int"))


def floor_div(value: Column, divisor: int) -> Column:
    """Exact integer floor division of a BIGINT by a positive constant.

    Uses integral ``div`` (truncating) and corrects negative remainders, so
    no intermediate value can overflow.
    """
    truncated = F.call_function("div", value, F.lit(divisor))
    return F.when(value % divisor < 0, truncated - 1).otherwise(truncated)


def epoch_day_of_millis(ms: Column) -> Column:
    """Days since 1970-01-01 (UTC) of an epoch-millisecond BIGINT."""
    return floor_div(ms, MILLIS_PER_DAY)
