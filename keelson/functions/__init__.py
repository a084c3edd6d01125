"""Column expressions: strict scalar parsing, record codecs and generators."""

from keelson.functions.codecs import (
    RECORD_COLUMNS,
    TEXT_DDL,
    TYPED_DDL,
    clean_file_line,
    csv_decode,
    csv_decode_text,
    encode_line,
    is_blank,
    split_decode,
    split_decode_good,
)
from keelson.functions.scalars import (
    epoch_day_of_millis,
    epoch_millis,
    field_count,
    floor_div,
    split_fields,
    strict_int,
    utc_day,
    utf8_text,
)

__all__ = [
    "RECORD_COLUMNS",
    "TEXT_DDL",
    "TYPED_DDL",
    "clean_file_line",
    "csv_decode",
    "csv_decode_text",
    "encode_line",
    "epoch_day_of_millis",
    "epoch_millis",
    "field_count",
    "floor_div",
    "is_blank",
    "split_decode",
    "split_decode_good",
    "split_fields",
    "strict_int",
    "utc_day",
    "utf8_text",
]
