"""Backfill files: headerless record files read one row per physical line.

Lines arrive as ``(path, line_no, line)`` rows: the file, the 1-based line
number and the line text without its ``\n``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelson.functions.codecs import TYPED_DDL, clean_file_line, csv_decode_text, is_blank


def scan_record_lines(lines: DataFrame, schema: StructType | str = TYPED_DDL, keep_line: bool = False) -> DataFrame:
    """Decode backfill lines as headerless CSV records under ``schema``.

    A leading byte-order mark and one trailing ``\\r`` are removed; lines that
    are then empty or blank give no row.  Every other line gives one row with
    its ``path`` and ``line_no``, the schema's columns and ``is_bad``/``error``
    (a header line is bad, since its age is not a number).  ``keep_line`` also
    returns the line as it was.
    """
    cleaned = lines.withColumn("__line", clean_file_line(F.col("line")))
    kept = cleaned.where(~is_blank(F.col("__line")))
    decoded = csv_decode_text(kept, F.col("__line"), schema)
    return decoded.drop("__line") if keep_line else decoded.drop("__line", "line")
