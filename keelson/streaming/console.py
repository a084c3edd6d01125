"""Printing rows where they are, as a streaming print sink does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def print_rows(df: DataFrame) -> None:
    """Print every row, untruncated, from the tasks that hold them.

    Each task writes its own rows to its standard output as ``a | b | c``
    (NULL spelled out); nothing is collected to the driver, so the print
    scales with the cluster.  Spark makes the lines and hands them over in
    Arrow batches, so that Python prints many rows at a time.  The task-side
    function is self-contained so that executors need nothing of this package.
    """
    shown = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("NULL")) for c in df.columns]

    def emit(batches):
        for batch in batches:
            if batch.num_rows:
                print("\n".join(batch.column(0).to_pylist()))
            yield batch.slice(0, 0)

    lines = df.select(F.make_valid_utf8(F.concat_ws(" | ", *shown)).alias("line"))
    lines.mapInArrow(emit, "line string").write.format("noop").mode("overwrite").save()
