"""Newest record per key: the one reduction a keyed table performs.

On a key conflict the whole row with the greatest ordering tuple wins.  The
tuple is the table's ordering value followed by tie-breakers (commit and
arrival sequence, or the message's arrival position), so ties go to the later
arrival.  A NULL ordering value ranks lowest, because Spark orders NULL struct
fields first.

The reduction is a single ``groupBy(key).agg(max(struct(...)))``: Spark
combines rows map-side before the one shuffle on the key, so a hot key that
sends a large share of all records is reduced to one row per task before it
reaches the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OrderItem = str | Column


def _order_col(item: OrderItem) -> Column:
    return F.col(item) if isinstance(item, str) else item


def latest_by(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[OrderItem],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the row whose ``order`` tuple is greatest.

    ``order`` items are column names or expressions, compared left to right
    (expressions such as ``col('dt').cast('string')`` give text ordering).
    ``columns`` are the payload columns returned besides the key (default:
    all other columns).  Rows that are exact copies reduce to one.
    """
    key = list(key)
    columns = [c for c in (columns or df.columns) if c not in key]
    ordered = [_order_col(o).alias(f"__o{i}") for i, o in enumerate(order)]
    packed = F.struct(*ordered, *[F.col(c) for c in columns])
    winners = df.groupBy(*key).agg(F.max(packed).alias("__w"))
    return winners.select(*key, *[F.col(f"__w.{c}").alias(c) for c in columns])


def text_order(column: str) -> Column:
    """Order a value by its decimal text, character by character.

    ``'999'`` beats ``'1000'`` and a shorter prefix is smaller, so a time in
    seconds loses to the same time in milliseconds.
    """
    return F.col(column).cast("string")
