"""Ordered scans over keys without funnelling a hot key into one task.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one
task; when one key (or one topic partition) holds a large share of all rows,
that task holds it all.  These operators split each key into blocks of a
bounded span of the ordering (a time window, or an offset range), scan each
block independently, and carry values across blocks through a small per-block
summary.  The summary has one row per (key, block), so a hot key contributes
only ``span / block_size`` summary rows, and every window partition is bounded
by the block size instead of the key size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key with at most so many rows is scanned whole in one task.
WHOLE_KEY_ROWS = 100_000


def busy_blocks(df: DataFrame, key: Sequence[str], block: Column, most: int = WHOLE_KEY_ROWS) -> Column | None:
    """``block`` for keys with more than ``most`` rows in ``df``, NULL for others.

    The scans below carry values between blocks, which costs further shuffles;
    with this, only busy keys need them.  None if there is no such key.  The
    keys come from a sketch in one pass: it finds every key with more than a
    thousandth of the rows.  An estimate only steers how rows spread over tasks.
    """
    top = df.select(F.call_function("approx_top_k", F.xxhash64(*key), F.lit(1_000), F.lit(10_000)).alias("top"))
    busy = [r["item"] for r in top.select(F.inline("top")).where(F.col("count") > most).collect()]
    return F.when(F.xxhash64(*key).isin(busy), block) if busy else None


def prior_max(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: str,
    block: Column | None,
    out: str = "prior_max",
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among the key's strictly earlier rows.

    ``order`` must be unique within a key, and ``block`` must never decrease
    along ``order`` within a key (e.g. the first order column cut into fixed
    windows).  Rows without an earlier row get NULL.  A key whose block is NULL,
    or every key if ``block`` is None, is scanned whole (see :func:`busy_blocks`).
    """
    key = list(key)
    if block is None:
        whole = Window.partitionBy(*key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(out, F.max(value).over(whole))
    staged = df.withColumn("__blk", block)
    bkey = key + ["__blk"]
    within = Window.partitionBy(*bkey).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows = staged.withColumn("__in", F.max(value).over(within))
    blocks = staged.where("__blk is not null").groupBy(*bkey).agg(F.max(value).alias("__bmax"))
    carry_w = Window.partitionBy(*key).orderBy("__blk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = blocks.select(*bkey, F.max("__bmax").over(carry_w).alias("__carry"))
    joined = rows.join(carry, bkey, "left")
    return joined.withColumn(out, F.greatest("__in", "__carry")).drop(
        "__blk", "__in", "__carry"
    )


def previous_value(
    df: DataFrame,
    key: Sequence[str],
    order: str,
    value: str,
    block: int | str | None,
    out: str = "previous",
    backwards: bool = False,
) -> DataFrame:
    """Add ``out``: ``value`` of the row with the next lower ``order`` in the key.

    ``order`` is an integer column unique within the key (an offset).  Rows are
    cut into blocks of ``block`` consecutive order values; the first row of
    a block takes the last value of the nearest earlier non-empty block.
    ``block`` may also name a column of blocks, as for :func:`prior_max`, or be None.  With
    ``backwards`` the value is that of the row with the next higher ``order``.
    """
    key = list(key)
    along = lambda c: F.col(c).desc() if backwards else F.col(c)
    if block is None:
        return df.withColumn(out, F.lag(value).over(Window.partitionBy(*key).orderBy(along(order))))
    staged, place = df, block
    if isinstance(block, int):
        staged, place = df.withColumn("__blk", F.call_function("div", F.col(order), F.lit(block))), "__blk"
    bkey = key + [place]
    within = Window.partitionBy(*bkey).orderBy(along(order))
    rows = staged.withColumn("__in", F.lag(value).over(within)).withColumn(
        "__first", F.row_number().over(within) == 1
    )
    last = F.min_by if backwards else F.max_by
    blocks = staged.where(F.col(place).isNotNull()).groupBy(*bkey).agg(last(value, order).alias("__last"))
    carry_w = Window.partitionBy(*key).orderBy(along(place))
    carry = blocks.select(*bkey, F.lag("__last").over(carry_w).alias("__carry"))
    joined = rows.join(carry, bkey, "left")
    return joined.withColumn(
        out, F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__in"))
    ).drop("__blk", "__in", "__first", "__carry")


def with_adaptive_blocks(
    df: DataFrame,
    key: str,
    ms: Column,
    width_ms: int,
    rows_per_block: int = 1_000_000,
    hot_share: float = 0.001,
    sample: DataFrame | None = None,
    total: int | None = None,
) -> DataFrame:
    """Add ``__block``: block numbers along time ``ms``, finer for hot keys.

    Every key is cut into blocks of ``width_ms``.  A key holding more than
    ``hot_share`` of ``total`` rows (so at most ``1 / hot_share`` keys
    qualify) and more than ``rows_per_block`` rows gets a narrower width: its
    time span divided so that a block holds about ``rows_per_block`` of its
    rows.  The hot keys' widths are broadcast; their number is bounded by
    ``1 / hot_share`` whatever the data size.

    Widths only steer how rows spread over tasks, never the result, so the
    per-key counts may come from a cheaper ``sample`` of the rows (default:
    ``df`` itself) and ``total`` may over-count (default: rows of ``df``).
    Blocks never decrease along ``ms`` within a key, as :func:`prior_max`
    requires.
    """
    source = (sample if sample is not None else df).withColumn("__ms", ms)
    staged = df.withColumn("__ms", ms)
    if total is None:
        total = df.count()
    threshold = max(total * hot_share, rows_per_block)
    per_key = source.groupBy(key).agg(
        F.count("*").alias("__n"), F.min("__ms").alias("__lo"), F.max("__ms").alias("__hi")
    )
    hot = per_key.where(F.col("__n") > F.lit(threshold)).select(
        key,
        F.greatest(
            F.lit(1).cast("bigint"),
            F.least(
                F.lit(width_ms).cast("bigint"),
                ((F.col("__hi") - F.col("__lo") + 1) * rows_per_block / F.col("__n")).cast("bigint"),
            ),
        ).alias("__width"),
    )
    joined = staged.join(F.broadcast(hot), key, "left")
    width = F.coalesce(F.col("__width"), F.lit(width_ms).cast("bigint"))
    block = F.call_function("div", F.col("__ms"), width) - F.when(
        F.col("__ms") % width < 0, 1
    ).otherwise(0)
    return joined.withColumn("__block", block).drop("__ms", "__width")


def numbered(
    df: DataFrame, key: Sequence[str], block: Sequence[str], order: str, marked: Column, out: str = "step", last: str = "previous"
) -> DataFrame:
    """Number a key's rows from 1 and add the nearest earlier marked one.

    ``order`` is a column unique within the key that can be compared, such as a
    struct, and the ``block`` columns are its leading parts, so that rows of
    one block stand together.  ``last`` holds the ``order`` value of the
    nearest earlier row for which ``marked`` is true, or NULL.
    """
    key, bkey = list(key), [*key, *block]
    staged = df.withColumn("__marked", F.when(marked, F.col(order)))
    within = Window.partitionBy(*bkey).orderBy(order)
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    rows = staged.withColumns({"__n": F.row_number().over(within), "__in": F.max("__marked").over(before)})
    blocks = staged.groupBy(*bkey).agg(F.count("*").alias("__many"), F.max("__marked").alias("__top"))
    earlier = Window.partitionBy(*key).orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(
        *bkey,
        F.coalesce(F.sum("__many").over(earlier), F.lit(0)).alias("__skip"),
        F.max("__top").over(earlier).alias("__carry"),
    )
    joined = rows.join(carry, bkey)
    return joined.withColumns(
        {out: (F.col("__n") + F.col("__skip")).cast("int"), last: F.coalesce("__in", "__carry")}
    ).drop("__marked", "__n", "__in", "__skip", "__carry")
