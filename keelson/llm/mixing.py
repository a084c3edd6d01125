"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected in the mix as often as the source's
target exceeds its size.  Walking through a source's documents, these
expectations add up; with one random offset per source, a document is emitted
once per integer that the running sum crosses.  Documents of like size stand
together in that walk, so the words taken stay close to the target.

The running sum is taken in two steps: within small cells of a source, and
over the cells' totals.  No task ever holds a whole source.  Sums are integers,
so reruns and other partitionings give the same mix.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.storage import stored
from keelson.llm.words import WORD_PATTERN

UNIT = 1 << 24
_RESULT = ("mix_size", "mix_source_size", "mix_target", "mix_copies")


def targets(sizes: DataFrame, weights: tuple[float, ...], most_times: float) -> DataFrame:
    """Share the total size among sources by weight, none above ``most_times`` its own size.

    ``sizes`` has one row per source (``mix_key, mix_source_size``); sources in
    the order of their key take the weights in turn.  What a capped source can't
    take goes to the others by weight.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    turn = F.row_number().over(Window.orderBy("mix_key")) - 1
    own = sizes.withColumn("weight", F.element_at(cycle, (turn % len(weights) + 1).cast("int"))).withColumn("cap", F.col("mix_source_size") * float(most_times))
    everything = Window.partitionBy()
    tightest = Window.orderBy(F.col("cap") / F.col("weight"), "mix_key")
    before = tightest.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("mix_source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    others = F.sum("weight").over(tightest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    capped = own.withColumn("full", F.col("cap") <= left / others * F.col("weight"))
    room = F.sum("mix_source_size").over(everything) - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything)
    free = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("cap")).otherwise(F.greatest(room, F.lit(0.0)) / free * F.col("weight"))
    return capped.select("mix_key", "mix_source_size", target.alias("mix_target"))


def mix(docs: DataFrame, weights: tuple[float, ...], id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", most_times: float = 3.0, seed: int = 0) -> DataFrame:
    """Every document with the number of copies it has in the mix.

    Adds ``mix_size`` (words; null text: 0), ``mix_source_size``, ``mix_target``
    (its source's target in words) and ``mix_copies``; columns of these names in
    the input are replaced, all others are returned unchanged.  A null source is
    one source, the last.  A source without words has target 0 and no copies.
    Rows with equal ids are separate documents, told apart by their texts.
    """
    source, text = docs[source_col].cast("string"), docs[text_col]
    # Under other names meanwhile, as the input's columns may have any.
    given = {f"given_{k}": c for k, c in enumerate(c for c in docs.columns if c not in _RESULT)}
    rows = docs.select(
        *[docs[c].alias(name) for name, c in given.items()],
        *[value.alias(name) for name, value in {
            "mix_id": docs[id_col],
            "mix_text": F.xxhash64(text),
            "mix_key": F.concat(F.when(source.isNull(), "1").otherwise("0"), F.coalesce(source, F.lit(""))),
            "mix_size": F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long"),
        }.items()],
    )
    parts = math.isqrt(docs.count()) // 32 + 1
    rows = rows.withColumns({"mix_class": F.floor(F.log2(F.col("mix_size") + 1) * 8), "mix_part": F.pmod(F.xxhash64("mix_id"), F.lit(parts))})
    cell = ["mix_key", "mix_class", "mix_part"]
    cells = stored(rows.groupBy(*cell).agg(F.count("*").alias("n"), F.sum("mix_size").alias("size")), "mix-cells")
    goals = targets(cells.groupBy("mix_key").agg(F.sum("size").alias("mix_source_size")), weights, most_times)
    chance = F.when(F.col("mix_source_size") > 0, F.round(F.col("mix_target") / F.col("mix_source_size") * UNIT)).otherwise(0).cast("long")
    so_far = Window.partitionBy("mix_key").orderBy("mix_class", "mix_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.withColumn("mix_before", F.coalesce(F.sum("n").over(so_far), F.lit(0))).drop("n", "size")
    starts = starts.join(goals, "mix_key").withColumns({"mix_chance": chance, "mix_offset": F.pmod(F.xxhash64("mix_key", F.lit(seed)), F.lit(UNIT))})
    place = F.col("mix_before") + F.row_number().over(Window.partitionBy(*cell).orderBy("mix_size", "mix_id", "mix_text"))
    total = F.col("mix_offset") + place * F.col("mix_chance")
    copies = F.floor(total / F.lit(UNIT)) - F.floor((total - F.col("mix_chance")) / F.lit(UNIT))
    mixed = rows.join(starts, cell).withColumn("mix_copies", copies.cast("long"))
    return mixed.select(*[F.col(name).alias(c) for name, c in given.items()], *_RESULT)


def mixed_documents(docs: DataFrame, weights: tuple[float, ...], **options) -> DataFrame:
    """The mix itself: each document once per copy, with the input's columns."""
    copies = mix(docs, weights, **options).where("mix_copies > 0")
    repeated = copies.withColumn("mix_copies", F.explode(F.sequence(F.lit(1), F.col("mix_copies").cast("int"))))
    return repeated.select(*docs.columns)


def source_mix(spark, tables_dir: str) -> DataFrame:
    """Words that a 5 : 2 : 1 mix of the sources takes from each document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    taken = (F.col("mix_copies") * F.col("mix_size")).alias("taken")
    return mix(docs, (5, 2, 1)).select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"), taken)
