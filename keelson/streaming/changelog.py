"""A change log of an upserted stream: what each record did to its person's row.

Every batch compares its records with the row each key had just before them, in
order of arrival.  That row comes from a table of current rows, kept beside the
log.  A record may arrive before ones of earlier batches, since a batch isn't cut
by time; its key's logged records are then taken again, so the log doesn't
depend on where batches are cut.  Hot keys are scanned in blocks of time.

Per batch the log is written first and the table of current rows last, and a
batch that this table has committed is skipped: a restart repeats or loses none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from keelson.functions.codecs import RECORD_COLUMNS, TYPED_DDL
from keelson.functions.scalars import epoch_millis
from keelson.lake.table import _folders, text_table
from keelson.operators.latest import latest_by
from keelson.operators.scan import WHOLE_KEY_ROWS, busy_blocks, prior_max
from keelson.sources.topic import ARRIVAL, POSITION, good_records
from keelson.streaming.console import print_rows
from keelson.streaming.ingest import arrival_columns, checkpoint_stream_id

BLOCK_MS = 60_000
BUCKETS = 64
OLD_VALUES = ["name", "age", "dt", "pt"]
LOG_DDL = f"partition INT, offset BIGINT, timestamp TIMESTAMP_NTZ, {TYPED_DDL}, change STRING, old_name STRING, old_age INT, old_dt BIGINT, old_pt STRING, batch BIGINT"


def changes_of(records: DataFrame, most: int = WHOLE_KEY_ROWS) -> DataFrame:
    """Add ``change`` and the ``old_`` columns to records with their arrival.

    ``insert`` for a key's first record, ``late`` if an earlier one has a greater
    ``dt``, else ``update``.  The old values are those of the earlier record with
    the greatest ``dt``, the last arrival among equals.  Keys with more than
    ``most`` records are scanned in blocks of time.
    """
    ms = epoch_millis("timestamp", records.schema["timestamp"].dataType)
    block = busy_blocks(records, ["uuid"], F.floor(ms / BLOCK_MS), most)
    packed = ["dt", *ARRIVAL, "name", "age", "pt"]
    others = [c for c in records.columns if c not in packed]
    # Only the packed row is shuffled, not its columns as well.
    staged = records.select(*others, F.struct(*packed).alias("__row"), (F.lit(None) if block is None else block).alias("__block"))
    seen = prior_max(staged, ["uuid"], [f"__row.{c}" for c in ARRIVAL], "__row", None if block is None else F.col("__block"), out="__old")
    old = F.col("__old")
    change = F.when(old.isNull(), "insert").when(old["dt"] > F.col("__row.dt"), "late").otherwise("update")
    columns = [F.col(f"__row.{c}" if c in packed else c).alias(c) for c in records.columns]
    return seen.select(*columns, change.alias("change"), *[old[c].alias(f"old_{c}") for c in OLD_VALUES])


class ChangeLog:
    """``foreachBatch`` sink that writes the change log below ``path``.

    ``report`` is given each batch's late records.
    """

    def __init__(self, spark: SparkSession, path: str, checkpoint: str, report: Callable[[DataFrame], None] = print_rows):
        self.spark = spark
        self.path = path
        self.checkpoint = checkpoint
        self.report = report
        # A key's bucket never changes, so its row never moves.
        schema = StructType([*StructType.fromDDL(TYPED_DDL), StructField("bucket", StringType())])
        self.current = text_table(spark, f"{path}/current", "current_rows", schema, partition="bucket", merge_on_read=True, compact_every=10, retain_commits=1)

    def _logged(self, upto: int) -> DataFrame:
        try:
            rows = self.spark.read.schema(LOG_DDL).option("recursiveFileLookup", "true").parquet(f"{self.path}/log")
        except AnalysisException:  # nothing written yet
            rows = self.spark.createDataFrame([], LOG_DDL)
        rows = rows.where(F.col("batch") < upto)
        # A batch writes each position once, so one batch is read as it stands.
        if sum(int(n.removeprefix("part-")) < upto for n in _folders(self.spark, f"{self.path}/log")) < 2:
            return rows
        # A position written again counts as written last.  Its rows are brought
        # together first, or each reading task would sort all of its input too.
        return latest_by(rows.repartition(*POSITION), POSITION, ["batch"])

    def read(self) -> DataFrame:
        """The log so far, one row per record."""
        return self._logged(2**62)

    def _frontier(self, batch_id: int) -> DataFrame:
        """The last arrival before batch ``batch_id``, if there is any."""
        ddl = "timestamp TIMESTAMP_NTZ, partition INT, offset BIGINT"
        return self.spark.read.schema(ddl).parquet(f"{self.path}/frontier/{batch_id - 1}") if batch_id else self.spark.createDataFrame([], ddl)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        stream = checkpoint_stream_id(self.spark, self.checkpoint)
        if self.current.already_committed(stream, batch_id):
            return
        new = good_records(batch).withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz")).persist()
        try:
            arrival = F.struct(*ARRIVAL)
            before = self._frontier(batch_id).select(arrival.alias("at")).first()
            rows, fresh = new, F.lit(True)
            if before is not None:
                last = F.struct(*[F.lit(v).cast(new.schema[c].dataType).alias(c) for c, v in before["at"].asDict().items()])
                columns = [*ARRIVAL, *RECORD_COLUMNS]
                behind = new.where(arrival <= last).select("uuid").distinct()
                again = self._logged(batch_id).join(behind, "uuid", "left_semi").select(*columns, F.lit("again").alias("from"))
                keys = new.select("uuid").distinct().join(behind, "uuid", "left_anti")
                held = self.current.snapshot(hidden=True).join(keys, "uuid", "left_semi")
                at = F.expr("timestampadd(MICROSECOND, _ts, TIMESTAMP_NTZ '1970-01-01 00:00:00')")
                held = held.select(at.alias("timestamp"), F.col("_part").alias("partition"), F.col("_off").alias("offset"), *RECORD_COLUMNS, F.lit("held").alias("from"))
                rows = new.join(again.select(*POSITION), POSITION, "left_anti").withColumn("from", F.lit("new"))
                rows = rows.unionByName(again).unionByName(held)
                fresh = F.col("from") == "new"
            else:
                rows = rows.withColumn("from", F.lit("new"))
            folder = f"{self.path}/log/part-{batch_id}"
            changed = changes_of(rows).where(F.col("from") != "held")
            changed.withColumns({"batch": F.lit(batch_id).cast("long"), "fresh": fresh}).write.mode("overwrite").parquet(folder)
            written = self.spark.read.parquet(folder)
            self.report(written.where(F.col("fresh") & (F.col("change") == "late")).select(*POSITION, "uuid", "dt", "old_dt"))
            seen = new.select(arrival.alias("at"))
            if before is not None:
                seen = seen.union(self.spark.range(1).select(last.alias("at")))
            seen.agg(F.max("at").alias("at")).where("at is not null").select("at.*").write.mode("overwrite").parquet(f"{self.path}/frontier/{batch_id}")
            bucket = F.pmod(F.xxhash64("uuid"), F.lit(BUCKETS)).cast("string")
            self.current.upsert(arrival_columns(new).withColumn("bucket", bucket), stream, batch_id)
        finally:
            new.unpersist()
