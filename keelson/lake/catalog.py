"""Publishing tables to the Spark catalog and keeping their partitions current.

A copy-on-write table is published as one external, partitioned Parquet
table; a merge-on-read table as ``<name>_ro`` (compacted data only, the same
kind of table) and ``<name>_rt`` (a view merging it with ``<name>_log``, the
log records that wait for compaction).
Each catalog partition points at the partition's current version folder, so
publishing a commit means adding, relocating or dropping the partitions it
touched and refreshing cached metadata.

:func:`partition_plan` states the differences between the partitions a table
should list and those a catalog lists, as a DataFrame; :class:`CatalogSync`
keeps a table's entry in the session catalog current (in-memory, or Hive when
the session has Hive support), and :func:`publish_rows` publishes any rows.  Catalog statements run on the driver, one per changed
partition: their number is bounded by the partitions a commit touches.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelson.lake.table import LakeTable, _escape_path_name, _sql_text, newest_folder
from keelson.session import materialized

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


#: Marks the catalog entries that this library may replace or drop.
PUBLISHED_KEY = "keelson.published"
PUBLISHED = f"'{PUBLISHED_KEY}' = 'true'"


def partition_name(part: str = "pt"):
    """Catalog name of a partition value: NULL becomes the default partition."""
    return F.coalesce(F.col(part), F.lit(NULL_PARTITION))


def desired_partitions(rows: DataFrame, table_path: str, part: str = "pt") -> DataFrame:
    """Distinct partitions of ``rows`` with their expected locations."""
    name = partition_name(part)
    return rows.select(name.alias("partition_value")).distinct().select(
        "partition_value",
        F.concat(F.lit(f"{table_path.rstrip('/')}/{part}="), F.col("partition_value")).alias(
            "location"
        ),
    )


def partition_plan(desired: DataFrame, listed: DataFrame) -> DataFrame:
    """Catalog changes that make ``listed`` partitions equal ``desired`` ones.

    Both inputs have ``partition_value, location``.  A desired partition not
    listed is an ``add``; a listed one not desired a ``drop``; a listed one at
    another location a ``relocate``.  ``location`` is the desired location
    (NULL for drops).  Names compare exactly.
    """
    d = desired.select("partition_value", F.col("location").alias("__want"))
    listed_once = listed.groupBy("partition_value").agg(F.max("location").alias("__have"))
    j = d.join(listed_once, "partition_value", "full_outer")
    action = (
        F.when(F.col("__have").isNull() & F.col("__want").isNotNull(), F.lit("add"))
        .when(F.col("__want").isNull(), F.lit("drop"))
        .when(F.col("__want") != F.col("__have"), F.lit("relocate"))
    )
    return j.select(
        "partition_value", action.alias("action"), F.col("__want").alias("location")
    ).where(F.col("action").isNotNull())


def _unescape(name: str) -> str:
    return re.sub(r"%([0-9A-Fa-f]{2})", lambda m: chr(int(m.group(1), 16)), name)


def _spec(part: str, value: str | None) -> str:
    return f"{part}={_sql_text(NULL_PARTITION if value is None else value)}"


class CatalogSync:
    """Keeps catalog entries of one table current after every commit."""

    def __init__(self, spark: SparkSession, table: LakeTable, db: str, name: str | None = None, db_location: str | None = None):
        self.spark = spark
        self.table = table
        self.db = db
        self.name = name or table.name
        self.db_location = db_location
        self._located: dict[str | None, str] = {}

    # ---------------------------------------------------------------- naming

    @property
    def data_table(self) -> str:
        suffix = "_ro" if self.table.merge_on_read else ""
        return f"{self.db}.{self.name}{suffix}"

    @property
    def merged_view(self) -> str:
        return f"{self.db}.{self.name}_rt"

    def _ddl_columns(self) -> str:
        fields = [*self.table.schema.fields, *self.table._hidden_fields()]
        data = [f for f in fields if f.name != self.table.part]
        part = self.table.schema[self.table.part]
        cols = [f"`{f.name}` {f.dataType.simpleString()}" for f in [*data, part]]
        return ", ".join(cols)

    def ensure(self) -> None:
        """Create the database and the table when missing.

        Columns added to the table since are added to its entry.  An entry
        published from here before that points elsewhere or has columns the
        table lacks is registered anew; being external, its files stay.  Any
        other table of that name is left alone and raises an error.
        """
        location = f" LOCATION {_sql_text(self.db_location)}" if self.db_location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.db}{location}")
        if self.spark.catalog.tableExists(self.data_table):
            details = {
                r["col_name"]: r["data_type"]
                for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.data_table}").collect()
            }
            fields = [*self.table.schema.fields, *self.table._hidden_fields()]
            listed = set(self.spark.table(self.data_table).columns)
            same_place = details.get("Location", "").rstrip("/").endswith(self.table.base_dir.split(":", 1)[-1].rstrip("/"))
            if not same_place or listed - {f.name for f in fields}:
                drop_published(self.spark, self.data_table)
                self._located = {}
            else:
                check_published(self.spark, self.data_table)
                for f in fields:
                    if f.name not in listed:
                        self.add_column(f.name, f.dataType.simpleString())
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.data_table} ({self._ddl_columns()}) "
            f"USING parquet PARTITIONED BY (`{self.table.part}`) "
            f"LOCATION {_sql_text(self.table.base_dir)} TBLPROPERTIES ({PUBLISHED})"
        )

    def sync(self) -> dict[str, int]:
        """Add, relocate and drop partitions to match the table's current versions.

        A taken-over table must have been compacted in full, or this raises an
        error: the files it took over don't lie in partition folders that a
        catalog could point at.
        """
        rows = self.table._timeline_rows()
        current = self.table._versions(rows)
        if any(version <= self.table.inherited_upto for version in current.values()):
            raise ValueError(f"table {self.table.name} has partitions in taken-over files; compact it in full before publishing")
        self.ensure()
        desired = {}
        for (is_null, name), version in current.items():
            value = None if is_null else name
            desired[value] = partition_folder(f"{self.table.base_dir}/_version={version}", self.table.part, value)
        counts = set_partitions(self.spark, self.data_table, self.table.part, desired, self._located)
        self._located = desired
        if self.table.merge_on_read:
            self._replace_view(rows)
        return counts

    def _replace_view(self, rows) -> None:
        t = self.table
        pending = t._pending_ids(rows)
        hidden = [f.name for f in t._hidden_fields()]
        cols = ", ".join(f"`{c}`" for c in [*t.columns, *hidden])
        order = ", ".join(
            f"CAST(`{c}` AS STRING)" if c in t.rule.as_text else f"`{c}`" for c in t.rule.order
        )
        payload = ", ".join(f"`{c}`" for c in [*t.columns, *hidden] if c != t.key)
        log = self._publish_log(pending)
        merged = (
            f"SELECT `{t.key}`, max_by(struct({payload}), struct({order})) AS w "
            f"FROM (SELECT {cols} FROM {self.data_table} UNION ALL SELECT {cols} FROM {log}) GROUP BY `{t.key}`"
        )
        select = ", ".join(
            f"`{t.key}`" if c == t.key else f"w.`{c}` AS `{c}`" for c in [*t.columns, *hidden]
        )
        if self.spark.catalog.tableExists(self.merged_view):
            if self.spark.catalog.getTable(self.merged_view).tableType == "VIEW":
                check_published(self.spark, self.merged_view)
            else:
                # A table published under that name gives way to the view.
                drop_published(self.spark, self.merged_view)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.merged_view} TBLPROPERTIES ({PUBLISHED}) AS SELECT {select} FROM ({merged})")

    def _publish_log(self, pending: list[int]) -> str:
        """Register the log records that wait for compaction as a table and return its name.

        Its columns are declared, so that files written before a column was
        added read it as NULL.
        """
        name = f"{self.name}_log"
        fields = self.table._changes_schema().fields
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        ensure_partitioned_table(self.spark, self.db, name, ddl, "_commit", self.table.changes_dir, self.db_location)
        folders = {str(i): f"{self.table.changes_dir}/_commit={i}" for i in pending}
        set_partitions(self.spark, f"{self.db}.{name}", "_commit", folders)
        return f"{self.db}.{name}"

    def add_column(self, name: str, data_type: str) -> None:
        """Add a column to the catalog table (older rows read it as NULL)."""
        self.spark.sql(f"ALTER TABLE {self.data_table} ADD COLUMNS (`{name}` {data_type})")


def check_published(spark: SparkSession, name: str) -> None:
    """Raise an error unless catalog entry ``name`` was published from here."""
    found = {r["key"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    if PUBLISHED_KEY not in found:
        raise ValueError(f"{name} exists and wasn't published by this library; choose another name or remove it")


def drop_published(spark: SparkSession, name: str) -> None:
    """Drop a catalog entry published from here; its files stay, as it is external."""
    check_published(spark, name)
    kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
    spark.sql(f"DROP {kind} {name}")


def ensure_partitioned_table(
    spark: SparkSession,
    db: str,
    table: str,
    columns_ddl: str,
    part: str,
    location: str,
    db_location: str | None = None,
) -> None:
    """Create the database and an external Parquet table partitioned by ``part``.

    An entry published from here with other columns is registered anew.  A
    table of that name that wasn't published from here raises an error.
    """
    name = f"{db}.{table}"
    db_loc = f" LOCATION {_sql_text(db_location)}" if db_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}{db_loc}")
    if spark.catalog.tableExists(name):
        check_published(spark, name)
        wanted = {(f.name, f.dataType) for f in StructType.fromDDL(columns_ddl)}
        is_view = spark.catalog.getTable(name).tableType == "VIEW"
        if is_view or {(f.name, f.dataType) for f in spark.table(name).schema} != wanted:
            drop_published(spark, name)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet "
        f"PARTITIONED BY (`{part}`) LOCATION {_sql_text(location)} TBLPROPERTIES ({PUBLISHED})"
    )


def partition_folder(folder: str, part: str, value: str | None) -> str:
    """Where Spark writes the rows of one partition value below ``folder``."""
    return f"{folder}/{part}={NULL_PARTITION if value is None else _escape_path_name(value)}"


def catalog_partitions(spark: SparkSession, name: str) -> list[str | None]:
    """Partition values the catalog lists for table ``name`` (None is NULL)."""
    out = []
    for row in spark.sql(f"SHOW PARTITIONS {name}").collect():
        value = _unescape(row[0].split("=", 1)[1])
        out.append(None if value == NULL_PARTITION else value)
    return out


def set_partitions(
    spark: SparkSession,
    name: str,
    part: str,
    desired: dict[str | None, str],
    known: dict[str | None, str] | None = None,
) -> dict[str, int]:
    """Make catalog table ``name`` list exactly the ``desired`` partitions, and refresh it.

    ``desired`` maps partition values to folders.  ``known`` tells where listed
    partitions are known to point; any other listed one is pointed anew.
    Returns how many partitions were added, relocated and dropped.
    """
    known = known or {}
    listed = set(catalog_partitions(spark, name))
    adds = [(v, folder) for v, folder in desired.items() if v not in listed]
    moves = [(v, folder) for v, folder in desired.items() if v in listed and known.get(v) != folder]
    drops = [v for v in listed if v not in desired]
    if adds:
        # One statement adds every new partition.
        specs = " ".join(f"PARTITION ({_spec(part, v)}) LOCATION {_sql_text(folder)}" for v, folder in adds)
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {specs}")
    for value, folder in moves:
        spark.sql(f"ALTER TABLE {name} PARTITION ({_spec(part, value)}) SET LOCATION {_sql_text(folder)}")
    if drops:
        specs = ", ".join(f"PARTITION ({_spec(part, v)})" for v in drops)
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {specs}")
    spark.sql(f"REFRESH TABLE {name}")
    return {"add": len(adds), "relocate": len(moves), "drop": len(drops)}


def changed_partitions(old: DataFrame, new: DataFrame, part: str) -> DataFrame:
    """Partitions whose fingerprints differ: ``part, action, old_rows, new_rows``."""
    was = old.select(F.col(part).alias("__was"), F.col("rows").alias("old_rows"), F.col("print").alias("__old"))
    both = new.join(was, F.col(part).eqNullSafe(F.col("__was")), "full_outer")
    action = F.when(F.col("__old").isNull(), "add").when(F.col("print").isNull(), "drop").when((F.col("print") != F.col("__old")) | (F.col("rows") != F.col("old_rows")), "rewrite")
    count = lambda c, name: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(name)
    label = F.when(F.col("print").isNull(), F.col("__was")).otherwise(F.col(part)).alias(part)
    return both.select(label, action.alias("action"), count("old_rows", "old_rows"), count("rows", "new_rows")).where("action is not null")


def publish_changed(spark: SparkSession, rows: DataFrame, db: str, table: str, folder: str, part: str = "pt", db_location: str | None = None) -> DataFrame:
    """Let ``db.table`` serve ``rows``, writing only partitions that changed since the last time.

    ``folder`` keeps the publications: their data, and per partition the number
    of rows, a fingerprint of them and where they lie.  Returns the changed
    partitions with their action (``add``, ``drop`` or ``rewrite``) and row
    counts.  Without changes no file is written.
    """
    columns = [f for f in rows.schema if f.name != part] + [rows.schema[part]]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
    ensure_partitioned_table(spark, db, table, ddl, part, folder, db_location)
    # NULL and empty text, and neighbouring columns, must not hash alike.
    values = [x for f in columns[:-1] for x in (F.col(f.name), F.col(f.name).isNull())]
    state = f"{rows.schema[part].name} {rows.schema[part].dataType.simpleString()}, rows long, print decimal(38,0), location string"
    new = rows.groupBy(part).agg(F.count("*").alias("rows"), F.sum(F.xxhash64(*values).cast("decimal(38,0)")).alias("print"))
    last = newest_folder(spark, f"{folder}/published")
    old = spark.read.schema(state).parquet(f"{folder}/published/{last}") if last else spark.createDataFrame([], state)
    new = materialized(new, "fingerprints")
    changes = changed_partitions(old, new, part)
    found = changes.collect()  # one row per partition, like all that follows
    if found:
        written = [r[part] for r in found if r["action"] != "drop"]
        target = f"{folder}/data/{last + 1}"
        chosen = F.col(part).isin([v for v in written if v is not None]) | (F.col(part).isNull() & F.lit(None in written))
        rows.where(chosen).hint("rebalance", part).write.partitionBy(part).parquet(target)
        places = {r[part]: r["location"] for r in old.collect()}
        kept = [(r[part], r["rows"], r["print"], partition_folder(target, part, r[part]) if r[part] in written else places[r[part]]) for r in new.collect()]
        set_partitions(spark, f"{db}.{table}", part, {k[0]: k[3] for k in kept}, places)
        spark.createDataFrame(kept, state).coalesce(1).write.parquet(f"{folder}/published/{last + 1}")
    return spark.createDataFrame(found, changes.schema)


def publish_rows(
    spark: SparkSession, rows: DataFrame, db: str, table: str, folder: str, part: str = "pt", db_location: str | None = None
) -> DataFrame:
    """Write ``rows`` below the new folder ``folder`` and let ``db.table`` serve exactly them.

    Creates the database and the table when missing.  Readers of the table see
    its earlier rows until the write is complete.  Returns the partition
    values written, one row each.
    """
    columns = [f for f in rows.schema if f.name != part] + [rows.schema[part]]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
    ensure_partitioned_table(spark, db, table, ddl, part, folder, db_location)
    rows.hint("rebalance", part).write.partitionBy(part).parquet(folder)
    written = spark.read.schema(StructType([rows.schema[part]])).option("basePath", folder).parquet(folder).distinct()
    desired = {r[0]: partition_folder(folder, part, r[0]) for r in written.collect()}
    set_partitions(spark, f"{db}.{table}", part, desired)
    return written
