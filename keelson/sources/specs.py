"""Declared target tables: name, type, columns, key, partition and options.

A spec row carries ``table_name, table_type, path, columns`` (DDL text),
``record_key, partition_field, ordering_field`` and the write, compaction,
retention, catalog and streaming-read options.  :class:`TableSpec` is the
typed form used by the writers; :func:`validate_specs` checks every declared
table before anything is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TABLE_TYPES = ("COPY_ON_WRITE", "MERGE_ON_READ")
# A column entry of the DDL list: a name, blanks, and a type word with
# optional parenthesised arguments, e.g. ``dt VARCHAR(20)``.
_COLUMN_BODY = r"\s*[A-Za-z_][A-Za-z0-9_]*\s+[A-Za-z]+\s*(\(\s*[0-9]+(\s*,\s*[0-9]+)?\s*\))?\s*"
_COLUMN_ENTRY = r"\A" + _COLUMN_BODY + r"\z"
# Split the DDL at commas that are not inside parentheses.
_TOP_LEVEL_COMMA = r",(?![^(]*\))"


@dataclass(frozen=True)
class TableSpec:
    """A keyed, partitioned target table."""

    name: str
    table_type: str
    path: str
    columns: str
    record_key: str
    partition_field: str
    ordering_field: str | None = None
    write_tasks: int | None = None
    compaction_tasks: int | None = None
    compact_inline: bool = False
    compact_every: int = 1
    retain_commits: int | None = None
    sync_enabled: bool = False
    sync_db: str | None = None
    sync_table: str | None = None
    read_streaming: bool = False
    check_interval_s: int | None = None
    start_instant: str | None = None

    @property
    def schema(self) -> StructType:
        """Column list as a Spark schema; ``VARCHAR(n)`` is stored as STRING."""
        ddl = ", ".join(
            _strip_varchar(part.strip()) for part in _split_top_level(self.columns)
        )
        return StructType.fromDDL(ddl)

    @property
    def column_names(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def is_mor(self) -> bool:
        return self.table_type.strip().upper() == "MERGE_ON_READ"

    def check(self) -> None:
        """Raise ``ValueError`` if the spec cannot describe a table."""
        problem = _problem_of(self)
        if problem:
            raise ValueError(f"table {self.name}: {problem}")

    @staticmethod
    def from_row(row) -> "TableSpec":
        d = row.asDict()
        return TableSpec(
            name=d["table_name"],
            table_type=d["table_type"],
            path=d["path"],
            columns=d["columns"],
            record_key=d["record_key"],
            partition_field=d["partition_field"],
            ordering_field=d.get("ordering_field"),
            write_tasks=d.get("write_tasks"),
            compaction_tasks=d.get("compaction_tasks"),
            compact_inline=bool(d.get("compact_inline")),
            compact_every=d.get("compact_every") or 1,
            retain_commits=d.get("retain_commits"),
            sync_enabled=bool(d.get("sync_enabled")),
            sync_db=d.get("sync_db"),
            sync_table=d.get("sync_table"),
            read_streaming=bool(d.get("read_streaming")),
            check_interval_s=d.get("check_interval_s"),
            start_instant=d.get("start_instant"),
        )


def _split_top_level(ddl: str) -> list[str]:
    import re

    return re.split(_TOP_LEVEL_COMMA, ddl)


def _strip_varchar(entry: str) -> str:
    import re

    return re.sub(r"(?i)\b(var)?char\s*\(\s*[0-9]+\s*\)", "STRING", entry)


def _problem_of(spec: TableSpec) -> str | None:
    import re

    if (spec.table_type or "").strip().upper() not in TABLE_TYPES:
        return f"unknown table type {spec.table_type!r}"
    entries = _split_top_level(spec.columns or "")
    if not entries or not all(re.fullmatch(_COLUMN_BODY, e) for e in entries):
        return "columns is not a list of 'name TYPE'"
    names = [e.split()[0].lower() for e in entries]
    if len(set(names)) != len(names):
        return "duplicate column names"
    if not spec.record_key or spec.record_key.lower() not in names:
        return "record key is empty or not a column"
    if not spec.partition_field or spec.partition_field.lower() not in names:
        return "partition field is not a column"
    if spec.ordering_field is not None and spec.ordering_field.lower() not in names:
        return "ordering field is not a column"
    return None


def read_spec(specs: DataFrame, table: str) -> TableSpec:
    """The spec of one table (spec tables hold one row per declared table)."""
    rows = specs.where(F.col("table_name") == table).limit(2).collect()
    if len(rows) != 1:
        raise KeyError(f"no single spec for table {table}")
    return TableSpec.from_row(rows[0])


def spec_option(specs: DataFrame, table: str, option: str, default=None):
    """One option of one table's spec, or ``default`` when NULL."""
    row = specs.where(F.col("table_name") == table).select(option).first()
    return default if row is None or row[0] is None else row[0]


def validate_specs(specs: DataFrame) -> DataFrame:
    """One row per spec: its normalised type, whether it is valid, and why not.

    The checks run as column expressions on every spec row: the type must be
    COPY_ON_WRITE or MERGE_ON_READ (any case, blanks around), the columns a
    comma-separated list of ``name TYPE`` with distinct names (case-blind),
    the record key non-empty and a column, the partition field a column and
    the ordering field NULL or a column.
    """
    ttype = F.upper(F.trim(F.col("table_type")))
    type_ok = ttype.isin(*TABLE_TYPES)
    entries = F.split(F.coalesce(F.col("columns"), F.lit("")), _TOP_LEVEL_COMMA, -1)
    entries_ok = F.forall(entries, lambda e: e.rlike(_COLUMN_ENTRY))
    names = F.transform(entries, lambda e: F.lower(F.regexp_extract(e, r"\A\s*(\S+)", 1)))
    distinct_ok = F.size(F.array_distinct(names)) == F.size(names)

    def is_column(c: Column) -> Column:
        return F.array_contains(names, F.lower(c))

    key_ok = F.coalesce(
        (F.length(F.col("record_key")) > 0) & is_column(F.col("record_key")), F.lit(False)
    )
    part_ok = F.coalesce(is_column(F.col("partition_field")), F.lit(False))
    order_ok = F.col("ordering_field").isNull() | F.coalesce(
        is_column(F.col("ordering_field")), F.lit(False)
    )
    problem = (
        F.when(~F.coalesce(type_ok, F.lit(False)), F.lit("unknown table type"))
        .when(~F.coalesce(entries_ok, F.lit(False)), F.lit("columns is not a list of 'name TYPE'"))
        .when(~distinct_ok, F.lit("duplicate column names"))
        .when(~key_ok, F.lit("record key is empty or not a column"))
        .when(~part_ok, F.lit("partition field is not a column"))
        .when(~order_ok, F.lit("ordering field is not a column"))
    )
    return specs.select(
        "table_name",
        F.when(type_ok, ttype).alias("type"),
        problem.isNull().alias("valid"),
        problem.alias("problem"),
    )
