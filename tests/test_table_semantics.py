"""Table semantics on a small conflict set: ties, late rows, partition moves,
text against numeric order, NULL ordering values, and crash recovery.

The records below are made up for the test; each targets one rule.
"""

import pytest
from conftest import collect
from pyspark.sql import Row
from pyspark.sql.types import LongType, StringType, StructField, StructType

from keelson.lake.table import LakeTable
from keelson.operators.snapshot import MergeRule

SCHEMA = StructType(
    [
        StructField("uuid", StringType()),
        StructField("name", StringType()),
        StructField("age", StringType()),
        StructField("dt", LongType()),
        StructField("pt", StringType()),
    ]
)
# (commit, seq, uuid, name, dt, pt): made-up rows, one conflict rule each.
BATCH_1 = [
    (1, "a", "a1", 200, "p1"),
    (2, "a", "a2", 100, "p1"),  # stale within its batch
    (3, "b", "b1", 100, "p2"),  # only row of p2
    (4, "c", "c1", 100, "p1"),
    (5, "d", "d1", 999, "p1"),
]
BATCH_2 = [
    (6, "a", "a3", 150, "p3"),  # late: must not move the key
    (7, "b", "b2", 300, "p3"),  # move that empties p2
    (8, "c", "c2", 100, "p1"),  # tie: the later arrival wins
    (9, "d", "d2", 1000, "p1"),  # numeric against text order
    (10, "e", "e1", None, "p1"),  # NULL ordering value
]


def _rows(spark, batch):
    return spark.createDataFrame(
        [Row(uuid=u, name=n, age="1", dt=d, pt=p, _seq=s) for s, u, n, d, p in batch],
        "uuid string, name string, age string, dt bigint, pt string, _seq bigint",
    )


def _table(spark, path, mor, order=("dt", "_commit", "_seq"), as_text=()):
    rule = MergeRule(columns=tuple(SCHEMA.fieldNames()), order=order, as_text=as_text)
    return LakeTable(spark, str(path), "t", SCHEMA, rule, merge_on_read=mor)


def _names(df):
    return [r[0] for r in collect(df.select("name"))]


@pytest.mark.parametrize("mor", [False, True])
def test_numeric_order(spark, tmp_path, mor):
    t = _table(spark, tmp_path / "t", mor)
    t.upsert(_rows(spark, BATCH_1))
    t.upsert(_rows(spark, BATCH_2))
    assert _names(t.snapshot()) == ["a1", "b2", "c2", "d2", "e1"]
    parts = {r["uuid"]: r["pt"] for r in t.snapshot().collect()}
    assert parts == {"a": "p1", "b": "p3", "c": "p1", "d": "p1", "e": "p1"}
    assert _names(t.incremental(2)) == ["b2", "c2", "d2", "e1"]


@pytest.mark.parametrize("mor", [False, True])
def test_text_order(spark, tmp_path, mor):
    t = _table(spark, tmp_path / "t", mor, as_text=("dt",))
    t.upsert(_rows(spark, BATCH_1))
    t.upsert(_rows(spark, BATCH_2))
    assert _names(t.snapshot()) == ["a1", "b2", "c2", "d1", "e1"]


@pytest.mark.parametrize("mor", [False, True])
def test_arrival_order(spark, tmp_path, mor):
    t = _table(spark, tmp_path / "t", mor, order=("_commit", "_seq"))
    t.upsert(_rows(spark, BATCH_1))
    t.upsert(_rows(spark, BATCH_2))
    assert _names(t.snapshot()) == ["a3", "b2", "c2", "d2", "e1"]


def test_read_optimized_after_first_compaction(spark, tmp_path):
    t = _table(spark, tmp_path / "t", True)
    t.upsert(_rows(spark, BATCH_1))
    t.compact()
    t.upsert(_rows(spark, BATCH_2))
    assert _names(t.read_optimized()) == ["a1", "b1", "c1", "d1"]
    before = collect(t.snapshot())
    t.compact()
    assert collect(t.snapshot()) == before == collect(t.read_optimized())


def test_cow_empties_moved_partition(spark, tmp_path):
    t = _table(spark, tmp_path / "t", False)
    t.upsert(_rows(spark, BATCH_1))
    t.upsert(_rows(spark, BATCH_2))
    assert "p2" not in {r["pt"] for r in t.read_optimized().collect()}
    assert t.snapshot().where("uuid = 'b'").count() == 1


def test_retention_keeps_reads_and_blocks_removed_versions(spark, tmp_path):
    t = _table(spark, tmp_path / "t", False)
    t.upsert(_rows(spark, BATCH_1))
    t.upsert(_rows(spark, BATCH_2))
    again = _rows(spark, BATCH_2)
    t.upsert(again.withColumn("_seq", again["_seq"] + 100))
    current = collect(t.snapshot())
    assert t.clean(0) is not None
    assert collect(t.snapshot()) == current
    with pytest.raises(RuntimeError):
        t.snapshot(upto=1).collect()


def test_crash_between_data_and_record(spark, tmp_path):
    t = _table(spark, tmp_path / "t", True)
    t.upsert(_rows(spark, BATCH_1), "s", 0)
    before = collect(t.snapshot())

    original = t._record

    def fail_on_completion(*args, **kwargs):
        if kwargs.get("state", "COMPLETED") == "COMPLETED":
            raise OSError("simulated crash after the data write")
        return original(*args, **kwargs)

    t._record = fail_on_completion
    with pytest.raises(OSError):
        t.upsert(_rows(spark, BATCH_2), "s", 1)
    restarted = _table(spark, tmp_path / "t", True)
    assert collect(restarted.snapshot()) == before
    assert restarted.upsert(_rows(spark, BATCH_2), "s", 1) is not None
    assert restarted.upsert(_rows(spark, BATCH_2), "s", 1) is None
    assert _names(restarted.snapshot()) == ["a1", "b2", "c2", "d2", "e1"]


def test_null_key_fails_the_commit(spark, tmp_path):
    t = _table(spark, tmp_path / "t", False)
    bad = _rows(spark, [(1, None, "x", 1, "p1")])
    with pytest.raises(Exception):
        t.upsert(bad)


def test_snapshot_merges_only_keys_with_pending_changes(spark, tmp_path):
    t = _table(spark, tmp_path / "t", True)
    t.upsert(_rows(spark, BATCH_1))
    t.compact()
    t.upsert(_rows(spark, BATCH_2[:2]))
    snap = t.snapshot()
    plan = snap._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan and "LeftSemi" in plan
    assert _names(snap) == ["a1", "b2", "c1", "d1"]
