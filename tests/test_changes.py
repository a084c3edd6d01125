"""Change log, live counts, joint reads, publishing what changed, and bundles, against plain Python."""

import datetime
import os
from collections import Counter

import brute
import pytest
from conftest import collect
from pyspark.sql import functions as F
from test_streaming_jobs import odd, split_topic  # noqa: F401

from keelson.functions.codecs import split_decode
from keelson.functions.custom import decode_bundles
from keelson.lake.catalog import publish_changed
from keelson.plans import catalog_reports
from keelson.session import new_run_dir
from keelson.sources.topic import MESSAGE_DDL, topic_stream
from keelson.streaming import jobs
from keelson.streaming.changelog import changes_of


def changes(folder):
    held, out = {}, []
    for r, rec in sorted(brute.good(folder), key=lambda x: brute.arrival(x[0])):
        uuid, name, age, dt, pt = rec
        old = held.get(uuid)
        change = "insert" if old is None else "late" if old[2] > dt else "update"
        out.append((r["partition"], r["offset"], change, *rec, *(old or (None,) * 4)))
        if change != "late":
            held[uuid] = rec[1:]
    return sorted(out)


def test_change_log(spark, odd, split_topic):  # noqa: F811
    want = changes(odd)
    assert {r[2] for r in want} == {"insert", "late", "update"}
    assert sorted(map(tuple, jobs.upsert_changelog_stream(spark, odd).collect())) == want
    assert sorted(map(tuple, jobs.upsert_changelog_stream(spark, split_topic, max_files_per_trigger=1).collect())) == want


def test_a_log_of_one_batch_is_read_as_it_stands(spark):
    # Made-up messages: one sent twice, one with an empty name and two that can't be decoded, then a late record.
    lines = [(0, b"a,ann,1,20,x"), (0, b"a,ann,1,20,x"), (1, b"b,,2,5,y"), (2, b"broken"), (3, None), (4, b"a,amy,1,10,x")]
    folder = new_run_dir(spark, "one-batch")
    rows = [("t", 0, n, datetime.datetime(2026, 3, 1, 0, n), 0, None, v) for n, v in lines]
    spark.createDataFrame(rows, MESSAGE_DDL).write.parquet(f"{folder}/feed_messages.parquet")
    log = jobs.upsert_changelog_stream(spark, folder)
    assert "Exchange" not in log._jdf.queryExecution().executedPlan().toString()
    assert collect(log, ["offset", "change", "uuid", "name", "pt", "old_name"]) == [
        (0, "insert", "a", "ann", "x", None),
        (1, "insert", "b", "", "y", None),
        (4, "late", "a", "amy", "x", "ann"),
    ]


def test_changes_of_busy_keys(spark):
    # Made-up records: with blocks of time the answer is that of a key scanned whole, which takes one shuffle.
    rows = [("a" if k % 3 else "b", f"n{k}", 1, k * 7 % 30, "p", k * 25, 0, k) for k in range(60)]
    records = spark.createDataFrame(rows, "uuid string, name string, age int, dt long, pt string, seconds long, partition int, offset long")
    records = records.withColumn("timestamp", F.timestamp_seconds("seconds")).drop("seconds")
    whole = changes_of(records)
    assert whole._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert collect(changes_of(records, most=30)) == collect(whole)
    assert {r["change"] for r in whole.collect()} == {"insert", "late", "update"}


def test_live_counts(spark, odd, split_topic):  # noqa: F811
    want = Counter((r[4], int(r[2])) for r in brute.stream_latest(odd))
    for folder, files in ((odd, None), (split_topic, 1)):
        assert {(r["pt"], r["age"]): r["persons"] for r in jobs.live_person_counts(spark, folder, files).collect()} == want


def test_tables_change_together(spark, odd, split_topic):  # noqa: F811
    last = {}
    for r, rec in sorted(brute.good(odd), key=lambda x: brute.arrival(x[0])):
        last[rec[0]] = (*rec[1:4], rec[4] or None)
    want = {r[0]: (*r[1:], *last[r[0]]) for r in brute.stream_latest(odd)}
    got = jobs.atomic_fanout_ingest(spark, split_topic, max_files_per_trigger=1).collect()
    assert {r["uuid"]: tuple(r)[1:] for r in got} == want and len(got) == len(want)


def test_only_changed_partitions_are_written(spark):
    folder = new_run_dir(spark, "publish")
    rows = [("a", "1", "x"), ("b", None, "x"), ("c", "", "y"), ("d", "1", None), ("e", "1", "z/ü")]
    publish = lambda data: sorted(map(tuple, publish_changed(spark, spark.createDataFrame(data, "uuid string, age string, pt string"), "changed_db", "people", f"{folder}/people", db_location=f"{folder}/db").collect()), key=str)
    served = lambda: sorted(map(tuple, spark.table("changed_db.people").collect()), key=str)
    assert publish(rows) == sorted([("x", "add", 0, 2), ("y", "add", 0, 1), (None, "add", 0, 1), ("z/ü", "add", 0, 1)], key=str)
    before = set(spark.table("changed_db.people").inputFiles())
    assert publish(rows[::-1]) == [] and set(spark.table("changed_db.people").inputFiles()) == before
    rows[2:] = [("c", None, "y"), ("d", "1", None), ("f", "2", "w")]
    assert publish(rows) == sorted([("y", "rewrite", 1, 1), ("z/ü", "drop", 1, 0), ("w", "add", 0, 1)], key=str)
    assert served() == sorted(rows, key=str)
    assert len(before & set(spark.table("changed_db.people").inputFiles())) >= 2


def test_changed_partition_publish(spark, tables):
    # Every message came before this time, so nothing changed since.
    assert catalog_reports.changed_partition_publish(spark, tables, "2027-01-01 00:00:00").collect() == []
    got = {r["pt"]: (r["action"], r["old_rows"], r["new_rows"]) for r in catalog_reports.changed_partition_publish(spark, tables, "2026-03-15 00:00:00").collect()}
    new = Counter(r[4] for r in brute.stream_latest(tables))
    assert got and all(row[2] == new[pt] for pt, row in got.items())


def test_bundles_keep_good_parts_beside_bad_ones(spark):
    # Made-up messages: two records with a broken one and an empty one between them.
    raw = b"k1,a,1,5,d\n\xff,b,1,5,d\n\nk2,c,2,6,d\r"
    messages = spark.createDataFrame([(1, bytearray(raw)), (2, None)], "id int, value binary")
    folder = new_run_dir(spark, "bundles")
    got = decode_bundles(messages, lambda m: bytes(m or b"").split(b"\n"), split_decode, f"{folder}/bad")
    assert collect(got, ["id", "part", "uuid", "pt", "is_bad"]) == sorted([(1, 1, "k1", "d", False), (1, 2, None, None, True), (1, 3, None, None, True), (1, 4, "k2", "d\r", False), (2, 1, None, None, True)], key=str)
    assert spark.read.parquet(f"{folder}/bad").count() == 3
