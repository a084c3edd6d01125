"""Streaming ingest and follow jobs against plain-Python versions."""

import os
import re

import brute
import pytest
from conftest import collect
from pyspark.sql import functions as F

from keelson.lake.table import LakeTable
from keelson.plans import catalog_reports
from keelson.streaming import jobs
from keelson.streaming.ingest import as_query


def _key(t):
    return tuple((x is None, x) for x in t)


def _sorted(rows):
    return sorted(rows, key=_key)


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def split_topic(spark, odd, tmp_path_factory):
    """A copy of the odd tables whose topic is cut into three files that
    arrive out of order, to drive several micro-batches."""
    root = str(tmp_path_factory.mktemp("split-topic"))
    msgs = spark.read.parquet(f"{odd}/feed_messages.parquet")
    for i in (2, 0, 1):
        msgs.where(msgs["offset"] % 3 == i).coalesce(1).write.mode("append").parquet(
            f"{root}/feed_messages.parquet"
        )
    spark.read.parquet(f"{odd}/table_specs.parquet").write.parquet(f"{root}/table_specs.parquet")
    return root


def test_fanout_matches_newest_by_text(spark, odd):
    got = collect(jobs.fanout_stream_ingest(spark, odd))
    want = brute.stream_latest(odd)
    assert got == _sorted([("persona_cow", *w) for w in want] + [("persona_mor", *w) for w in want])
    names = {r.tableName for r in spark.sql("SHOW TABLES IN lake_db").collect()}
    assert {"persona_mor_ro", "persona_mor_rt", "persona_cow"} <= names
    rt = collect(spark.table("lake_db.persona_mor_rt").select("uuid", "name", "age", "dt", "pt"))
    assert rt == _sorted(want)
    cow = collect(spark.table("lake_db.persona_cow").select("uuid", "name", "age", "dt", "pt"))
    assert cow == _sorted(want)


def test_fanout_independent_of_batch_cuts(spark, split_topic, odd):
    got = collect(jobs.fanout_stream_ingest(spark, split_topic, max_files_per_trigger=1))
    want = brute.stream_latest(odd)
    assert got == _sorted([("persona_cow", *w) for w in want] + [("persona_mor", *w) for w in want])


def test_text_mor_and_narrow(spark, odd):
    want = _sorted(brute.stream_latest(odd))
    assert collect(jobs.text_mor_stream_ingest(spark, odd)) == want
    narrow = _sorted(brute.stream_latest(odd, ("uuid", "dt", "pt")))
    assert collect(jobs.narrow_mor_stream_ingest(spark, odd)) == narrow


def test_narrow_independent_of_batch_cuts(spark, split_topic, odd):
    narrow = _sorted(brute.stream_latest(odd, ("uuid", "dt", "pt")))
    assert collect(jobs.narrow_mor_stream_ingest(spark, split_topic, max_files_per_trigger=1)) == narrow


def test_located_cow_sql(spark, odd):
    assert collect(jobs.located_cow_sql_ingest(spark, odd)) == _sorted(brute.csv_latest(odd, "ts"))


def test_sql_insert_renames_and_filters(spark):
    # Made-up records for the test.
    records = spark.createDataFrame(
        [("k1", 17, 0, 5, "1970-01-01 00:00:01"), ("k2", 18, 1, 6, "1970-01-01 00:00:02"), ("k3", None, 1, 7, None)],
        "uuid string, age int, partition int, offset long, timestamp string",
    ).withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    rows = as_query("SELECT uuid AS id, age AS years, _ts, _part, _off FROM {records} WHERE age > 17")(records)
    assert rows.columns == ["id", "years", "_ts", "_part", "_off"]
    assert collect(rows) == [("k2", 18, 2_000_000, 1, 6)]


def test_typed_cow_sql(spark, odd, split_topic):
    want = _sorted(brute.csv_latest(odd, "arrival"))
    assert collect(jobs.typed_cow_sql_ingest(spark, odd)) == want
    assert collect(jobs.typed_cow_sql_ingest(spark, split_topic, max_files_per_trigger=1)) == want


def test_console_stream_print(spark, odd):
    want = _sorted((r["partition"], r["offset"], *rec) for r, rec in brute.good(odd))
    assert collect(jobs.console_stream_print(spark, odd)) == want


def test_copies_in_a_later_batch_are_not_printed(spark, odd, tmp_path):
    messages = spark.read.parquet(f"{odd}/feed_messages.parquet").limit(200).coalesce(1)
    for _ in range(2):  # the same messages again, in a second file
        messages.write.mode("append").parquet(f"{tmp_path}/feed_messages.parquet")
    printed = jobs.console_stream_print(spark, str(tmp_path), max_files_per_trigger=1)
    assert 0 < printed.count() == printed.select("partition", "offset").distinct().count()


def test_streaming_table_read(spark, odd):
    ok = brute.counted(odd)
    rows = {
        tuple(r[c] for c in brute.COLS + ("_commit", "_seq"))
        for r in brute.rows(odd, "lake_changes")
        if r["_commit"] in ok and ok[r["_commit"]]["action"] == "deltacommit"
    }
    assert collect(jobs.streaming_table_read(spark, odd)) == _sorted(rows)


def test_catalog_sync_plans(spark, odd):
    catalog = brute.rows(odd, "catalog_partitions")

    def plan(table, desired):
        listed = {}
        for r in catalog:
            if r["db_name"] == "lake_db" and r["table_name"] == table:
                listed.setdefault(r["partition_value"], r["location"])
        out = []
        for name, loc in desired.items():
            if name not in listed:
                out.append((table, name, "add", loc))
            elif listed[name] != loc:
                out.append((table, name, "relocate", loc))
        out += [(table, n, "drop", None) for n in listed if n not in desired]
        return out

    def desired(rows, path):
        names = {("__HIVE_DEFAULT_PARTITION__" if r["pt"] is None else r["pt"]) for r in rows}
        return {n: f"{path}/pt={n}" for n in names}

    want = plan("persona_mor_ro", desired(brute.read_optimized(odd).values(), "/lake/persona_mor"))
    want += plan("persona_mor_rt", desired(brute.snapshot(odd).values(), "/lake/persona_mor"))
    assert collect(catalog_reports.catalog_sync_mor(spark, odd)) == _sorted(want)
    cow_rows = [dict(zip(brute.COLS, r)) for r in brute.stream_latest(odd)]
    want_cow = plan("persona_cow", desired(cow_rows, "/lake/persona_cow"))
    assert collect(catalog_reports.catalog_sync_cow(spark, odd)) == _sorted(want_cow)


def test_replayed_batch_is_skipped(spark, odd, tmp_path):
    from pyspark.sql.types import StringType, StructField, StructType

    schema = StructType([StructField(c, StringType()) for c in brute.COLS])
    from keelson.lake.table import text_table

    table: LakeTable = text_table(spark, str(tmp_path / "t"), "t", schema, merge_on_read=True, compact_every=1, retain_commits=1)
    rows = spark.createDataFrame(
        # Made-up records for the test.
        [("k1", "a", "1", "200", "p1", "2026-03-01 00:00:00", 0, 1),
         ("k1", "b", "1", "200", "p2", "2026-03-01 00:00:01", 0, 2),
         ("k2", "c", "1", "100", "", "2026-03-01 00:00:02", 0, 3)],
        "uuid string, name string, age string, dt string, pt string, _ts string, _part int, _off long",
    ).withColumn("_ts", F.unix_micros(F.col("_ts").cast("timestamp")))
    assert table.upsert(rows, "s", 0) is not None
    first = collect(table.snapshot())
    assert table.upsert(rows, "s", 0) is None
    assert collect(table.snapshot()) == first == [("k1", "b", "1", "200", "p2"), ("k2", "c", "1", "100", None)]


def test_continuous_ingest_resumes_from_checkpoint(spark, split_topic, odd, tmp_path):
    from keelson.functions.codecs import split_decode
    from keelson.sources.specs import read_spec
    from keelson.sources.topic import topic_stream
    from keelson.streaming.ingest import as_text_record
    from keelson.streaming.jobs import start_spec_ingest

    specs_df = spark.read.parquet(f"{odd}/table_specs.parquet")
    specs = [read_spec(specs_df, "persona_mor_alt")]
    root = str(tmp_path / "lake")

    def run():
        stream = topic_stream(spark, f"{split_topic}/feed_messages.parquet", max_files_per_trigger=1)
        tables, query = start_spec_ingest(
            spark, specs, stream, root, "resume", split_decode, [as_text_record()], interval="1 second"
        )
        query.processAllAvailable()
        query.stop()
        return tables[0]

    first = run()
    commits = first.commits().count()
    assert collect(first.snapshot()) == _sorted(brute.stream_latest(odd))
    again = run()
    assert again.commits().count() == commits
    assert collect(again.snapshot()) == _sorted(brute.stream_latest(odd))


def test_caller_sql_insert(spark, odd, split_topic):
    best = {}
    for r in brute.distinct_messages(odd):
        rec = brute.csv_decode(r["value"])
        if rec is None or rec[0] is None or rec[2] is None:
            continue
        ts = None if rec[3] is None else str(rec[3])
        k = (ts is not None, ts or "", brute.arrival(r))
        if rec[0] not in best or k > best[rec[0]][0]:
            best[rec[0]] = (k, (*rec[:3], ts, rec[4] or None))
    want = _sorted(v for _, v in best.values())
    assert collect(jobs.caller_sql_stream_insert(spark, odd)) == want
    assert collect(jobs.caller_sql_stream_insert(spark, split_topic, max_files_per_trigger=1)) == want


def test_caller_sql_quarantines_rows_without_a_key(spark, odd):
    query = "select nullif(uuid, (select min(uuid) from source)) as id, name, age, dt as ts, pt as loc, arrival from source"
    got = collect(jobs.caller_sql_stream_insert(spark, odd, query))
    keys = {rec[0] for r in brute.distinct_messages(odd) if (rec := brute.csv_decode(r["value"])) and rec[0] is not None}
    assert {g[0] for g in got} == keys - {min(keys)}


def test_widened_ingest(spark, odd, split_topic):
    best = {}
    for r, rec in brute.good(odd):
        parts = brute.java_split(brute.utf8(r["value"]))
        k = (str(rec[3]), brute.arrival(r))
        if rec[0] not in best or k > best[rec[0]][0]:
            extra = parts[5] if len(parts) > 5 and parts[5] else None
            best[rec[0]] = (k, (rec[0], rec[1], str(rec[2]), str(rec[3]), rec[4] or None, extra))
    want = _sorted(v for _, v in best.values())
    assert any(w[5] for w in want)
    assert collect(jobs.widened_stream_ingest(spark, odd)) == want
    assert collect(jobs.widened_stream_ingest(spark, split_topic, max_files_per_trigger=1)) == want
    for name in ("persona_mor_v2_ro", "persona_mor_v2_rt"):
        assert collect(spark.table(f"lake_db.{name}").select(*brute.COLS, "extra")) == want


def test_follow_upsert(spark, odd):
    ok = {k for k, c in brute.counted(odd).items() if c["action"] == "deltacommit" and c["instant"] >= jobs.FOLLOW_START}
    best = {}
    for r in brute.rows(odd, "lake_changes"):
        if r["_commit"] in ok and (r["uuid"] not in best or brute._order(r) > brute._order(best[r["uuid"]])):
            best[r["uuid"]] = r
    assert collect(jobs.table_follow_upsert(spark, odd)) == _sorted(brute.project(best))


def test_quarantine_replay(spark, odd):
    best = {r[0]: ((True, r[3], 0, ()), (*r, False)) for r in brute.stream_latest(odd)}
    for r in brute.distinct_messages(odd):
        rec = brute.csv_decode(r["value"])
        if brute.split_decode(r["value"]) is not None or rec is None or not rec[0]:
            continue
        age, dt = (None if x is None else str(x) for x in rec[2:4])
        k = (dt is not None, dt or "", 1, brute.arrival(r))
        if rec[0] not in best or k > best[rec[0]][0]:
            best[rec[0]] = (k, (rec[0], rec[1], age, dt, rec[4] or None, True))
    want = _sorted(v for _, v in best.values())
    assert any(w[5] for w in want)
    assert collect(jobs.quarantine_replay(spark, odd)) == want


def test_replaying_again_changes_nothing(spark, tmp_path):
    from keelson.lake.table import text_table
    from keelson.streaming.replay import replay_quarantine, waiting_messages

    # Made-up messages for the test: one that CSV can read, one without a key, one that nothing can read.
    messages = [(0, 1, b'k1,"a, b",,7,p'), (0, 2, b",a,1,7,p"), (0, 3, b"k1")]
    quarantine = str(tmp_path / "quarantine")
    rows = spark.createDataFrame(messages, "partition int, offset long, value binary")
    rows.withColumn("timestamp", F.timestamp_seconds(F.lit(1))).write.parquet(quarantine)
    schema = spark.createDataFrame([], "uuid string, name string, age string, dt string, pt string").schema
    table = text_table(spark, str(tmp_path / "t"), "t", schema)
    for _ in range(2):
        table = replay_quarantine(table, quarantine)
        assert collect(table.snapshot()) == [("k1", "a, b", None, "7", "p", True)]
        assert table.commits().count() == 1
        assert collect(waiting_messages(spark, quarantine).select("offset")) == [(2,), (3,)]


def test_quarantined_messages_are_parsed_once(spark, tmp_path, monkeypatch):
    from keelson.lake.table import LakeTable, text_table
    from keelson.streaming.replay import replay_quarantine

    # A made-up message.
    rows = spark.createDataFrame([(0, 1, b'k1,"a, b",,7,p')], "partition int, offset long, value binary")
    rows.withColumn("timestamp", F.timestamp_seconds(F.lit(1))).write.parquet(str(tmp_path / "quarantine"))
    schema = spark.createDataFrame([], "uuid string, name string, age string, dt string, pt string").schema
    plans = []
    monkeypatch.setattr(LakeTable, "upsert", lambda self, batch, *args: plans.append(batch._jdf.queryExecution().executedPlan().toString()))
    replay_quarantine(text_table(spark, str(tmp_path / "t"), "t", schema), str(tmp_path / "quarantine"))
    assert "split(" in plans[0] and not re.search(r"Filter .*split\(", plans[0])
