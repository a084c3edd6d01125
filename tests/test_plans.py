"""Physical plans: no Python in the decoders, one shuffle for newest-per-key,
pruned scans, and no filter duplicated into the parse."""

import re

from keelson.functions.codecs import csv_decode, split_decode, split_decode_good
from keelson.plans import topic_reports
from keelson.sources.topic import decoded_messages, good_records


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _messages(spark, tables):
    return spark.read.parquet(f"{tables}/feed_messages.parquet")


def test_decoders_stay_in_the_jvm(spark, tables):
    m = _messages(spark, tables)
    for df in (split_decode(m), csv_decode(m), split_decode_good(m)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_newest_per_key_shuffles_once(spark, tables):
    plan = _plan(topic_reports.latest_records(_messages(spark, tables)))
    assert plan.count("Exchange") == 1
    assert "partial_max" in plan


def test_scan_reads_only_needed_columns(spark, tables):
    plan = _plan(topic_reports.latest_records(_messages(spark, tables)))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema == "struct<partition:int,offset:bigint,timestamp:timestamp_ntz,value:binary>"


def test_good_records_parse_once(spark, tables):
    plan = _plan(good_records(_messages(spark, tables), distinct=False))
    assert plan.count("split(") == 1
    assert not re.search(r"^\W*Filter ", plan, re.M)


def test_redeliveries_are_sorted_out_once(spark, tables):
    plan = _plan(decoded_messages(_messages(spark, tables)))
    assert len(re.findall(r"\bSort \[", plan)) == 1
    assert plan.count("Exchange") == 1


def test_format_audit_gets_tasks_by_its_messages(spark, tables, monkeypatch):
    messages, headers = _messages(spark, tables), spark.read.parquet(f"{tables}/feed_headers.parquet")
    want = sorted(map(str, topic_reports.producer_formats(messages, headers).collect()))
    monkeypatch.setattr(topic_reports, "JOINED_PER_TASK", 100, raising=False)
    audit = topic_reports.producer_formats(messages, headers)
    assert f"hashpartitioning(partition#, offset#, {messages.count() // 100 + 1})" in re.sub(r"#\d+L?", "#", _plan(audit))
    assert sorted(map(str, audit.collect())) == want
