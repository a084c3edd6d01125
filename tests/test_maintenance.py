"""Finding keys, changed keys, leftover data, and reports before a write, against plain Python."""

import os
from collections import Counter, defaultdict

import brute
import pytest
from conftest import collect
from keelson.plans import lake_reports, topic_reports


def test_only_changed_keys_reach_the_merge(spark, tables):
    plan = lake_reports.incremental_read(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan.split("Aggregate", 1)[1]


def test_removal_inventory(spark, tables):
    known = {r["commit_id"]: r["state"] for r in brute.rows(tables, "lake_commits")}
    ok = brute.counted(tables)
    want = Counter()
    for row in {tuple(r.items()) for r in brute.rows(tables, "lake_changes")}:
        r = dict(row)
        if r["_commit"] not in ok:
            state = known.get(r["_commit"])
            reason = "unknown" if state is None else "replayed" if state == "COMPLETED" else "rolled_back"
            want[reason, r["pt"], r["_commit"], r["_file"]] += 1
    got = collect(lake_reports.removal_inventory(spark, tables))
    expired = {tuple(r) for r in lake_reports.retain_versions_plan(spark, tables).select("pt", "_version", "_file", "rows").collect()}
    assert {r[1:] for r in got if r[0] == "expired"} == expired
    assert {r[:4]: r[4] for r in got if r[0] != "expired"} == want


def test_producer_formats(spark, tables):
    headers = {(r["partition"], r["offset"]): r["headers"] for r in brute.rows(tables, "feed_headers")}

    def last(found, key):
        values = [h["value"] for h in found or [] if h["key"] == key]
        return brute.utf8(values[-1]) if values and values[-1] is not None else None

    want = defaultdict(lambda: [0, 0, None])
    for r in brute.distinct_messages(tables):
        found = headers.get((r["partition"], r["offset"]))
        text = brute.utf8(r["value"]) if r["value"] is not None else None
        fields = None if text is None else len(brute.java_split(text)) if text.rstrip(",") else 0
        row = want[last(found, "producer"), last(found, "schema_version"), fields]
        row[0] += 1
        row[1] += brute.split_decode(r["value"]) is None
        row[2] = min(row[2] or r["timestamp"].date(), r["timestamp"].date())
    got = topic_reports.producer_format_audit(spark, tables).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in got} == want
