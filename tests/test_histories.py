"""Histories, reconciliation and publishing against plain-Python versions."""

from collections import defaultdict

import brute
from conftest import collect

from keelson.plans import catalog_reports, histories, lake_reports


def _sorted(rows):
    return sorted(rows, key=lambda t: tuple((x is None, x) for x in t))


def test_record_history(spark, tables):
    last = {}
    for r, (uuid, name, age, dt, pt) in brute.good(tables):
        if (uuid, dt) not in last or brute.arrival(r) > last[uuid, dt][0]:
            last[uuid, dt] = (brute.arrival(r), (name, age, pt))
    people = defaultdict(list)
    for (uuid, dt), (_, values) in sorted(last.items()):
        if not people[uuid] or people[uuid][-1][0] != values:
            people[uuid].append((values, dt))
    want = [
        (uuid, *values, start, versions[k + 1][1] if k + 1 < len(versions) else None)
        for uuid, versions in people.items()
        for k, (values, start) in enumerate(versions)
    ]
    assert collect(histories.record_history_build(spark, tables)) == _sorted(want)


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_record_versions_over_blocks(spark):
    # Made-up records: a value that comes back, a late and a repeated one, and the least and greatest times.
    rows = [("a", "x", 1, dt, "p", 0, 0, k) for k, dt in enumerate([5, -(2**63), 2**63 - 1, 120_000])]
    rows += [("a", "y", 1, 60_000, "p", 0, 0, 9), ("a", "z", 1, 60_000, "p", 0, 0, 8), ("b", "x", 1, 7, "", 0, 0, 10)]
    records = spark.createDataFrame(rows, "uuid string, name string, age int, dt long, pt string, timestamp int, partition int, offset long")
    assert collect(histories.record_versions(records)) == [
        ("a", "x", 1, "p", -(2**63), 60_000),
        ("a", "x", 1, "p", 120_000, None),
        ("a", "y", 1, "p", 60_000, 120_000),
        ("b", "x", 1, "", 7, None),
    ]


def test_record_versions_of_busy_keys(spark):
    # Made-up records: with blocks of time the answer is that of a key scanned whole, which takes one shuffle.
    rows = [("a" if k % 3 else "b", f"n{k * k % 5 // 2}", 1, k * 25_000 - 500_000, "p", k, 0, k) for k in range(60)]
    records = spark.createDataFrame(rows, "uuid string, name string, age int, dt long, pt string, timestamp int, partition int, offset long")
    whole = histories.record_versions(records)
    assert shuffles(whole) == 1
    assert collect(histories.record_versions(records, most=30)) == collect(whole)


def test_key_version_history(spark, tables):
    ok = brute.counted(tables)
    cols = (*brute.COLS, "_commit", "_seq")
    rows = [(*(r[c] for c in cols), r["_version"], "base", True) for r in brute.rows(tables, "lake_base")]
    log = {tuple(r[c] for c in cols) for r in brute.rows(tables, "lake_changes")}
    rows += [(*r, None, "log", r[5] in ok) for r in log]
    keys = defaultdict(list)
    for r in rows:
        keys[r[0]].append(r)
    want = []
    for uuid, own in keys.items():
        own.sort(key=lambda r: (r[5], r[6], r[8] == "base", r[7] or -1, r[4] is not None, (r[4] or "").encode()))
        before = None
        for step, (_, name, age, dt, pt, commit, seq, version, source, counted) in enumerate(own, 1):
            moved = counted and before is not None and before[0] != pt
            want.append((uuid, step, source, commit, seq, version, name, age, dt, pt, counted, moved))
            before = (pt,) if counted else before
    assert any(w[-1] for w in want)
    assert collect(histories.key_version_history(spark, tables)) == _sorted(want)


def test_topic_table_reconcile(spark, tables):
    topic = {r[0]: r[1:] for r in brute.stream_latest(tables)}
    table = {k: tuple(r[c] for c in brute.COLS[1:]) for k, r in brute.snapshot(tables).items()}
    want = []
    for uuid in topic.keys() | table.keys():
        a, b = topic.get(uuid), table.get(uuid)
        if a == b:
            continue
        if b is None or a is None:
            status = "missing" if b is None else "untraced"
        elif b[2] is None or b[2] < a[2]:
            status = "stale"
        else:
            status = "ahead" if b[2] > a[2] else "differs"
        want.append((uuid, status, a and a[2], b and b[2], a and a[3], b and b[3]))
    assert collect(histories.topic_table_reconcile(spark, tables)) == _sorted(want)


def test_commit_latency_by_stream(spark, tables):
    last, runs = {}, defaultdict(list)
    for c in sorted(brute.rows(tables, "lake_commits"), key=lambda c: c["commit_id"]):
        stream, batch = c["stream_id"], c["batch_id"]
        if c["action"] != "deltacommit" or stream is None or batch is None:
            continue
        before, run = last.get(stream, (-1, 0))
        last[stream] = (batch, run + (batch <= before))
        if c["state"] == "COMPLETED" and c["completed_at"] is not None:
            runs[stream, last[stream][1]].append((c["commit_id"], (c["completed_at"] - c["requested_at"]).total_seconds()))
    want = [(*k, v[0][0], len(v), v[0][1], sum(s for _, s in v) / len(v), max(s for _, s in v)) for k, v in runs.items()]
    got = collect(lake_reports.commit_latency_by_stream(spark, tables))
    assert len(got) == len(want)
    for g, w in zip(got, _sorted(want)):
        assert g[:5] == w[:5] and abs(g[5] - w[5]) < 1e-9 and g[6] == w[6]


def test_catalog_publish_read(spark, tables):
    want = [("persona_mor_ro", *(r[c] for c in brute.COLS)) for r in brute.read_optimized(tables).values()]
    want += [("persona_mor_rt", *(r[c] for c in brute.COLS)) for r in brute.snapshot(tables).values()]
    want += [("persona_cow", *r) for r in brute.stream_latest(tables)]
    for _ in range(2):  # publishing again changes nothing
        assert collect(catalog_reports.catalog_publish_read(spark, tables)) == _sorted(want)
