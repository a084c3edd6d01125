"""Reads of the stored merge-on-read table against plain-Python versions."""

import brute
from conftest import collect

from keelson.plans import lake_reports


def _key(t):
    return tuple((x is None, x) for x in t)


def _sorted(rows):
    return sorted(rows, key=_key)


def test_mor_snapshot_read(spark, tables):
    want = _sorted(brute.project(brute.snapshot(tables)))
    assert collect(lake_reports.mor_snapshot_read(spark, tables)) == want


def test_read_optimized_read(spark, tables):
    want = _sorted(brute.project(brute.read_optimized(tables), brute.COLS + ("_version",)))
    assert collect(lake_reports.read_optimized_read(spark, tables)) == want


def test_snapshot_as_of(spark, tables):
    want = _sorted(brute.project(brute.snapshot(tables, upto=216, delta_only=True)))
    assert collect(lake_reports.snapshot_as_of(spark, tables)) == want


def test_as_of_latest_equals_snapshot(spark, tables):
    a = collect(lake_reports.snapshot_as_of(spark, tables, 10**9))
    assert a == collect(lake_reports.mor_snapshot_read(spark, tables))


def test_incremental_read(spark, tables):
    ok = brute.counted(tables)
    starts = [c["commit_id"] for c in ok.values() if c["instant"] >= "20260325000000"]
    start = min(starts, key=lambda i: ok[i]["instant"]) if starts else None
    snap = brute.project(brute.snapshot(tables))
    want = _sorted(r for r in snap if start is not None and r[5] >= start)
    assert collect(lake_reports.incremental_read(spark, tables)) == want
    by_number = collect(lake_reports.incremental_read(spark, tables, 150))
    assert by_number == _sorted(r for r in snap if r[5] >= 150)


def test_partition_filtered(spark, tables):
    snap = brute.project(brute.snapshot(tables))
    want = _sorted(r for r in snap if r[4] is not None and "2026-03-10" <= r[4] <= "2026-03-16")
    assert collect(lake_reports.partition_filtered_snapshot_read(spark, tables)) == want


def test_partition_moves(spark, tables):
    s, r = brute.snapshot(tables), brute.read_optimized(tables)
    want = sorted((k, r[k]["pt"], s[k]["pt"]) for k in s if k in r and r[k]["pt"] != s[k]["pt"])
    assert collect(lake_reports.partition_moves(spark, tables)) == _sorted(want)


def test_snapshot_partition_counts(spark, tables):
    counts = {}
    for r in brute.snapshot(tables).values():
        counts[r["pt"]] = counts.get(r["pt"], 0) + 1
    want = _sorted((k, v, v) for k, v in counts.items())
    assert collect(lake_reports.snapshot_partition_counts(spark, tables)) == want


def test_snapshot_diff(spark, tables):
    a, b = brute.snapshot(tables, 200, True), brute.snapshot(tables, 240, True)
    want = []
    for k in set(a) | set(b):
        ra, rb = a.get(k), b.get(k)
        if ra is None:
            change = "insert"
        elif rb is None:
            change = "delete"
        elif any(ra[c] != rb[c] for c in ("name", "age", "dt", "pt")):
            change = "update"
        else:
            continue
        def g(r, c):
            return None if r is None else r[c]
        want.append((k, change, g(ra, "dt"), g(rb, "dt"), g(ra, "pt"), g(rb, "pt"),
                     g(ra, "name"), g(rb, "name"), g(ra, "age"), g(rb, "age")))
    assert collect(lake_reports.snapshot_diff(spark, tables)) == _sorted(want)


def test_declared_schema_read(spark, tables):
    want = _sorted(
        (r["uuid"], r["name"], brute.strict_int(r["age"], brute.INT32),
         brute.strict_int(r["dt"], brute.INT64), r["pt"])
        for r in brute.snapshot(tables).values()
    )
    assert collect(lake_reports.declared_schema_read(spark, tables)) == want


def test_encode_line_round_trip(spark, tables):
    lines = dict(collect(lake_reports.encode_line(spark, tables)))
    snap = brute.snapshot(tables)
    assert set(lines) == set(snap)
    for k, r in snap.items():
        fields = [r[c] for c in brute.COLS]
        assert lines[k] == ",".join("" if f is None else f for f in fields)
        clean = all(f not in (None, "") and "," not in f for f in fields)
        if clean and brute.strict_int(r["age"], brute.INT32) is not None and brute.strict_int(r["dt"], brute.INT64) is not None:
            assert brute.split_decode(lines[k].encode()) == (r["uuid"], r["name"], int(r["age"]), int(r["dt"]), r["pt"])


def test_commit_recovery_plan(spark, tables):
    ok = brute.counted(tables)
    want = _sorted(
        (c["commit_id"], c["instant"], c["action"], "rollback" if c["state"] != "COMPLETED" else "skip")
        for c in brute.rows(tables, "lake_commits") if c["commit_id"] not in ok
    )
    assert collect(lake_reports.commit_recovery_plan(spark, tables)) == want


def test_commit_stats(spark, tables):
    ok = brute.counted(tables)
    changes = {tuple(sorted(r.items())) for r in brute.rows(tables, "lake_changes")}
    per = {}
    for t in changes:
        r = dict(t)
        per.setdefault(r["_commit"], []).append(r)
    want = []
    for cid, c in ok.items():
        if c["action"] != "deltacommit":
            continue
        rs = per.get(cid, [])
        want.append((cid, c["instant"], len(rs), len({r["uuid"] for r in rs}), len({r["pt"] for r in rs})))
    assert collect(lake_reports.commit_stats(spark, tables)) == _sorted(want)


def test_pending_changes(spark, tables):
    ok = brute.counted(tables)
    comps = [c["commit_id"] for c in brute.rows(tables, "lake_commits")
             if c["action"] == "compaction" and c["state"] == "COMPLETED"]
    last = max(comps) if comps else -1
    changes = {tuple(sorted(r.items())) for r in brute.rows(tables, "lake_changes")}
    acc = {}
    for t in changes:
        r = dict(t)
        c = ok.get(r["_commit"])
        if c is None or c["action"] != "deltacommit" or r["_commit"] <= last:
            continue
        a = acc.setdefault(r["pt"], [0, set(), r["_commit"], r["_commit"]])
        a[0] += 1
        a[1].add(r["uuid"])
        a[2], a[3] = min(a[2], r["_commit"]), max(a[3], r["_commit"])
    want = _sorted((k, v[0], len(v[1]), v[2], v[3]) for k, v in acc.items())
    assert collect(lake_reports.pending_changes_by_partition(spark, tables)) == want


def test_compact_every_n(spark, tables):
    ok = brute.counted(tables)
    deltas = sorted(c for c, v in ok.items() if v["action"] == "deltacommit")
    changes = {tuple(sorted(r.items())) for r in brute.rows(tables, "lake_changes")}
    per = {}
    for t in changes:
        per[dict(t)["_commit"]] = per.get(dict(t)["_commit"], 0) + 1
    want = [(i + 1, c, c, 1, per.get(c, 0)) for i, c in enumerate(deltas)]
    assert collect(lake_reports.compact_every_n(spark, tables)) == want


def test_table_define_validate(spark, tables):
    got = {r["table_name"]: r for r in lake_reports.table_define_validate(spark, tables).collect()}
    assert got["persona_mor"]["valid"] and got["persona_mor"]["type"] == "MERGE_ON_READ"
    assert got["persona_located"]["valid"] and got["persona_located"]["type"] == "COPY_ON_WRITE"
    assert not got["persona_cow_nokey"]["valid"] and got["persona_cow_nokey"]["problem"]
    assert not got["persona_console"]["valid"]
    assert got["persona_typed_cow"]["valid"]
