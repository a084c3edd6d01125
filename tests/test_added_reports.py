"""Reports added for operating the ingest: decode failures, commit timing, base versions."""

import brute
from conftest import collect

from keelson.plans import decoding, lake_reports, topic_reports


def _key(t):
    return tuple((x is None, x) for x in t)


def test_decode_error_reasons(spark, tables):
    got = collect(topic_reports.decode_error_reasons(spark, tables))
    split = {(r[0], r[1]): r for r in collect(decoding.split_decode(spark, tables))}
    acc = {}
    for (p, o), r in split.items():
        if r[7]:
            a = acc.setdefault((p, r[8]), [0, o, o])
            a[0] += 1
            a[1], a[2] = min(a[1], o), max(a[2], o)
    want = sorted(((p, e, *v) for (p, e), v in acc.items()), key=_key)
    assert got == want
    assert sum(g[2] for g in got) == sum(1 for r in brute.distinct_messages(tables) if brute.split_decode(r["value"]) is None)


def test_commit_durations(spark, tables):
    ok = sorted(brute.counted(tables).values(), key=lambda c: c["commit_id"])
    last = {}
    want = []
    for c in ok:
        dur = None if c["completed_at"] is None else (c["completed_at"] - c["requested_at"]) / brute.dt_mod.timedelta(milliseconds=1) / 1000
        prev = last.get(c["action"])
        gap = None if prev is None else (c["requested_at"] - prev) / brute.dt_mod.timedelta(milliseconds=1) / 1000
        last[c["action"]] = c["requested_at"]
        want.append((c["commit_id"], c["instant"], c["action"], dur, gap))
    assert collect(lake_reports.commit_durations(spark, tables)) == sorted(want, key=_key)


def test_base_version_summary(spark, tables):
    per = {}
    for r in brute.rows(tables, "lake_base"):
        v = per.setdefault(r["pt"], {}).setdefault(r["_version"], [0, set()])
        v[0] += 1
        v[1].add(r["_file"])
    want = []
    for pt, versions in per.items():
        cur = max(versions)
        want.append((pt, len(versions), cur, versions[cur][0], len(versions[cur][1])))
    assert collect(lake_reports.base_version_summary(spark, tables)) == sorted(want, key=_key)
