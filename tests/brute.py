"""Plain-Python versions of the jobs, written for clarity, not speed.

Tests compare the Spark jobs with these on small tables.  They read the
Parquet tables with pyarrow and work row by row.
"""

from __future__ import annotations

import datetime as dt_mod
import re
from collections import defaultdict

import pyarrow.parquet as pq

INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)
DIGITS = re.compile(r"[+-]?[0-9]+")
EPOCH = dt_mod.datetime(1970, 1, 1)


def rows(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def strict_int(text, bounds):
    if text is None or not DIGITS.fullmatch(text):
        return None
    v = int(text)
    return v if bounds[0] <= v <= bounds[1] else None


def utf8(value):
    if value is None:
        return None
    try:
        return bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None


def java_split(text):
    parts = text.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def split_decode(value):
    """(uuid, name, age, dt, pt) or None when the strict decoder rejects it."""
    text = utf8(value)
    if not text:
        return None
    parts = java_split(text)
    if len(parts) < 5 or parts[0] == "":
        return None
    age, dt = strict_int(parts[2], INT32), strict_int(parts[3], INT64)
    if age is None or dt is None:
        return None
    return (parts[0], parts[1], age, dt, parts[4])


def parse_csv(line):
    """List of (quoted, text) fields, or None when the line is not valid CSV."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                ch = line[j]
                if ch == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(ch)
                j += 1
            fields.append((True, "".join(buf)))
            i = j
        else:
            j = i
            while j < n and line[j] not in ',"':
                j += 1
            if j < n and line[j] == '"':
                return None
            fields.append((False, line[i:j]))
            i = j
        if i == n:
            return fields
        if line[i] == ",":
            i += 1
            if i == n:
                fields.append((False, ""))
                return fields
            continue
        return None


def csv_fields(line, types=("s", "s", "i", "l", "s")):
    """Typed fields of a CSV record, or None when it is bad."""
    fields = parse_csv(line)
    if fields is None or len(fields) != len(types):
        return None
    out = []
    for (quoted, text), t in zip(fields, types):
        value = text if (quoted or text != "") else None
        if t in ("i", "l"):
            if value is None or value == "":
                out.append(None)
                continue
            v = strict_int(value, INT32 if t == "i" else INT64)
            if v is None:
                return None
            out.append(v)
        else:
            out.append(value)
    return tuple(out)


def csv_decode(value, types=("s", "s", "i", "l", "s")):
    text = utf8(value)
    if not text:
        return None
    if text.endswith("\r\n"):
        text = text[:-2]
    elif text.endswith("\n"):
        text = text[:-1]
    return csv_fields(text, types)


def distinct_messages(tables_dir):
    seen = {}
    for r in rows(tables_dir, "feed_messages"):
        seen.setdefault((r["partition"], r["offset"]), r)
    return list(seen.values())


def good(tables_dir):
    out = []
    for r in distinct_messages(tables_dir):
        rec = split_decode(r["value"])
        if rec is not None:
            out.append((r, rec))
    return out


def arrival(r):
    return (r["timestamp"], r["partition"], r["offset"])


def latest(tables_dir, order):
    best = {}
    for r, rec in good(tables_dir):
        if order == "numeric":
            k = (rec[3], arrival(r))
        elif order == "text":
            k = (str(rec[3]), arrival(r))
        else:
            k = (arrival(r),)
        cur = best.get(rec[0])
        if cur is None or k > cur[0]:
            best[rec[0]] = (k, rec)
    return sorted(v[1] for v in best.values())


def late_records(tables_dir):
    by_key = defaultdict(list)
    for r, rec in good(tables_dir):
        by_key[rec[0]].append((arrival(r), r, rec))
    out = []
    for items in by_key.values():
        items.sort(key=lambda x: x[0])
        run = None
        for _, r, rec in items:
            if run is not None and run > rec[3]:
                out.append((r["partition"], r["offset"], rec[0], rec[3], run))
            run = rec[3] if run is None else max(run, rec[3])
    return sorted(out)


def field_counts(tables_dir):
    counts = defaultdict(int)
    for r in distinct_messages(tables_dir):
        text = utf8(r["value"])
        if text is None:
            continue
        counts[len(java_split(text)) if text else 0] += 1
    return sorted(counts.items())


def epoch_ms(ts):
    return (ts - EPOCH) // dt_mod.timedelta(milliseconds=1)


def label_audit(tables_dir):
    acc = {}
    for _, rec in good(tables_dir):
        pt = rec[4]
        valid = False
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", pt):
            try:
                day = dt_mod.date(int(pt[:4]), int(pt[5:7]), int(pt[8:]))
                valid = True
            except ValueError:
                valid = False
        a = acc.setdefault(pt, [0, valid, 0])
        a[0] += 1
        if not valid or (rec[3] // 86_400_000) != (day - dt_mod.date(1970, 1, 1)).days:
            a[2] += 1
    return sorted((k, v[0], v[1], v[2]) for k, v in acc.items())


def activity(tables_dir):
    acc = defaultdict(lambda: [0, set()])
    for _, rec in good(tables_dir):
        acc[rec[4]][0] += 1
        acc[rec[4]][1].add(rec[0])
    return sorted((k, v[0], len(v[1])) for k, v in acc.items())


def hot_keys(tables_dir, n=20):
    counts = defaultdict(int)
    total = 0
    for _, rec in good(tables_dir):
        counts[rec[0]] += 1
        total += 1
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:n]
    return [(i + 1, k, c, c / total) for i, (k, c) in enumerate(ranked)]


def partition_health(tables_dir):
    raw = defaultdict(int)
    for r in rows(tables_dir, "feed_messages"):
        raw[r["partition"]] += 1
    per = defaultdict(list)
    for r in distinct_messages(tables_dir):
        per[r["partition"]].append(r)
    out = []
    for p, items in per.items():
        items.sort(key=lambda r: r["offset"])
        regress = sum(
            1 for a, b in zip(items, items[1:]) if b["timestamp"] < a["timestamp"]
        )
        first, last = items[0]["offset"], items[-1]["offset"]
        tomb = sum(1 for r in items if r["value"] is None)
        out.append((p, first, last, len(items), last - first + 1 - len(items), raw[p] - len(items), regress, tomb))
    return sorted(out)


def resends(tables_dir):
    acc = {}
    for r in distinct_messages(tables_dir):
        v = r["value"]
        if not v:
            continue
        a = acc.setdefault(bytes(v), [0, None])
        a[0] += 1
        if a[1] is None or arrival(r) < a[1]:
            a[1] = arrival(r)
    return sorted((k, c, f[1], f[2]) for k, (c, f) in acc.items() if c >= 2)


def decode_errors(tables_dir):
    acc = defaultdict(lambda: [0, 0])
    for r in distinct_messages(tables_dir):
        key = (r["partition"], r["timestamp"].date())
        acc[key][0] += 1
        acc[key][1] += split_decode(r["value"]) is None
    return sorted((k[0], k[1], v[0], v[1]) for k, v in acc.items())


def resume_positions(tables_dir):
    msgs = rows(tables_dir, "feed_messages")
    bounds = {}
    for r in msgs:
        b = bounds.setdefault(r["partition"], [r["offset"], r["offset"]])
        b[0], b[1] = min(b[0], r["offset"]), max(b[1], r["offset"])
    offsets = rows(tables_dir, "feed_offsets")
    groups = {r["group_id"] for r in offsets}
    saved = {}
    for r in offsets:
        if r["topic"] != msgs[0]["topic"]:
            continue
        k = (r["group_id"], r["partition"])
        cand = (r["committed_at"], r["offset"])
        if k not in saved or cand > saved[k]:
            saved[k] = cand
    out = []
    for g in groups:
        for p, (lo, hi) in bounds.items():
            s = saved.get((g, p))
            if s is None:
                out.append((g, p, lo, "earliest", hi + 1))
            elif s[1] < lo or s[1] > hi + 1:
                out.append((g, p, lo, "reset", hi + 1))
            else:
                out.append((g, p, s[1], "committed", hi + 1))
    return sorted(out)


# ---------------------------------------------------------------- stored table


def counted(tables_dir):
    commits = sorted(rows(tables_dir, "lake_commits"), key=lambda r: r["commit_id"])
    seen, out = set(), {}
    for c in commits:
        if c["state"] != "COMPLETED":
            continue
        if c["action"] == "deltacommit" and c["stream_id"] is not None and c["batch_id"] is not None:
            k = (c["stream_id"], c["batch_id"])
            if k in seen:
                continue
            seen.add(k)
        out[c["commit_id"]] = c
    return out


def _order(r):
    return (r["dt"] is not None, r["dt"] or "", r["_commit"], r["_seq"])


def current_base(tables_dir, upto=None):
    base = [r for r in rows(tables_dir, "lake_base") if upto is None or r["_version"] <= upto]
    top = {}
    for r in base:
        top[r["pt"]] = max(top.get(r["pt"], -1), r["_version"])
    return [r for r in base if r["_version"] == top[r["pt"]]]


def snapshot(tables_dir, upto=None, delta_only=False):
    ok = counted(tables_dir)
    if delta_only:
        ok = {k: v for k, v in ok.items() if v["action"] == "deltacommit"}
    log = [
        r
        for r in rows(tables_dir, "lake_changes")
        if r["_commit"] in ok and (upto is None or r["_commit"] <= upto)
    ]
    best = {}
    for r in current_base(tables_dir, upto) + log:
        cur = best.get(r["uuid"])
        if cur is None or _order(r) > _order(cur):
            best[r["uuid"]] = r
    return best


def read_optimized(tables_dir):
    best = {}
    for r in current_base(tables_dir):
        cur = best.get(r["uuid"])
        if cur is None or _order(r) > _order(cur):
            best[r["uuid"]] = r
    return best


COLS = ("uuid", "name", "age", "dt", "pt")


def project(best, cols=COLS + ("_commit",)):
    return sorted(tuple(r[c] for c in cols) for r in best.values())


def backfill_records(tables_dir):
    """Good backfill lines as text records with their (path, line_no)."""
    out = []
    for r in rows(tables_dir, "backfill_lines"):
        line = r["line"].removeprefix("﻿").removesuffix("\r")
        if line.strip(" \t") == "":
            continue
        rec = csv_fields(line)
        if rec is None or rec[0] is None:
            continue
        uuid, name, age, dt, pt = rec
        out.append(((r["path"], r["line_no"]), {
            "uuid": uuid, "name": name,
            "age": None if age is None else str(age),
            "dt": None if dt is None else str(dt),
            "pt": pt if pt else None,
        }))
    return out


def backfill_upsert(tables_dir):
    best = snapshot(tables_dir)
    new_commit = max(r["commit_id"] for r in rows(tables_dir, "lake_commits")) + 1
    ordered = sorted(backfill_records(tables_dir), key=lambda x: x[0])
    for i, (_, rec) in enumerate(ordered):
        r = dict(rec, _commit=new_commit, _seq=i)
        cur = best.get(r["uuid"])
        if cur is None or _order(r) > _order(cur):
            best[r["uuid"]] = r
    return best


def add_column(tables_dir):
    best = {k: dict(v, extra=None) for k, v in snapshot(tables_dir).items()}
    new_commit = max(r["commit_id"] for r in rows(tables_dir, "lake_commits")) + 1
    recs = sorted(good(tables_dir), key=lambda x: arrival(x[0]))
    for i, (_, rec) in enumerate(recs):
        r = {"uuid": rec[0], "name": rec[1], "age": str(rec[2]), "dt": str(rec[3]),
             "pt": rec[4] if rec[4] else None, "extra": "666666", "_commit": new_commit, "_seq": i}
        cur = best.get(r["uuid"])
        if cur is None or _order(r) > _order(cur):
            best[r["uuid"]] = r
    return best


def stream_latest(tables_dir, columns=("uuid", "name", "age", "dt", "pt")):
    """Rows of the text ingest targets: newest by dt text, ties to later arrival."""
    best = {}
    for r, rec in good(tables_dir):
        k = (str(rec[3]), arrival(r))
        if rec[0] not in best or k > best[rec[0]][0]:
            best[rec[0]] = (k, rec)
    out = []
    for _, rec in best.values():
        full = {"uuid": rec[0], "name": rec[1], "age": str(rec[2]), "dt": str(rec[3]), "pt": rec[4] or None}
        out.append(tuple(full[c] for c in columns))
    return out


def csv_latest(tables_dir, order):
    """Rows of the CSV ingest targets (order 'ts' or 'arrival')."""
    best = {}
    for r in distinct_messages(tables_dir):
        rec = csv_decode(r["value"], ("s", "s", "i", "s", "s") if order == "ts" else ("s", "s", "i", "l", "s"))
        if rec is None or rec[0] is None:
            continue
        rec = rec[:4] + (rec[4] or None,)
        ts_text = rec[3]
        k = ((ts_text is not None, ts_text or ""), arrival(r)) if order == "ts" else (arrival(r),)
        if rec[0] not in best or k > best[rec[0]][0]:
            best[rec[0]] = (k, rec)
    return [v[1] for v in best.values()]
