"""Topic jobs against plain-Python versions on the real tables and odd rows."""

import datetime

import brute
import pytest
from conftest import collect

from keelson.plans import decoding, offsets, topic_reports


def _key(t):
    return tuple((x is None, x) for x in t)


def test_split_decode_matches(spark, tables):
    got = collect(decoding.split_decode(spark, tables))
    want = []
    for r in brute.distinct_messages(tables):
        rec = brute.split_decode(r["value"])
        if rec is None:
            want.append((r["partition"], r["offset"]))
        else:
            want.append((r["partition"], r["offset"], *rec))
    got_short = [g[:2] if g[7] else g[:7] for g in got]
    assert sorted(got_short, key=_key) == sorted(want, key=_key)
    assert all((g[8] is not None) == g[7] for g in got)


def test_csv_decode_matches(spark, tables):
    got = collect(decoding.csv_decode(spark, tables))
    want = []
    for r in brute.distinct_messages(tables):
        rec = brute.csv_decode(r["value"])
        want.append((r["partition"], r["offset"]) if rec is None else (r["partition"], r["offset"], *rec))
    got_short = [g[:2] if g[7] else g[:7] for g in got]
    assert sorted(got_short, key=_key) == sorted(want, key=_key)


def test_csv_file_scan_matches(spark, tables):
    got = collect(decoding.csv_file_scan(spark, tables))
    want = []
    for r in brute.rows(tables, "backfill_lines"):
        line = r["line"]
        if line.startswith("﻿"):
            line = line[1:]
        if line.endswith("\r"):
            line = line[:-1]
        if line.strip(" \t") == "":
            continue
        rec = brute.csv_fields(line)
        want.append((r["path"], r["line_no"], True) if rec is None else (r["path"], r["line_no"], *rec, False))
    got_short = [(g[0], g[1], True) if g[7] else g for g in got]
    assert sorted(got_short, key=_key) == sorted(want, key=_key)


@pytest.mark.parametrize("order,fn", [
    ("numeric", topic_reports.latest_by_key),
    ("text", topic_reports.latest_by_text_order),
    ("arrival", topic_reports.latest_by_arrival),
])
def test_latest(spark, tables, order, fn):
    assert collect(fn(spark, tables)) == brute.latest(tables, order)


def test_late_update_audit(spark, tables):
    assert collect(topic_reports.late_update_audit(spark, tables)) == brute.late_records(tables)


def test_late_records_across_small_blocks(spark, tables):
    messages = spark.read.parquet(f"{tables}/feed_messages.parquet")
    got = collect(topic_reports.late_records(messages, block_ms=1000))
    assert got == brute.late_records(tables)
    # Every key with more than 50 records is cut into blocks of about 50.
    assert collect(topic_reports.late_records(messages, rows_per_block=50)) == brute.late_records(tables)


def test_field_count_profile(spark, tables):
    assert collect(topic_reports.field_count_profile(spark, tables)) == brute.field_counts(tables)


def test_partition_label_audit(spark, tables):
    assert collect(topic_reports.partition_label_audit(spark, tables)) == brute.label_audit(tables)


def test_partition_activity(spark, tables):
    assert collect(topic_reports.partition_activity(spark, tables)) == brute.activity(tables)


def test_approx_keys_within_bound(spark, tables):
    exact = {pt: keys for pt, _, keys in brute.activity(tables)}
    got = dict(collect(topic_reports.approx_keys_per_partition(spark, tables)))
    assert set(got) == set(exact)
    for pt, v in got.items():
        assert abs(v - exact[pt]) <= 0.05 * exact[pt]


def test_hot_keys_top(spark, tables):
    got = [tuple(r) for r in topic_reports.hot_keys_top(spark, tables).orderBy("rank").collect()]
    want = brute.hot_keys(tables)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(abs(g[3] - w[3]) < 1e-12 for g, w in zip(got, want))


def test_topic_partition_health(spark, tables):
    assert collect(topic_reports.topic_partition_health(spark, tables)) == brute.partition_health(tables)


def test_health_with_small_offset_blocks(spark, tables):
    messages = spark.read.parquet(f"{tables}/feed_messages.parquet")
    assert collect(topic_reports.partition_health(messages, block=64)) == brute.partition_health(tables)


def test_redelivered_records(spark, tables):
    got = [(bytes(g[0]), *g[1:]) for g in collect(topic_reports.redelivered_records(spark, tables))]
    assert sorted(got) == brute.resends(tables)


def test_decode_error_summary(spark, tables):
    assert collect(topic_reports.decode_error_summary(spark, tables)) == brute.decode_errors(tables)


def test_resume_positions_and_lag(spark, tables):
    want = brute.resume_positions(tables)
    got = collect(offsets.topic_resume_positions(spark, tables))
    assert got == sorted(w[:4] for w in want)
    lag = collect(offsets.consumer_lag(spark, tables))
    assert lag == sorted((g, p, r, e, e - r) for g, p, r, _, e in want)


def test_lateness_quantiles_within_rank_bounds(spark, tables):
    per = {}
    for r, rec in brute.good(tables):
        per.setdefault(r["partition"], []).append(brute.epoch_ms(r["timestamp"]) - rec[3])
    for row in topic_reports.lateness_quantiles(spark, tables).collect():
        values = sorted(per[row["partition"]])
        n = len(values)
        assert row["records"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            lo = values[max(0, int((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, int((q + 0.01) * n))]
            assert lo <= got <= hi


def test_positional_bind(spark, tables):
    got = collect(decoding.positional_bind(spark, tables))
    want = sorted((r["partition"], r["offset"], rec[0], rec[1], str(rec[2])) for r, rec in brute.good(tables))
    assert got == want


def test_backfill_then_stream(spark, tables):
    best = {}
    for r in brute.rows(tables, "backfill_lines"):
        line = r["line"].removeprefix("﻿").removesuffix("\r")
        if line.strip(" \t") == "":
            continue
        rec = brute.csv_fields(line)
        if rec is None or rec[0] is None:
            continue
        k = ((rec[3] is not None, rec[3] or 0), 0, r["path"], r["line_no"])
        if rec[0] not in best or k > best[rec[0]][0]:
            best[rec[0]] = (k, rec + ("file",))
    for r, rec in brute.good(tables):
        k = ((True, rec[3]), 1, brute.arrival(r))
        cur = best.get(rec[0])
        if cur is None or (k[0], k[1]) > (cur[0][0], cur[0][1]) or ((k[0], k[1]) == (cur[0][0], cur[0][1]) and k[2] > cur[0][2]):
            best[rec[0]] = (k, rec + ("topic",))
    want = sorted((v[1] for v in best.values()), key=_key)
    assert collect(topic_reports.backfill_then_stream_latest(spark, tables)) == want
