"""Page and embedding operators against brute force, on small rows made up for these tests."""

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from keelson.llm import embedding_dedup, nearest, url_filter, warc
from keelson.session import new_run_dir


def test_urls_follow_the_longest_rule(spark):
    urls = {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"),
        "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/fr/": ("example.net", "/fr/", "net/", "block"),
        "http://fakeexample.com/de/": ("fakeexample.com", "/de/", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://x.org/fr/a#b": ("x.org", "/fr/a", "org/fr/", "allow"),
        "http://x.org/login": ("x.org", "/login", "page:login", "block"),
        "http://net": ("net", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_filter.judge_urls(pages, url_filter.HOST_RULES + url_filter.PAGE_RULES).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in rows] == list(urls.values())


def test_archives_hold_every_page_and_repeat_byte_for_byte(spark):
    same = "é" * 700
    rows = [(1, "http://a/\r\nb", same), (2, None, same), (3, "http://c", None), (4, "http://d", ""), (5, "http://e", "x"), (6, "http://f", "x"), (9, "http://g", same)]
    rows += [(k, f"http://h/{k}", f"page {k} " * 400) for k in range(10, 60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    sums = []
    for parts in (1, 5):
        folder = new_run_dir(spark, "test-warc")
        warc.write_warc(pages.repartition(parts), folder, shard_bytes=50_000, roll_bytes=2_000)
        files = spark.read.format("binaryFile").load(f"{folder}/*.warc.gz").collect()
        sums.append({f["path"].rpartition("/")[2]: hashlib.sha1(f["content"]).hexdigest() for f in files})
        found = {r["id"]: r for r in warc.read_warc(spark, folder).collect()}
        assert {k: r["refers_to"] for k, r in found.items() if r["record_type"] == "revisit"} == {1: 9, 2: 9}
        for k, _, html in rows:
            raw = (html or "").encode()
            assert (found[k]["payload_bytes"], found[k]["payload_digest"]) == (len(raw), hashlib.sha1(raw).hexdigest())
            assert found[k]["payload"] == (None if k in (1, 2) else html or "")
    assert sums[0] == sums[1] and len(sums[0]) > 3


def vectors(spark, dims=16):
    random = np.random.default_rng(5)
    rows = random.standard_normal((300, dims))
    rows[100:140] = rows[7] + 0.05 * random.standard_normal((40, dims))
    rows[140:150] = rows[8]
    odd = [None, [], [0.0] * dims, [math.nan] * dims, [None] * dims, [math.inf] + [1.0] * (dims - 1), [1.0]]
    data = [*map(list, rows.tolist()), *odd]
    return rows, spark.createDataFrame([(k, v) for k, v in enumerate(data)], "vec_id long, embedding array<double>")


def test_nearest_are_exact(spark):
    rows, table = vectors(spark)
    found = {}
    for r in nearest.nearest(table, F.col("id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["id"])
    for q in range(0, 300, 20):
        score = (rows * rows[q]).sum(axis=1)
        assert found.pop(q) == [int(k) for k in np.lexsort((np.arange(300), -score)) if k != q][:5]
    assert not found


def test_near_embeddings_match_brute_force(spark):
    rows, table = vectors(spark)
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    group = np.arange(300)
    for _ in range(300):
        group = np.minimum(group, np.where(near, group, 300).min(axis=1))
    found = {r["id"]: (r["n_links"], r["component"]) for r in embedding_dedup.near_embeddings(table).collect()}
    want = {k: (int(near[k].sum()), int(group[k])) for k in range(300)} | {k: (0, k) for k in range(300, 307)}
    assert found == want
    assert embedding_dedup.near_embeddings(table.limit(0)).count() == 0
    assert nearest.nearest(table.limit(0), F.lit(True)).count() == 0


def test_copies_near_only_to_their_base_join_it(spark):
    random = np.random.default_rng(9)
    turned = np.linalg.qr(random.standard_normal((128, 128)))[0]
    base, others = turned[0], turned[1:101]
    rows = [*(0.92 * base + math.sqrt(1 - 0.92**2) * others), base]
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r["id"]: (r["n_links"], r["component"]) for r in embedding_dedup.near_embeddings(table).collect()}
    assert found == {k: (1, 0) for k in range(100)} | {100: (100, 0)}


def test_stored_codes_bound_every_cosine():
    rows = np.random.default_rng(3).standard_normal((200, 50))
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    codes, caught = embedding_dedup.sign_codes(unit)
    estimate, slack = embedding_dedup.bounded_cosines(embedding_dedup.directions(codes, 50), caught, unit)
    assert codes.shape == (200, 7) and (np.abs(estimate - unit @ unit.T) <= slack[:, None]).all()
