"""Language, spelling and hard-negative operators on small rows made up for these tests."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keelson.llm import hard_negatives as hard
from keelson.llm import language, spelling

SENTENCES = {
    "en": "the weather was fine and they went out with their friends through the town",
    "de": "das wetter war schön und sie gingen mit ihren freunden durch die stadt",
    "el": "ο καιρός ήταν καλός και βγήκαν με τους φίλους τους στην πόλη",
}


def test_languages_of_short_odd_and_long_texts(spark):
    rows = [(lang, " ".join(np.random.default_rng(k).permutation(text.split()))) for lang, text in SENTENCES.items() for k in range(20)]
    rows += [(None, "unlabelled"), ("en", None), ("en", ""), ("de", "123 !")]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("place", F.lit(1)).withColumn("score", F.lit("x"))
    languages, profiles = language.language_profiles(docs)
    assert languages == ["de", "el", "en"] and profiles.shape == (3, language.SIZE)
    asked = {"their FRIENDS went": "en", "Ihren Freunden": "de", "φίλους": "el", None: "und", "": "und", "1 + 1 = 2 \x00": "und", "weather " * 300_000: "en", "WETTER schön " * 50: "de"}
    texts = spark.createDataFrame(list(enumerate(asked)), "id int, text string")
    found = {r["id"]: r["found"] for r in texts.select("id", language.language_of(languages, profiles, F.col("text")).alias("found")).collect()}
    assert [found[k]["lang"] for k in range(len(asked))] == list(asked.values())
    assert all(0 <= r["score"] <= 1 and (r["score"] == 0) == (r["lang"] == "und") for r in found.values())
    none = language.language_profiles(docs.limit(0))
    assert none[0] == [] and texts.select(language.language_of(*none, F.col("text")).alias("f")).where("f.lang <> 'und'").isEmpty()


def test_bundles_are_sums_over_every_letter():
    texts = ["Ab a", "", "é𝒳b", "ab", "x" * 7]
    triples = language.letter_triples(pa.array(texts))
    got = language.bundles(triples, triples.rows, len(texts), 64)
    vector = lambda c: language._letter_vector(ord(c) if c != " " else 0, 64).astype(int)
    for row, text in zip(got, texts):
        padded = f" {text.lower()} "
        want = sum((vector(a) * np.roll(vector(b), 1) * np.roll(vector(c), 2) for a, b, c in zip(padded, padded[1:], padded[2:]) if b != " "), np.zeros(64))
        assert (row == want).all()


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


@pytest.mark.parametrize("most_words", [spelling.MOST_WORDS, 20])
def test_variants_match_brute_force(spark, most_words):
    random = np.random.default_rng(4)
    words = {"".join(random.choice(list("abé𝒳"), random.integers(3, 6))): int(random.choice([1, 2, 3, 25, 300])) for _ in range(120)}
    rows = [w for w, n in words.items() for _ in range(n)] + [None, "", "ab"]
    table = spark.createDataFrame([(w, 0) for w in rows], "word string, n int")
    want = {}
    kept = {w: n for w, n in words.items() if n >= 2}
    forms = {}
    for w, n in kept.items():
        others = [o for o in kept if near(w, o)]
        best = min(others, key=lambda o: (-kept[o], o), default=None)
        forms[w] = best if best and kept[best] >= 10 * n else None
        want[w] = [forms[w], w, n, len(others), kept.get(forms[w])]
    for w, row in want.items():
        while forms[row[1]]:
            row[1] = forms[row[1]]
    found = spelling.spelling_variants(table, shortest=3, most_words=most_words)
    assert {r["word"]: [r[c] for c in ("form", "root", "n", "n_near", "form_n")] for r in found.collect()} == want
    assert any(row[1] != row[0] and row[1] != w for w, row in want.items())  # a chain of forms


def test_no_words_no_variants(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "Ab-ÀB ab1")], "doc_id int, text string")
    assert sorted(r["word"] for r in spelling.letter_runs(docs).collect()) == ["ab", "ab", "Àb"]
    assert spelling.spelling_variants(spelling.letter_runs(docs, 7)).isEmpty()


def brute_negatives(rows, anchors, positives, negatives):
    out = []
    for a in anchors:
        label, vector = rows[a]
        scored = sorted((-int(vector @ x), k) for k, (_, x) in rows.items() if k != a)
        for less, p in [s for s in scored if rows[s[1]][0] == label][:positives]:
            inside = [s for s in scored if rows[s[1]][0] != label and -30 * less <= -100 * s[0] <= -90 * less]
            out += [(a, p, rank + 1, k, -less, -s) for rank, (s, k) in enumerate(inside[:negatives])]
    return sorted(out)


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard, "ANCHOR_BLOCK", 10)  # several blocks of few rows
    monkeypatch.setattr(hard, "ROW_BLOCK", 100)
    random = np.random.default_rng(8)
    vectors = random.standard_normal((8, 12))[random.integers(0, 8, 400)] + 0.7 * random.standard_normal((400, 12))
    vectors[50:90] = vectors[50]  # ties
    vectors[90] = 0
    labels = [int(k) for k in random.choice([0, 0, 0, 1, 2], 400)]
    odd = [(400, None, [1.0] * 12), (401, 1, None), (402, 1, [math.nan] * 12), (403, 1, [None] * 12), (404, 1, [1.0]), (None, 1, [1.0] * 12), (405, 1, [1e300] * 12), (406, 0, [])]
    data = [(k, label, v.tolist()) for k, (label, v) in enumerate(zip(labels, vectors))] + odd
    table = spark.createDataFrame(data, "vec_id long, label int, embedding array<double>").withColumn("rank", F.lit("x")).withColumn("asks", F.lit(1))
    rows = {k: (label, np.floor(256 * v).astype(int)) for k, (label, v) in enumerate(zip(labels, vectors))}
    found = hard.hard_negatives(table, F.col("id") % 10 == 0, positives=3, negatives=4)
    assert sorted(map(tuple, found.collect())) == brute_negatives(rows, range(0, 400, 10), 3, 4)
    assert hard.hard_negatives(table.limit(0), F.lit(True)).isEmpty()


def test_bounds_hold_every_score():
    vectors = np.round(np.random.default_rng(2).standard_normal((60, 5)) * 100)
    vectors[3] = vectors[4] * 2
    angles = np.array(hard._angles(hard.directions(vectors[:6]))(pa.array(vectors.tolist())).to_pylist())
    sizes = np.linalg.norm(vectors, axis=1)
    low, high = hard.score_bounds(sizes, angles, sizes, angles)
    scores = vectors @ vectors.T
    assert (low <= scores).all() and (scores <= high).all() and (high - low < 0.5 * np.multiply.outer(sizes, sizes)).any()
