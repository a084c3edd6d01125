"""Document operators against brute force, on small rows made up for these tests."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keelson.llm import mixing, near_dedup, quality, sentencepiece_codec, substring_dedup, toxicity
from keelson.llm.words import frugal, split_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = " ".join(f"w{k}" for k in range(40))
LONG = " ".join(f"x{k % 977}y{k % 31}" for k in range(30_000))
TEXTS = [
    f"one {PASSAGE} end", f"two\n{PASSAGE}\tother", None, "", "  ", "short text", "short text", LONG, LONG + " more",
    "ÄÖ  no-break " + PASSAGE[:80], "The Same Words here and There", "the same words HERE and there", "a  b ", " c",
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bucket string, n_words string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, None, None if k % 4 == 3 else f"s{k % 4}", None, "clash", "clash") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, PASSAGE, None, "s0", None, None, None)], SCHEMA)


def words(text):
    return WORD.findall(text or "")


def test_repeated_passages_go(docs):
    first = {}
    for k, text in enumerate(TEXTS):
        w = words(text)
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i : i + 13]), k)
    found = {r["doc_id"]: r for r in substring_dedup.remove_repeats(docs).collect()}
    assert len(found) == len(TEXTS) + 1 and found[None]["n_removed"] == 0
    for k, text in enumerate(TEXTS):
        w = words(text)
        keep = [True] * len(w)
        for i in range(len(w) - 12):
            if first[tuple(w[i : i + 13])] < k:
                keep[i : i + 13] = [False] * 13
        assert words(found[k]["text"]) == [a for a, b in zip(w, keep) if b]
        assert (found[k]["n_words"], found[k]["n_removed"]) == (len(w), keep.count(False))
        assert all(keep) is False or found[k]["text"] == text


def test_a_common_phrase_fills_no_bucket(spark):
    # Made-up texts that all hold one phrase between words of their own.
    phrases = [f"{a} {b} phrase" for a in ("one", "some") for b in ("very", "most")]
    texts = [(k, " ".join([*(f"a{k}x{i}" for i in range(12)), phrases[k % 4], *(f"b{k}x{i}" for i in range(12))])) for k in range(1200)]
    docs = substring_dedup._named(spark.createDataFrame(texts, "doc_id long, text string"), "doc_id", "text").cache()
    common = substring_dedup.common_triples(docs, len(texts))
    assert len(common) == len(phrases)

    def largest(known):
        ranks = substring_dedup._ranks(split_words(pa.array([t for _, t in texts])).hashes, known)
        return np.unique(substring_dedup._least(ranks, 11), return_counts=True)[1].max()

    assert largest(common) <= 22 < largest(common[:0])


def test_frugal_work_returns_what_it_did():
    batches = [pa.record_batch({"n": [1, 2]}), pa.record_batch({"n": [3]})]

    def each(batches):
        yield from batches

    assert list(frugal(each)(iter(batches))) == batches
    assert frugal(lambda rows: rows.slice(1))(batches[0]).to_pylist() == [{"n": 2}]


def test_long_words_of_the_same_letters_differ():
    # Letters dealt by the parity of the place's bits, and the other way round.
    one = "".join("ab"[k.bit_count() % 2] for k in range(4096))
    assert len(set(split_words(pa.array([one, one.translate({97: "b", 98: "a"})])).hashes)) == 2


def brute_groups(texts, size, percent):
    sets = []
    for text in texts:
        w = words((text or "").lower())
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, two in enumerate(sets):
                if one and two and 100 * len(one & two) >= percent * len(one | two):
                    group[a] = group[b] = min(group[a], group[b])
    return [(len(s), g) for s, g in zip(sets, group)]


def test_near_duplicates_match_brute_force(spark):
    # Copies that each differ from one base text but not all from each other.
    base = [f"b{k}" for k in range(120)]
    texts = [" ".join(base[:k] + ["new", f"n{k}"] + base[k + 2 :]) for k in range(0, 110, 9)] + [" ".join(base), *TEXTS]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["id"]: (r["n_shingles"], r["component"]) for r in near_dedup.near_duplicates(df, size=3, percent=92).collect()}
    assert [found[k] for k in range(len(texts))] == brute_groups(texts, 3, 92)


def test_documents_of_one_template_are_not_compared(spark):
    # Made-up letters: a common text, then words of their own; the last two are near.
    common = [f"t{k}" for k in range(90)]
    own = [[f"d{doc}w{k}" for k in range(40)] for doc in range(60)]
    texts = [" ".join([*common, *words]) for words in own] + [" ".join([*common, *own[-1][:-1], "other"])]
    sets = [list(x.view("int64").tolist()) for x in near_dedup.shingle_sets(pa.array(texts), 3)]
    members = spark.createDataFrame([(k, 0, False, s) for k, s in enumerate(sets)], "id long, cluster long, near boolean, shingles array<long>")
    assert {r["id"] for r in near_dedup._by_rare_shingles(members, 85).collect()} == {59, 60}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["id"]: r["component"] for r in near_dedup.near_duplicates(df, size=3, percent=85).collect()}
    assert found == {k: min(k, 59) for k in range(61)}


def test_a_chance_shingle_does_not_chain_clusters(spark):
    # Made-up hashes: each cluster's documents share shingles of their own, and 7 occurs in both clusters.
    sets = [(1, 0, [7, *range(10, 20)]), (2, 0, [7, *range(10, 20)]), (3, 1, [7, *range(30, 40)]), (4, 1, [7, *range(30, 40)])]
    members = spark.createDataFrame([(k, c, False, s) for k, c, s in sets], "id long, cluster long, near boolean, shingles array<long>")
    dealt = {r["id"]: r["cluster"] for r in near_dedup._by_rare_shingles(members, 9).collect()}
    assert dealt == {1: 1, 2: 1, 3: 3, 4: 3}


def test_near_duplicates_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_dedup.near_duplicates(empty).count() == 0
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_mix_reaches_its_targets(spark):
    rows = [(k, "word " * (k % 50 + 1), f"s{k % 5}" if k % 5 else None) for k in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(df, (5, 2, 1)).cache()
    sources = mixed.groupBy("source").agg(F.first("mix_target").alias("t"), F.first("mix_source_size").alias("s"), F.sum(F.col("mix_copies") * F.col("mix_size")).alias("k"))
    sources = {r["source"]: r for r in sources.collect()}
    total = sum(r["s"] for r in sources.values())
    assert sum(r["t"] for r in sources.values()) == pytest.approx(total)
    assert all(r["t"] <= 3 * r["s"] + 1e-6 and abs(r["k"] - r["t"]) <= 0.02 * r["t"] for r in sources.values())
    again = mixing.mix(df.repartition(7), (5, 2, 1)).select("doc_id", "mix_copies")
    assert again.exceptAll(mixed.select("doc_id", "mix_copies")).count() == 0
    assert mixing.mixed_documents(df, (5, 2, 1)).count() == mixed.agg(F.sum("mix_copies")).first()[0]


def brute_targets(sizes, weights, most):
    """Share all words by weight; what full sources can't take goes to the others, again and again."""
    weight = {s: weights[k % len(weights)] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        share = {s: most * sizes[s] if s in full else left * weight[s] / sum(weight[o] for o in sizes if o not in full) for s in sizes}
        over = {s for s in sizes if s not in full and share[s] > most * sizes[s]}
        if not over:
            return share
        full |= over


@pytest.mark.parametrize("weights", [(5, 2, 1), (1, 9)])
def test_targets_and_clashing_columns(spark, weights):
    # Made-up documents, some with equal ids; two sources are too small for their share.
    rows = [(k // 2, "word " * (k % 9), s, k, "x") for k in range(400) for s in [["b", "a", None, "ä", "c"][0 if k % 40 == 0 else 1 if k % 40 == 1 else 2 + k % 3]]]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_offset long, mix_key string")
    found = mixing.mix(df, weights).collect()
    assert len(found) == len(rows) and {r["mix_offset"] for r in found} == set(range(400))
    sizes = {}
    for _, text, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len(words(text))
    want = brute_targets(sizes, weights, 3)
    assert any(t == 3 * sizes[s] for s, t in want.items())
    assert all(r["mix_target"] == pytest.approx(want[r["source"]]) for r in found)
    again = {(r["mix_offset"], r["mix_copies"]) for r in mixing.mix(df.repartition(5, "mix_offset"), weights).collect()}
    assert again == {(r["mix_offset"], r["mix_copies"]) for r in found}


def test_mix_of_nothing(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, text string, source string"), (5, 2, 1)).count() == 0


def test_mix_of_texts_without_words(docs):
    assert mixing.mix(docs.where("text is null or text = ''"), (5, 2, 1)).agg(F.sum("mix_copies")).first()[0] == 0


def test_ids_are_the_models_own_and_decode_to_the_text(docs):
    model = sentencepiece_codec.read_model()
    own = sentencepiece_codec._processor(model)
    for r in sentencepiece_codec.encode_documents(docs, model).where("doc_id is not null").collect():
        text = TEXTS[r["doc_id"]]
        assert r["exact"] and r["ids"] == (None if text is None else own.encode(text))


def test_scores_without_labels_and_on_odd_texts(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = quality.fit_quality(docs, labels)
    scores = docs.select(quality.quality_score(model, F.col("text")).alias("s")).collect()
    assert len(scores) == len(TEXTS) + 1 and {r["s"] for r in scores} == {0.5}


def test_telling_words_come_from_the_fitted_rows(spark):
    labels = spark.range(80).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"))
    plain = labels.select("doc_id", F.lit("plain").alias("text"))
    fitted = {r["id"] for r in quality.labelled_sample(plain, labels, ["toxic"], most_rows=10).collect()}
    rows = [(k, ("plain grim" if k in fitted else "plain other") if k % 2 else "plain") for k in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    chain = toxicity.fit_chain(docs, labels, ["toxic"], words=1, most_rows=10)
    assert len(fitted) == 10 and chain.vocabulary.tolist() == toxicity._word_rows(pa.array(["grim"]))[1].tolist()


def test_held_out_quality_and_toxicity(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for job, label in ((quality.quality_scores, "quality"), (toxicity.toxic_documents, "toxic")):
        judged = job(spark, folder).where("held_out").join(labels, "doc_id").groupBy(label, "predicted").count().collect()
        right = sum(r["count"] for r in judged if r[label] == r["predicted"])
        assert right >= 0.97 * sum(r["count"] for r in judged)
