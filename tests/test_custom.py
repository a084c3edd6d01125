"""User decoders and row maps plugged into the pipeline."""

import brute
from pyspark.sql.types import StructType
from keelson.functions.custom import map_rows, python_decoder
from conftest import collect

from keelson.plans import custom_jobs


def _key(t):
    return tuple((x is None, x) for x in t)


def test_custom_decoder_agrees_with_strict_decoder(spark, tables):
    got = collect(custom_jobs.custom_decoder(spark, tables))
    want = []
    for r in brute.distinct_messages(tables):
        rec = brute.split_decode(r["value"])
        want.append((r["partition"], r["offset"], *(rec or (None,) * 5), rec is None))
    assert got == sorted(want, key=_key)


def test_custom_row_map_is_one_to_one(spark, tables):
    got = collect(custom_jobs.custom_row_map(spark, tables))
    want = sorted((tuple(None if v is None else str(v) for v in rec) for _, rec in brute.good(tables)), key=_key)
    assert got == want


def test_integers_keep_their_value_beside_rejects_and_nulls(spark):
    rows = spark.createDataFrame([(bytearray(b"1152921504606846977"),), (bytearray(b"no"),), (None,)], "value binary")
    decoder = python_decoder(lambda v: (int(v),) if v and v.isdigit() else None, StructType.fromDDL("n long"))
    assert sorted((r["n"] or 0, r["is_bad"]) for r in decoder(rows).collect()) == [(0, True), (0, True), (1152921504606846977, False)]
    ages = spark.createDataFrame([(10,), (None,)], "age int")
    texts = map_rows(ages, lambda r: {"age": str(r["age"])}, "age string").collect()
    assert sorted(r["age"] for r in texts) == ["10", "None"]
