"""Generated records and the file-backed topic sink, checked by round trips."""

from conftest import collect
from pyspark.sql import functions as F

from keelson.functions.codecs import split_decode
from keelson.functions.generators import generate_records
from keelson.sources.topic import append_to_file_topic, read_topic


def test_repeatable_generation(spark):
    a = collect(generate_records(spark, 1000, repeatable=True, num_partitions=4))
    b = collect(generate_records(spark, 1000, repeatable=True, num_partitions=3))
    assert a == b and len(a) == 1000
    assert {r[4] for r in a} == {f"2023-05-0{i}" for i in range(10)}
    assert all(len(r[0]) == 11 and int(r[0], 16) >= 0 for r in a)
    assert {(r[1], r[2]) for r in a} == {("zs", 10)}


def test_random_generation_has_fresh_keys(spark):
    df = generate_records(spark, 200)
    assert df.select("uuid").distinct().count() == 200
    assert df.select(F.countDistinct("dt")).first()[0] == 1


def test_topic_round_trip(spark, tmp_path):
    records = generate_records(spark, 500, repeatable=True, num_partitions=3)
    path = str(tmp_path / "topic")
    append_to_file_topic(records, path, "persona_feed")
    append_to_file_topic(records.limit(10), path, "persona_feed")
    topic = read_topic(spark, path)
    assert topic.select("partition", "offset").distinct().count() == topic.count() == 510
    decoded = split_decode(topic)
    assert decoded.where("is_bad").count() == 0
    back = collect(decoded.select("uuid", "name", "age", "dt", "pt").distinct())
    assert back == collect(records)
