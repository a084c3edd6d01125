"""Printing from the tasks: every row once, many at a time."""

from keelson.streaming import console


def test_rows_are_printed_many_at_a_time(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)

    def keep(text):
        import uuid

        with open(f"{folder}/{uuid.uuid4()}", "w", encoding="utf-8") as f:
            f.write(text)

    monkeypatch.setattr(console, "print", keep, raising=False)
    # Made-up rows: a NULL, an accent, and a byte that isn't UTF-8.
    rows = spark.range(0, 1000, 1, 2).selectExpr(
        "id", "CASE WHEN id = 1 THEN NULL WHEN id = 2 THEN cast(X'61FF' AS string) ELSE 'é' END AS name"
    )
    console.print_rows(rows)
    printed = [f.read_text("utf-8") for f in tmp_path.iterdir()]
    names = {1: "NULL", 2: "a\ufffd"}
    assert sorted("\n".join(printed).split("\n")) == sorted(f"{i} | {names.get(i, 'é')}" for i in range(1000))
    assert len(printed) == 2
