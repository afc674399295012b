"""Large files: lines numbered across splits, JSON arrays cut piece by piece."""

import json
import os
import random
import tracemalloc

import pytest

from tessera.sources import splits
from tessera.sources import stage as S


def contact_line(i, fields=10):
    return "|".join([str(i), f"name {i}", *[""] * (fields - 2)])


def test_one_file_in_many_tasks_keeps_its_line_numbers(spark, scratch):
    os.makedirs(f"{scratch}/in/sub")
    lines = [contact_line(i) for i in range(30_000)]
    lines[7] = contact_line(7) + "\r"
    with open(f"{scratch}/in/large.csv", "w", newline="") as out:
        out.write("\n".join(["id|header", *lines]) + "\n")
    for name, text in {"sub/bad.csv": "h\n" + contact_line(1) + "\n\n" + contact_line(2, 9), "empty.csv": "",
                       "_hidden.csv": "h\r\n" + contact_line(5) + "\r\n", "x.csv.bak": "h\n1|2"}.items():
        with open(f"{scratch}/in/{name}", "w", newline="") as out:
            out.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert splits.block_lines(spark, [f"{scratch}/in/large.csv"]).select("block").distinct().count() > 5
        result = splits.load_location(spark, f"file://{scratch}/in", r".*\.csv", S.PIPE_CONTACTS, f"{scratch}/staging")
        rows = result.rows.select("file_path", "line_no", "id", "last_name", "postalcode").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(r[:4] for r in rows) == sorted(
        [("large.csv", i + 2, i, f"name {i}") for i in range(30_000)] + [("_hidden.csv", 2, 5, "name 5")])
    assert all(r.postalcode is None for r in rows)
    assert {(r.file_path, r.line_no, r.error_code) for r in result.errors.collect()} == {
        ("sub/bad.csv", 3, "FIELD_COUNT"), ("sub/bad.csv", 4, "FIELD_COUNT")}
    assert {r.file_path: r.outcome for r in result.outcomes.collect()} == {
        "large.csv": "loaded", "sub/bad.csv": "skipped", "empty.csv": "empty", "_hidden.csv": "loaded"}


def cut(text, size):
    return list(splits.elements(text[i:i + size] for i in range(0, len(text), size)))


def test_elements_do_not_depend_on_the_pieces():
    rng = random.Random(1)
    values = [{"a": [1, {"b": "x]}\\\" ,"}], "c": None}, "plain, [text", 1.50, [], {}, [[1], 2], True, "\\", "ß\n"]
    for size in (1, 2, 7, 1000):
        for _ in range(20):
            array = rng.choices(values, k=rng.randint(0, 6))
            text = json.dumps(array, indent=rng.choice([None, 2]), ensure_ascii=False)
            assert [json.loads(e) for e in cut(f" {text}\n", size)] == array
        assert cut('{"a": [1, 2]}', size) == ['{"a":[1,2]}'] and cut(" 12 ", size) == ["12"]
        assert cut('["1.50", 1.50]', size) == ['"1.50"', "1.50"]
        for bad in ("", "[1, 2", "[1, 2]]", "[1,]", "[,1]", "[1] x", "[1}", '["a', "[NaN]", "{", '{"a":1}{}', "]", "[1 2]", "[]]", "[] []"):
            with pytest.raises(ValueError):
                cut(bad, size)


def test_memory_does_not_grow_with_the_array():
    def peak(n):
        tracemalloc.start()
        pieces = (("[" if i == 0 else "") + ",".join(['{"name": "somebody"}'] * 50) + ("]" if i == n - 1 else ",") for i in range(n))
        count = sum(1 for _ in splits.elements(pieces))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert count == 50 * n
        return most

    peak(10)
    assert peak(1000) < 2 * peak(50)


def test_documents_of_files_that_are_json(spark, scratch):
    os.makedirs(f"{scratch}/in")
    # Made-up files, one of them cut off.
    for name, text in {"a.json": '[{"id": 1, "x": {"name": 1.50}}, {"id": 2}]', "b.json": '[{"id": 3}, {"id": 4}, {"i',
                       "c.json": "[]", "d.json": '{"id": 5}', "e.txt": "[1]"}.items():
        with open(f"{scratch}/in/{name}", "w") as out:
            out.write(text)
    docs, bad = splits.location_documents(spark, f"file://{scratch}/in", r".*\.json", f"{scratch}/staging")
    assert sorted((r.file_path, r.element_index, r.doc_text) for r in docs.drop("doc").collect()) == [
        ("a.json", 0, '{"id":1,"x":{"name":1.50}}'), ("a.json", 1, '{"id":2}'), ("d.json", 0, '{"id":5}')]
    assert [r.file_path for r in bad.collect()] == ["b.json"]
