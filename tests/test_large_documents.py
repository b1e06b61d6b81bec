"""Large documents are cut at the same places however Spark deals their blocks."""

import json
import random

import pytest

from citelens.sources.large_documents import read_large_documents


@pytest.fixture
def read(spark, tmp_path):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(name) for name in names]

    def run(texts, block_bytes):
        folder = tmp_path / f"in-{block_bytes}"
        folder.mkdir()
        for name, text in texts.items():
            (folder / name).write_text(text, "utf-8")
        for name, value in zip(names, (block_bytes, 1)):
            spark.conf.set(name, str(value))
        rows = read_large_documents(spark, str(folder), f"{tmp_path}/work-{block_bytes}").selectExpr(
            "file", "unit_no", "raw_text", "to_json(obj) AS obj").collect()
        found = {name: [] for name in texts}
        for r in sorted(rows, key=lambda r: r.unit_no):
            found[r.file.rsplit("/", 1)[1]].append((r.unit_no, r.obj and json.loads(r.obj), r.raw_text.strip()))
        return found
    yield run
    for name, value in zip(names, before):
        spark.conf.set(name, value)


@pytest.mark.parametrize("block_bytes", [97, 1000, 1 << 20])
def test_elements_do_not_depend_on_blocks(read, block_bytes):
    rng = random.Random(4)
    value = lambda: rng.choice([1, None, "a, b", 'say "hi" \\', "}{][", "é世", [1, [2, {"x": []}]], {"n": {"m": ","}}])
    items = [{"id": f"W{i}", "v": [value() for _ in range(rng.randint(0, 6))]} for i in range(60)]
    texts = {"pretty.json": json.dumps(items, indent=2), "lines.json": "[" + ",\n".join(map(json.dumps, items)) + "]\n",
             "one-line.json": json.dumps(items), "object.json": json.dumps(items[3] | {"all": items}, indent=1),
             "empty.json": "", "none.json": "[\n]"}
    got = read(texts, block_bytes)
    for name in ("pretty.json", "lines.json", "one-line.json"):
        assert [x[:2] for x in got[name]] == list(enumerate(items))
    assert [x[:2] for x in got["object.json"]] == [(0, items[3] | {"all": items})]
    assert got["empty.json"] == got["none.json"] == []


def test_damage_spoils_only_its_element(read):
    got = read({"a.json": '[\n{"a": 1},\n7,\n{"b": tru},\n{"c": 3}\n] tail\n'}, 11)["a.json"]
    assert got == [(0, {"a": 1}, '{"a": 1}'), (1, None, "7"), (2, None, '{"b": tru}'), (3, {"c": 3}, '{"c": 3}'),
                   (4, None, "tail")]
