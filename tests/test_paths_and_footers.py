"""Readers that take a path: documents, bad JSON lines, and counts from Parquet footers."""

import pytest

from citelens.plans import curation
from citelens.sources.sinks import split_jsonl
from citelens.sources.tables import read_footers, table_path

#: Made-up files, some of them broken.
FILES = {
    "a.json": '[{"id": "W1", "publication_year": "2020", "authorships": [{}, {}]}, 5, {"title": "no id"}]',
    "b.json": '{"id": "W2", "authorships": "none", "host_venue": 3, "primary_location": {"source": {"display_name": "V"}}}',
    "c.json": '[{"id": "W3"},',
    "d.page.json": '{"meta": {"count": 1}, "results": [{"id": "W4", "cited_by_count": "n/a"}]}',
    "e.txt": 'junk {"id": "W5"} more {"id": "W5"} {"id": ',
    "f.csv": "id\nW6\n",
    "g.json": "",  # Spark reads no empty files
}


@pytest.mark.parametrize("where", ["", "/*", "/b.json"])
def test_documents_at_a_path(spark, tmp_path, where):
    folder = tmp_path / "files"
    folder.mkdir()
    for name, text in FILES.items():
        (folder / name).write_text(text, "utf-8")
    out = {name: f"{tmp_path}/{name}" for name in ("works", "authorships", "rejects")}
    found, counts = curation.curate_documents_path(
        spark, f"{folder}{where}", out["works"], out["authorships"], rejects_out=out["rejects"])
    rows = {(r.file_name, r.unit_no): (r.work_id, r.year, r.venue, r.n_authorships) for r in found.collect()}
    second = {("b.json", 0): ("W2", None, "V", 1)}
    if where == "/b.json":
        assert (rows, counts) == (second, {"works": 1, "authorships": 1, "rejects": 0})
        return
    assert rows == second | {("a.json", 0): ("W1", 2020, None, 2), ("d.page.json", 0): ("W4", None, None, 1),
                             ("e.txt", 0): ("W5", None, None, 1), ("e.txt", 1): ("W5", None, None, 1)}
    assert counts == {"works": 5, "authorships": 6, "rejects": 2}
    rejects = {(r.path, r.unit_no): (r.reason, r.raw_text) for r in spark.read.parquet(out["rejects"]).collect()}
    assert rejects == {("a.json", 2): ("missing_id", '{"title": "no id"}'), ("c.json", 0): ("unparseable", FILES["c.json"])}


def test_bad_json_lines_are_kept_with_their_text(spark, tmp_path):
    bad = ['{"id": "W2", "n": ', "junk", "[1"]
    (tmp_path / "x.jsonl").write_text("\n".join(['{"id": "W1", "n": 1}', *bad, "", '{"id": "W3", "n": null, "more": "é"}']), "utf-8")
    records, rejects = split_jsonl(spark, f"{tmp_path}/x.jsonl")
    assert sorted(tuple(r) for r in records.select("id", "n", "more").collect()) == [("W1", 1, None), ("W3", None, "é")]
    assert sorted(r.raw_text for r in rejects.collect()) == sorted(bad)


def test_counts_and_bounds_come_from_the_footers(spark, sf001):
    path = table_path(sf001, "works")
    found = read_footers(spark, path, "year")
    wanted = spark.read.parquet(path).selectExpr("count(*)", "min(year)", "max(year)")
    assert [tuple(r) for r in found.collect()] == [tuple(r) for r in wanted.collect()]
    assert "PushedAggregation: [COUNT(*), MIN(year), MAX(year)]" in found._jdf.queryExecution().executedPlan().toString()
