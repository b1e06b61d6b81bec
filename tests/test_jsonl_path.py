"""Curation of plain JSON-lines files whose fields drift."""

import json
import tempfile
from pathlib import Path

from citelens.plans.curation import curate_jsonl_path

# Made-up lines: fields that drift, go missing or have another type, and lines that are no object.
LINES = [
    '{"id": "W1", "title": "a", "publication_year": "2020", "cited_by_count": "n/a", "host_venue": null}',
    '{"id": "W1", "title": 5, "publication_year": 2021.5, "cited_by_count": 7, "host_venue": "text"}\r',
    '', '  ', 'not json', '{"id": "W2"} {"id": "W3"}', '[1]', '{"id": null}', '{"title": "no id"}', '{"id": 9}',
    '{"id": "", "primary_location": {"source": {"display_name": "V", "issn_l": 3}}, "authorships": {}}',
    json.dumps({"id": "W4", "host_venue": {"display_name": 1}, "primary_location": {
        "source": {"display_name": "Sé", "issn_l": "1-2"}}, "authorships": [
        {"author": {"id": "A1"}, "is_corresponding": True, "countries": ["DE", None, "FR"], "institutions": 3},
        {"author": "text", "author_position": "last", "institutions": [{"display_name": "I; J"}, "x"]}]})]


def test_drifting_fields_and_bad_lines(spark):
    folder = Path(tempfile.mkdtemp(prefix="citelens-test-"))
    (folder / "in").mkdir()
    (folder / "in/a.jsonl").write_text("\n".join(LINES[:6]), newline="")
    (folder / "in/b.jsonl").write_text("\n".join(LINES[6:]) + "\n", newline="")
    objects, counts = curate_jsonl_path(spark, f"{folder}/in/*.jsonl", f"{folder}/works", f"{folder}/auth",
                                        repartition=2, rejects_out=f"{folder}/rejects")
    expected = [("", None, None, "V", None, None, 1), ("W1", None, None, None, 7, None, 1),
                ("W1", "a", 2020, None, None, None, 1), ("W4", None, None, "Sé", None, "1-2", 2)]
    assert sorted(map(tuple, objects.collect()), key=repr) == sorted(expected, key=repr)
    works = spark.read.parquet(f"{folder}/works")
    assert sorted(map(tuple, works.collect()), key=repr) == sorted((r[:6] for r in expected), key=repr)
    authors = spark.read.parquet(f"{folder}/auth").where("work_id = 'W4'").drop("work_id", "work_title")
    assert sorted(map(tuple, authors.collect()), key=repr) == sorted([
        ("A1", None, None, True, "DE; FR", "", ""), (None, None, "last", None, "", "I; J", "")], key=repr)
    assert counts == {"works": 4, "authorships": 5, "rejects": 3}
    rejected = {r.raw_text for r in spark.read.parquet(f"{folder}/rejects").collect()}
    assert rejected == {"not json", '{"id": "W2"} {"id": "W3"}', "[1]"}
