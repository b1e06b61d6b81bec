"""Landed-file readers against a plain-Python reading of the same bodies."""

import json
import re
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from citelens.functions.braces import split_concatenated
from citelens.functions.documents import PORTION_CHARS, cut_in_portions, cut_objects
from citelens.plans import curation
from citelens.sources import landed as L


def strict_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -2**31 <= v < 2**31 else None
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        x = int(v)
        return x if -2**31 <= x < 2**31 else None
    return None


def text(v):
    return v if isinstance(v, str) else None


def n_authors(o):
    a = o.get("authorships")
    return len(a) if isinstance(a, list) else 0


def one_object(t):
    try:
        o = json.loads(t)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def expected_jsonl(bodies):
    out = []
    for file_id, path, body in bodies:
        if not path.endswith(".jsonl"):
            continue
        for i, line in enumerate(body.split("\n"), 1):
            line = line[:-1] if line.endswith("\r") else line
            if not line.strip():
                continue
            o = one_object(line)
            if o is not None:
                out.append((file_id, i, text(o.get("id")), text(o.get("title")), text(o.get("type_crossref")),
                            strict_int(o.get("publication_year")), strict_int(o.get("cited_by_count")),
                            n_authors(o)))
    return sorted(out, key=repr)


def landed_frame(spark, files):
    rows = [(i, p, datetime(2025, 1, 1 + i), b) for i, p, b in files]
    return spark.createDataFrame(rows, "file_id bigint, path string, landed_at timestamp, body string")


# Made-up landed files with the framing faults the readers must survive.
ODD_FILES = [
    (1, "a.jsonl", '{"id": "W1", "title": "caf\\u00e9", "publication_year": "2024", "cited_by_count": "n/a"}\n'
                   '\n   \n{"id": "W2"} {"id": "W3"}\nnot json at all {\n{"id": 5, "cited_by_count": 7.0}\r\n'
                   '{"id": "W4", "publication_year": 99999999999, "cited_by_count": "+12", "authorships": []}\n'
                   '{"id": "W5", "title": "braces { and \\" quotes }", "updated_date": "2025-03-01T10:00:00"}\n'
                   '[1, 2]\n{"id": null, "authorships": [{"author": {"id": "A"}}]}\n{"id": "W6"'),
    (2, "b.json", '[{"id": "W7", "publication_year": 2020}, 5, {"id": "  "}, {"title": "no id"}]'),
    (3, "c.json", '{"id": "W8", "cited_by_count": "-3"}'),
    (4, "d.json", '{"id": "W9"'),
    (5, "e.page.json", '{"meta": {"count": 40, "next_cursor": null}, "results": [{"id": "W10"}, "x", {"id": ""}]}'),
    (6, "f.page.json", '{"meta": {"count": 0, "next_cursor": "c1"}}'),
    (7, "g.txt", 'junk {"id": "W11", "t": "}{"} more junk {"id": "W12", "b": {"c": 1}}'
                 '\n-- chunk boundary --\n{bad json} {"id": "W13", "x": "unfinished'),
    (8, "h.page.json", 'garbage'),
]


def test_jsonl_lines_follow_the_strict_rules(spark):
    got = sorted((tuple(r[:7]) + (r[8],) for r in L.jsonl_records(L.find_units(landed_frame(spark, ODD_FILES), "jsonl")).collect()),
                 key=repr)
    assert got == expected_jsonl(ODD_FILES)
    ids = {r[2] for r in got}
    assert "W2" not in ids and "W1" in ids
    w4 = next(r for r in got if r[2] == "W4")
    assert w4[5] is None and w4[6] == 12
    stamps = {r["id"]: r["updated_date"] for r in L.jsonl_records(L.find_units(landed_frame(spark, ODD_FILES), "jsonl")).collect()}
    assert stamps["W5"] == datetime(2025, 3, 1, 10, 0, 0)


def test_documents_pages_and_concatenated(spark):
    df = landed_frame(spark, ODD_FILES)
    docs = sorted(tuple(r) for r in L.document_records(L.find_units(df, "document")).select("file_id", "item_no", "id").collect())
    assert docs == [(2, 0, "W7"), (2, 2, "  "), (2, 3, None), (3, 0, "W8")]
    pages = [tuple(r) for r in L.page_records(L.find_units(df, "page")).select("file_id", "result_no", "page_count", "next_cursor",
                                                               "id").collect()]
    assert sorted(pages, key=repr) == sorted([(5, 0, 40, None, "W10"), (5, 2, 40, None, "")], key=repr)
    cat = sorted(tuple(r) for r in L.concatenated_records(L.find_units(df, "concatenated")).select("file_id", "obj_no", "id").collect())
    assert cat == [(7, 0, "W11"), (7, 1, "W12")]


def test_quarantine_reasons(spark):
    q = {(r["file_id"], r["unit_no"]): r["reason"]
         for r in L.quarantine_bad_records(landed_frame(spark, ODD_FILES)).collect()}
    assert q[(1, 4)] == "unparseable"        # two objects on one line
    assert q[(1, 5)] == "unparseable"
    assert q[(1, 6)] == "missing_id"         # id is a number
    assert q[(1, 9)] == "unparseable"        # an array is not an object
    assert q[(1, 10)] == "missing_id"
    assert q[(1, 11)] == "unparseable"       # truncated last line
    assert q[(2, 2)] == "missing_id" and q[(2, 3)] == "missing_id"
    assert q[(4, 0)] == "unparseable" and q[(8, 0)] == "unparseable"
    assert q[(5, 2)] == "missing_id"
    assert q[(7, 2)] == "unparseable"
    assert (7, 3) not in q and (2, 1) not in q and (6, 0) not in q


def test_brace_split_skips_strings_junk_and_tails():
    assert split_concatenated('x {"a": "}"} y {"b": {"c": "\\"{"}} {"open"') == ['{"a": "}"}', '{"b": {"c": "\\"{"}}']
    assert split_concatenated("") == [] and split_concatenated("no braces") == []
    assert split_concatenated("} {}") == ["{}"]


def test_documents_are_cut_into_objects_of_any_number_and_size():
    item = '{"id": "W%d", "n": [1, {"results": 2}], "n": 3, "t": "' + "x" * 300 + '"}'
    body = " [" + ", 5 ,\n".join(item % i for i in range(200_000)) + "]\n"  # 70 MB
    numbers, texts, _, valid = cut_objects("document", body)
    assert valid and len(texts) == 200_000 and numbers[:3] == [0, 2, 4] and texts[7] == item % 7
    page = '{"results": 1, "meta": {"count": 2}, "results": [{"a": 1}, null, {}]}'
    assert cut_objects("page", page) == ([0, 2], ['{"a": 1}', "{}"], '{"count": 2}', True)
    for bad in ("", "{} {}", "[1,]", "[{}", '{"a" 1}', "[NaN]", "[" * 100_000, '{1: 2}', "nonsense"):
        assert cut_objects("document", bad) == ([0], [bad], None, False), bad[:20]
    assert cut_objects("document", "7") == ([], [], None, True)
    assert cut_objects("page", "[{}]") == ([], [], None, True)


def test_repeated_keys_keep_their_last_value(spark):
    files = landed_frame(spark, [(1, "a.jsonl", '{"id": "W1", "id": "W2"}'), (2, "b.json", '[{"id": 1, "id": "W3"}]')])
    assert sorted(r["id"] for r in L.raw_records(L.all_units(files)).collect()) == ["W2", "W3"]


def test_values_at_the_edge_of_their_types(spark):
    lines = ['{"id": "a", "publication_year": "2020\\n", "updated_date": "2025-03-01"}',
             '{"id": "b", "publication_year": "2020", "updated_date": "2025-03-01T05:00:00-01:00"}']
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        records = L.jsonl_records(L.find_units(landed_frame(spark, [(1, "a.jsonl", "\n".join(lines))]), "jsonl"))
        got = records.selectExpr("publication_year", "unix_timestamp(updated_date)").orderBy("id").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in got] == [(None, 1740787200), (2020, 1740808800)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_readers_match_plain_python_on_landed_files(spark, request, which):
    data_dir = request.getfixturevalue(which)
    table = pq.read_table(f"{data_dir}/landed_files.parquet").to_pandas()
    bodies = list(zip(table.file_id, table.path, table.body))
    df = spark.read.parquet(f"{data_dir}/landed_files.parquet")
    got = sorted((tuple(r[:7]) + (r[8],) for r in L.jsonl_records(L.find_units(df, "jsonl")).collect()), key=repr)
    assert got == expected_jsonl(bodies)
    exp_cat = []
    for file_id, path, body in bodies:
        if path.endswith(".txt"):
            for i, c in enumerate(split_concatenated(body)):
                o = one_object(c)
                if o is not None:
                    exp_cat.append((file_id, i, text(o.get("id")), text(o.get("title")),
                                    strict_int(o.get("publication_year")), strict_int(o.get("cited_by_count"))))
    got_cat = sorted((tuple(r) for r in L.concatenated_records(L.find_units(df, "concatenated")).collect()), key=repr)
    assert got_cat == sorted(exp_cat, key=repr)


def plain_objects(path, body):
    """The work objects of a landed file, read with the json module alone."""
    if path.endswith(".jsonl"):
        return [o for o in map(one_object, body.split("\n")) if o is not None]
    if path.endswith(".json"):
        try:
            whole = json.loads(body)
        except ValueError:
            return []
        if path.endswith(".page.json"):
            whole = whole.get("results") or []
        return [o for o in (whole if isinstance(whole, list) else [whole]) if isinstance(o, dict)]
    found, at = [], body.find("{")
    while at >= 0:
        try:
            obj, at = json.JSONDecoder().raw_decode(body, at)
        except ValueError:  # an unfinished last object
            break
        found.append(obj)
        at = body.find("{", at)
    return found


def plain_work(o):
    def at(*keys):
        value = o
        for key in keys:
            value = value.get(key) if isinstance(value, dict) else None
        return text(value)

    return (o["id"], at("title"), strict_int(o.get("publication_year")),
            at("host_venue", "display_name") or at("primary_location", "source", "display_name"),
            strict_int(o.get("cited_by_count")), at("primary_location", "source", "issn_l"))


def test_curated_files_hold_the_works_of_a_plain_reading(spark, sf001, tmp_path):
    table = pq.read_table(f"{sf001}/landed_files.parquet").to_pandas()
    objects = [o for path, body in zip(table.path, table.body) for o in plain_objects(path, body)
               if (text(o.get("id")) or "").strip()]
    counts = {r[0]: r[1] for r in curation.curate_landed_files(spark, sf001, str(tmp_path)).collect()}
    works = spark.read.parquet(f"{tmp_path}/works")
    assert sorted(map(repr, map(tuple, works.collect()))) == sorted(repr(plain_work(o)) for o in objects)
    authors = [(o["id"], (a.get("author") or {}).get("id"), "; ".join(c for c in a.get("countries") or [] if c))
               for o in objects for a in o.get("authorships") or [{}]]
    written = spark.read.parquet(f"{tmp_path}/authorships").select("work_id", "author_id", "countries")
    assert sorted(map(repr, map(tuple, written.collect()))) == sorted(map(repr, authors))
    assert counts["works"] == len(objects) and counts["authorships"] == len(authors)


def test_many_files_go_back_in_small_portions():
    body = json.dumps([{"id": f"W{i}", "title": "t" * 1000} for i in range(100)])
    files = [("document", body), ("page", f'{{"meta": {{"count": 9}}, "results": {body}}}'), ("concatenated", body),
             ("document", "[{"), ("jsonl", None)] * 40
    batch = tuple(pa.array(column, pa.string()) for column in zip(*files))
    found = list(cut_in_portions(iter([batch, batch])))
    assert max(portion.nbytes for portion in found) < PORTION_CHARS + 2 * len(body)
    assert [tuple(row.values()) for portion in found for row in portion.to_pylist()] == [
        cut_objects(*file) for file in files * 2]


def test_workers_get_few_files_at_once_however_many_a_task_has(spark):
    @F.arrow_udf("long")
    def batch_bytes(bodies: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in bodies:
            yield pa.array([batch.nbytes] * len(batch), pa.int64())

    files = spark.range(0, 60, 1, 1).selectExpr(
        "id AS file_id", "'a.json' AS path", "timestamp'2025-01-01' AS landed_at",
        """concat('[{"id": "W', id, '", "t": "', repeat('x', if(id = 7, 9000000, 500000)), '"}]') AS body""")
    spark.conf.unset(L.BATCH_BYTES)
    units = L.find_units(files)
    assert units.where("parsed").count() == 60
    sizes = files.where("file_id <> 7").select(batch_bytes("body").alias("n"))
    assert sizes.agg(F.max("n")).first()[0] < 6_000_000
    spark.conf.set(L.BATCH_BYTES, "1m")
    try:
        L.find_units(files)
        assert spark.conf.get(L.BATCH_BYTES) == "1m"
    finally:
        spark.conf.unset(L.BATCH_BYTES)
