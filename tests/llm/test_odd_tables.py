"""Every job gives the same result when its tables have further columns with clashing names."""

import pytest

from citelens.llm import jobs

#: Names that the operators use for columns of their own.
CLASHING = ("size", "key", "kind", "start", "end", "found", "file", "tokens", "score", "place", "one", "target",
            "report", "shard", "copies", "host", "path", "rule", "component_id", "log_weight")
JOBS = (jobs.check_quality_rules, jobs.shard_documents, jobs.mix_sources, jobs.write_token_files,
        jobs.find_benchmark_passages, jobs.find_near_duplicates, jobs.find_personal_data, jobs.sample_good_documents,
        jobs.filter_urls, jobs.remove_repeated_text, jobs.align_tokens, jobs.encode_sentence_pieces)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Small made-up tables, once as they are and once with the further columns."""
    passage = " ".join(f"word{i}" for i in range(70))
    texts = [None, "", "one", f"First line here. {passage}.", f"Other things. {passage}.", "mail a@b.com today."] * 3
    tables = {
        "documents": ([(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)],
                      "doc_id long, text string, lang string, source string, n_chars long"),
        "pages": ([(1, "http://a.example.net/x", None), (2, None, ""), (3, "https://example.com/de/", "x")],
                  "page_id long, url string, html string"),
        "benchmark": ([(1, passage), (2, None)], "item_id long, text string"),
        "labels": ([(3, 1, 0), (2, 0, 1), (4, None, None)], "doc_id long, quality int, toxic int")}
    root = tmp_path_factory.mktemp("odd-tables")
    for name, (rows, schema) in tables.items():
        df = spark.createDataFrame(rows, schema)
        df.write.parquet(f"{root}/plain/{name}.parquet")
        df.selectExpr("*", *(f"'x' AS {c}" for c in CLASHING)).write.parquet(f"{root}/more/{name}.parquet")
    return f"{root}/plain", f"{root}/more"


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_further_columns_change_nothing(spark, folders, job):
    plain, more = (job(spark, folder) for folder in folders)
    assert plain.columns == more.columns
    assert sorted(map(repr, plain.collect())) == sorted(map(repr, more.collect())) != []
