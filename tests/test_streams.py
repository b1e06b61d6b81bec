"""Streams over a folder of landed files: restarts, also with a new checkpoint, and compaction."""

import json

import pytest

from citelens import schemas
from citelens.operators import upsert
from citelens.streaming import landed_stream as S


def landed(spark, folder, names, updated="2025-01-01T00:00:00"):
    """Add one made-up file per name, each with one work of that id and one junk line."""
    body = lambda name: json.dumps({"id": name, "title": f"on {name}", "updated_date": updated}) + "\nno object\n"
    rows = [(i, f"{name}.jsonl", None, body(name)) for i, name in enumerate(names)]
    spark.createDataFrame(rows, schemas.LANDED_FILE).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture
def run(spark, tmp_path):
    landing, out = f"{tmp_path}/landing", f"{tmp_path}/out"

    def start(names, checkpoint="first", updated="2025-01-01T00:00:00"):
        if names:
            landed(spark, landing, names, updated)
        S.start_landed_jsonl_stream(spark, landing, out, f"{tmp_path}/{checkpoint}").awaitTermination()
        return sorted((r.id, r.updated_date.year) for r in S.read_output(spark, out).collect())
    start.out = out
    return start


def test_a_new_checkpoint_loses_no_files(run):
    assert run("ab") == [("a", 2025), ("b", 2025)]
    assert run("cd") == [(x, 2025) for x in "abcd"]
    assert run("e", "second") == [(x, 2025) for x in "abcde"]
    assert run("f", "second") == run("", "third") == [(x, 2025) for x in "abcdef"]


def test_a_batch_that_runs_again_is_added_once(run, spark):
    run("ab")
    path = f"{run.out}/table"
    log = upsert.read_log(spark, path)
    (stream_id, batch_id), = log.batches.items()
    rows = upsert.read_versions(spark, path)
    S._commit_batch(spark, path, stream_id, batch_id, rows, "id", ["updated_date"])
    assert upsert.read_log(spark, path) == log


def test_compaction_shortens_the_log_and_keeps_what_ran(run, spark):
    run("ab")
    run("cd", updated="2026-01-01T00:00:00")
    before = upsert.read_log(spark, f"{run.out}/table")
    S.compact_output(spark, run.out)
    after = upsert.read_log(spark, f"{run.out}/table")
    assert (len(before.later), after.later, after.batches) == (1, [], before.batches)
    assert run("a", updated="2027-01-01T00:00:00") == [("a", 2027), ("b", 2025), ("c", 2026), ("d", 2026)]
    assert spark.read.parquet(f"{run.out}/quarantine").where("reason = 'unparseable'").count() == 5
