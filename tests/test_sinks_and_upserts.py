"""Round trips through the writers, and keyed upserts."""

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from citelens.operators import upsert
from citelens.plans import bundle, curation, refresh
from citelens.sources import sinks

from helpers import assert_same_rows


def fresh_dir():
    return tempfile.mkdtemp(prefix="citelens-test-")


def test_csv_round_trip_keeps_empty_strings_na_and_punctuation(spark):
    rows = [("", 1.5, 1), (None, 2.0, 2), ("NA", None, 3), ('a, "b"', 0.1, 4), (" pad ", 3.0, 5),
            ("Université\nde X", 4.0, 6)]
    schema = "country_code string, country_advantage double, n_works bigint"
    path = sinks.write_csv(spark.createDataFrame(rows, schema), fresh_dir() + "/t")
    back = sinks.read_csv(spark, path, schema)
    assert_same_rows([tuple(r) for r in back.collect()], rows)
    bools = spark.createDataFrame([(True, 1.0), (False, None)], "flag boolean, x double")
    p2 = sinks.write_csv(bools, fresh_dir() + "/b")
    assert sorted(map(tuple, sinks.read_csv(spark, p2, "flag boolean, x double").collect()), key=repr) == \
        sorted([(True, 1.0), (False, None)], key=repr)


def test_optional_csv_reader(spark):
    d = fresh_dir()
    schema = "venue string, median_norm double, p90 double, n_works bigint"
    sinks.write_csv(spark.createDataFrame([], schema), d + "/empty")
    assert sinks.read_csv_optional(spark, d + "/empty", schema) is None
    assert sinks.read_csv_optional(spark, d + "/nowhere", schema) is None
    sinks.write_csv(spark.createDataFrame([("V, 1", 1.0, 2.0, 3)], schema), d + "/full")
    assert sinks.read_csv_optional(spark, d + "/full", schema).count() == 1


def test_metric_csv_job_round_trips(spark, sf001):
    from citelens.operators import metrics, normalize
    back = bundle.write_metric_csv(spark, sf001, fresh_dir())
    direct = metrics.country_advantage(metrics.join_work_scores(
        spark.read.parquet(f"{sf001}/authorships.parquet"),
        normalize.normalize_mean(spark.read.parquet(f"{sf001}/works.parquet"))), 1)
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in direct.collect()])
    assert back.where(F.col("country_code") == "").count() == 1


def test_optional_csv_job_returns_only_the_full_file(spark, sf001):
    out = bundle.read_metric_csv_optional(spark, sf001, fresh_dir())
    assert {r[0] for r in out.select("source").distinct().collect()} == {"full"}


def test_parquet_writers_keep_rows_and_file_count(spark, odd):
    import os
    d = fresh_dir()
    back = curation.write_curated_parquet(spark, odd, d, repartition=3)
    works = spark.read.parquet(f"{odd}/works.parquet")
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in works.collect()])
    parts = [f for f in os.listdir(f"{d}/works") if f.endswith(".parquet")]
    assert 0 < len(parts) <= 3


def test_curation_job_counts_match_written_rows(spark, odd):
    d = fresh_dir()
    counts = {r[0]: r[1] for r in curation.curate_raw_works(spark, odd, d, repartition=2).collect()}
    assert counts["works"] == spark.read.parquet(f"{d}/works").count()
    assert counts["authorships"] == spark.read.parquet(f"{d}/authorships").count()
    raw = spark.read.parquet(f"{odd}/raw_works.parquet")
    assert counts["works"] == raw.where("id IS NOT NULL").count()


def test_works_norm_by_year_prunes_partitions(spark, sf001):
    d = fresh_dir()
    back = bundle.write_works_norm_by_year(spark, sf001, d)
    assert back.count() == spark.read.parquet(f"{sf001}/works.parquet").count()
    plan = spark.read.parquet(f"{d}/works_norm").where("year = 2020")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2020" in plan


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_replaces_keys_keeps_others_and_is_idempotent(spark):
    d = fresh_dir() + "/t"
    base = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("b", 2), ("c", 3)], "k string, v int")
    upsert.create_table(base, d, ["k"])
    batch = spark.createDataFrame([("a", 10), ("d", 40), ("d", 41)], "k string, v int")
    upsert.upsert(spark, d, batch)
    first = [("a", 10), ("b", 2), ("b", 2), ("c", 3), ("d", 40), ("d", 41)]
    assert rows_of(upsert.read_table(spark, d)) == first
    upsert.upsert(spark, d, batch)
    assert rows_of(upsert.read_table(spark, d)) == first
    upsert.compact(spark, d)
    assert rows_of(upsert.read_table(spark, d)) == first
    upsert.upsert(spark, d, spark.createDataFrame([("b", 5)], "k string, v int"))
    assert rows_of(upsert.read_table(spark, d)) == [r for r in first if r[0] != "b"][:1] + [("b", 5)] + first[3:]
    upsert.create_table(batch, d, ["k"])
    assert rows_of(upsert.read_table(spark, d)) == [("a", 10), ("d", 40), ("d", 41)]


def test_an_upsert_writes_its_batch_only_and_may_stop_half_way(spark, monkeypatch):
    d = fresh_dir() + "/t"
    upsert.create_table(spark.range(20000).withColumnRenamed("id", "k"), d, ["k"])
    before = {f for f in Path(d).rglob("*.parquet")}
    with monkeypatch.context() as broken:
        broken.setattr(spark, "createDataFrame", lambda *a, **k: 1 / 0)  # stops before the log entry
        with pytest.raises(ZeroDivisionError):
            upsert.upsert(spark, d, spark.range(3).withColumnRenamed("id", "k"))
    assert upsert.read_table(spark, d).count() == 20000
    upsert.upsert(spark, d, spark.range(5).withColumnRenamed("id", "k"))
    assert upsert.read_table(spark, d).count() == 20000
    new = {f for f in Path(d).rglob("*.parquet")} - before
    assert before <= {f for f in Path(d).rglob("*.parquet")} and sum(f.stat().st_size for f in new) < 50_000


def test_curated_upserts(spark, odd):
    works = refresh.upsert_curated_works(spark, odd, fresh_dir())
    raw = spark.read.parquet(f"{odd}/raw_works.parquet").where("id IS NOT NULL")
    ids = {r[0] for r in raw.select("id").distinct().collect()}
    counts = {}
    for r in works.select("work_id").collect():
        counts[r[0]] = counts.get(r[0], 0) + 1
    assert all(counts[i] == 1 for i in ids)
    old = spark.read.parquet(f"{odd}/works.parquet")
    untouched = old.where(~F.col("work_id").isin(list(ids)))
    assert works.where(~F.col("work_id").isin(list(ids))).count() == untouched.count()
    auth = refresh.upsert_curated_authorships(spark, odd, fresh_dir())
    old_auth = spark.read.parquet(f"{odd}/authorships.parquet")
    assert auth.where(~F.col("work_id").isin(list(ids))).count() == \
        old_auth.where(~F.col("work_id").isin(list(ids))).count()


def test_jsonl_round_trip_keeps_nulls_and_microseconds(spark):
    from citelens.schemas import RAW_WORK
    rows = spark.createDataFrame([("W1", "é \n {", None), ("W2", None, "2025-01-02 03:04:05.123456")],
                                 "id string, title string, at string")
    full = rows.select("id", "title", F.col("at").cast("timestamp").alias("updated_date"))
    path = sinks.write_jsonl(full, fresh_dir() + "/t")
    back = sinks.read_jsonl(spark, path, RAW_WORK)
    assert_same_rows([tuple(r) for r in back.select(full.columns).collect()],
                     [tuple(r) for r in full.collect()])
    assert '"title":null' in "".join(r.value for r in spark.read.text(path).collect())
