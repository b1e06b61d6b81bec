import random

import pytest
from pyspark.sql import functions as F

from citelens.llm import mixing as M


def shared_out(sizes, weights):
    """Targets by sharing what caps cut off again and again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, rest, open_ = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while rest > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += rest * weight[s] / total
        rest = sum(max(0, target[s] - 3 * sizes[s]) for s in names)
        target = {s: min(target[s], 3.0 * sizes[s]) for s in names}
        open_ = {s for s in open_ if target[s] < 3 * sizes[s]}
    return target


def rows_of(spark, sizes_of):
    rng = random.Random(4)
    rows = [(i, source, rng.randint(0, 60)) for i, source in enumerate(
        s for s, n in sizes_of.items() for _ in range(n))]
    return spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn(
        "key", M.sample_key(F.col("doc_id"), F.lit(1.0)))


@pytest.mark.parametrize("counts", [
    {"a": 900, "b": 10, "Z": 40, "é": 200, None: 30}, {"only": 50}, {None: 20, "x": 1}])
def test_targets_and_taken_sizes(spark, monkeypatch, counts):
    monkeypatch.setattr(M, "ROWS_PER_CELL", 20)
    rows = rows_of(spark, counts).cache()
    sizes = {r.source: r.n for r in rows.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    wanted = shared_out(sizes, M.SOURCE_WEIGHTS)
    taken = M.with_copies(rows, M.plan_mix(rows), F.col("key")).collect()
    assert len(taken) == sum(counts.values())
    for source, target in wanted.items():
        own = [r for r in taken if r.source == source]
        assert own[0].target == pytest.approx(target)
        assert sum(r.copies * r["size"] for r in own) == pytest.approx(target, abs=31)
        assert max(r.copies for r in own) <= 3
        assert max(r.copies for r in own) - min(r.copies for r in own) <= 1  # whole epochs first


def test_quality_raises_the_chance(spark):
    keys = spark.range(4000).select(M.sample_key(F.col("id"), F.lit(4.0)).alias("good"),
                                    M.sample_key(F.col("id"), F.lit(1.0), seed=8).alias("plain"))
    assert keys.filter("good < plain").count() / 4000 == pytest.approx(0.8, abs=0.03)


def test_mixed_documents_keep_their_columns(spark, docs, corpus):
    # Extra columns are named like those the operator works with.
    table = docs(corpus).withColumn("source", F.when(F.col("doc_id") % 3 > 0, "s")).withColumn(
        "size", F.lit("own")).withColumn("copies", F.lit(None).cast("int")).withColumn("row", F.lit(1))
    mixed = M.mix_documents(table)
    assert mixed.columns == table.columns
    first = sorted(r.doc_id for r in mixed.collect())
    assert first == sorted(r.doc_id for r in M.mix_documents(table).collect())
    assert {r["size"] for r in mixed.collect()} == {"own"}
    assert M.mix_documents(table.limit(0)).collect() == []
