from collections import Counter, defaultdict

from pyspark.sql import functions as F

from citelens.llm import sharding as S
from citelens.llm.splitters import KEY_END, find_splitters


def test_splitters_meet_the_exact_count(spark):
    rows = spark.range(5000).select(F.pmod(F.xxhash64("id"), F.lit(KEY_END)).alias("key"),
                                    F.lit(1).alias("one"))
    keys = sorted(r.key for r in rows.collect())
    cuts = find_splitters(rows, "key", "one", [0, 1, 1234, 4999, 5000], 0)
    assert [sum(k < c.key for k in keys) for c in cuts] == [0, 1, 1234, 4999, 5000]
    assert [c.below for c in cuts] == [0, 1, 1234, 4999, 5000]
    same = rows.withColumn("key", F.lit(77).cast("long"))
    assert find_splitters(same, "key", "one", [4000], 0)[0].below == 5000
    assert find_splitters(rows.limit(0), "key", "one", [0], 0)[0].below == 0


def deal(rows, n_shards):
    keyed = rows.select("doc_id", S.text_size(F.col("text")).alias("size"), "text",
                        S.shard_key(F.col("text"), F.col("doc_id")).alias("key")).cache()
    dealt = keyed.withColumn("shard", S.shard_of(F.col("key"), S.balance(keyed, n_shards)))
    return S.number_slots(dealt, keyed.count()).collect()


def test_shards_are_even_and_slots_have_no_gaps(docs, corpus, monkeypatch):
    monkeypatch.setattr(S, "ROWS_PER_PIECE", 50)
    texts = [t for t in corpus if len(t or "") < 3000]
    texts += ["one text that most of all rows repeat, so that no shard can hold its group"] * 2000
    rows = deal(docs(texts), 5)
    sizes, slots, groups = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        groups[r.text].add(r.shard)
        assert r["size"] == len((r.text or "").encode()) + 1
    assert max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(len, groups.values()))[-2] <= 2 and len(rows) == len(texts)


def test_few_rows_and_none(docs):
    assert len(deal(docs(["a", None, "b"]), 8)) == 3
    assert deal(docs(["a"]).limit(0), 8) == []


def test_written_shards_hold_every_document(spark, docs, corpus):
    back = spark.read.parquet(S.write_shards(docs(corpus).withColumn("shard", F.lit("own")), 3, 2))
    assert {r.doc_id: r.text for r in back.collect()} == dict(enumerate(corpus))
    assert back.select("shard").distinct().count() == 3
