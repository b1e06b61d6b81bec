import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_hand_on_whole_documents(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, tiny).cache()
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() and kept.join(docs, "doc_id", "left_anti").count() == 0
    result = corpus_pipeline.run(spark, tiny)
    assert result.count() == kept.count()
    end = result.select(F.max(F.col("start") + F.col("n_tokens")), F.sum("n_tokens")).first()
    assert end[0] == end[1]


@pytest.mark.parametrize("n_rows", [0, 9])
def test_odd_rows_and_an_empty_table(spark, tmp_path, n_rows):
    """Nulls in every column, an empty text and repeated rows."""
    things = "river town bridge garden tower forest market harbour castle meadow valley island".split()
    tell = lambda n: " ".join(f"The {things[i]} number {n + i} lies beyond an old {things[(i + n) % 12]}." for i in range(12))
    prose = tell(1)
    rows = [(1, prose, "en", "a", 9), (1, prose, "en", "a", 9), (2, None, None, None, None), (3, "", "en", "a", 0),
            (None, prose + "It ends here.", None, None, None), *((i, tell(100 * i), "en", "b", 5) for i in range(5, 9))]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows[:n_rows], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(found) == bool(n_rows)
    assert {r.doc_id for r in found} <= {row[0] for row in rows}
