"""Mix sources to target shares of the corpus by weighted sampling without replacement.

Every document draws an exponential key whose rate is its quality weight, so the documents with
the smallest keys are a weighted sample (Efraimidis and Spirakis).  A source whose target is a
multiple of its size gives that many complete epochs; the rest of the target is filled in key
order until the prefix sum of sizes reaches it.

A source may hold most of the corpus, so its documents are never ordered in one task: sizes are
summed in fine cells of the key, the cell that holds the cut is found from those sums, and only
that cell is ordered.  Each source then has one cut-off key that every document is compared with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citelens.llm.stored import stored

#: Weights of the sources in code-point order, repeating.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
ROWS_PER_CELL = 5_000
TYPICAL_WORD = 6.0


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_quality(text: Column, size: Column) -> Column:
    """Between 0 and 1: how close the mean word length is to that of running text."""
    mean = F.length(text) / size
    return F.when(size > 0, 1 / (1 + F.abs(F.log(mean / TYPICAL_WORD)))).otherwise(F.lit(1.0))


def sample_key(doc_id: Column, quality: Column, seed: int = 7) -> Column:
    """An exponential draw with rate ``quality``, the same for an id in every run."""
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / F.greatest(F.coalesce(quality, F.lit(1.0)), F.lit(1e-6))


def source_targets(rows: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source: ``source, source_size, target, epochs, rest``.

    All targets sum to the size of the corpus and are in proportion to the weights, but none
    exceeds ``max_epochs`` times its source; what that cuts off is shared among the others by
    weight.  Filling the sources in the order of cap over weight finds the common level at once:
    a source is capped if the level left for it and the later ones reaches its cap.
    """
    ranked = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before, onwards = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(
        0, Window.unboundedFollowing)
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    levels = (rows.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", F.get(cycle, F.pmod(F.row_number().over(ranked) - 1,
                                                        F.lit(len(weights)))))
              .withColumn("cap", F.col("source_size") * float(max_epochs))
              .withColumn("total", F.sum("source_size").over(everything))
              .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                          / F.sum("weight").over(onwards)))
    common = F.max(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level")))
    target = F.coalesce(F.least("cap", F.col("weight") * common.over(everything)), F.col("cap"))
    return (levels.withColumn("target", target)
            .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(
                F.col("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("long"))
            .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
            .select("source", "source_size", "target", "epochs", "rest"))


def plan_mix(rows: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
             max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The targets of each source with ``cut``, the last ``(key, doc_id)`` of its extra epoch.

    ``rows``: a stored table ``doc_id long, source string, size long, key double``.  ``cut`` is
    null where no document fits into the rest.  The document at the cut is taken if that brings
    the source nearer to its target.
    """
    targets = stored(source_targets(rows, weights, max_epochs), "mix-targets")
    cells = rows.count() // ROWS_PER_CELL + 1
    celled = rows.withColumn("cell", F.floor((1 - F.exp(-F.col("key"))) * cells))
    running = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)
    sums = (celled.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"))
            .withColumn("reached", F.sum("cell_size").over(running)))
    same_source = F.col("t.source").eqNullSafe(F.col("c.source"))
    split = (sums.alias("c").join(targets.alias("t"), same_source)
             .filter("t.rest > 0 and c.reached >= t.rest and c.reached - c.cell_size < t.rest")
             .select("c.source", "c.cell", (F.col("reached") - F.col("cell_size")).alias("before"),
                     "t.rest"))
    order = Window.partitionBy("r.source").orderBy("r.key", "r.doc_id").rowsBetween(
        Window.unboundedPreceding, 0)
    last = (celled.alias("r").join(split.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source"))
                                   & (F.col("r.cell") == F.col("c.cell")))
            .select("r.source", "r.key", "r.doc_id", "c.cell", "c.rest", "r.size",
                    (F.col("c.before") + F.sum("r.size").over(order)).alias("reached"))
            .withColumn("fits", F.col("reached") - F.col("size") / 2 <= F.col("rest"))
            .groupBy("source").agg(
                F.max(F.when(F.col("fits"), F.struct("key", "doc_id"))).alias("last"),
                F.min(F.struct("key", "doc_id")).alias("first")))
    # Nothing of the cell fits: everything before its first document is taken.
    cut = F.coalesce(F.col("l.last"), F.struct(F.col("l.first.key"), F.lit(None).cast("long")
                                              .alias("doc_id")))
    plan = targets.alias("t").join(last.alias("l"), F.col("t.source").eqNullSafe(F.col("l.source")),
                                   "left")
    # Stored, its size is known, so a join with the corpus need not deal documents by source.
    return stored(plan.select("t.*", F.when(F.col("l.first").isNotNull(), cut).alias("cut")),
                  "mix-plan")


def with_copies(docs: DataFrame, plan: DataFrame, key: Column) -> DataFrame:
    """Add ``copies``, how often the mix takes each row, and the columns of its source's plan.

    The plan has one row per source, so the join moves no document when that table is small.
    Rows with equal key and id, which only repeated ids have, are all taken or all left.
    """
    docs = docs.withColumn("mix_key", key)
    joined = docs.alias("d").join(plan.withColumnRenamed("source", "plan_source").alias("p"),
                                  F.col("d.source").eqNullSafe(F.col("p.plan_source")))
    chosen = (F.col("mix_key") < F.col("cut.key")) | (
        (F.col("mix_key") == F.col("cut.key")) & (F.col("d.doc_id") <= F.col("cut.doc_id")))
    extra = F.when(F.coalesce(chosen, F.lit(False)), 1).otherwise(0)
    return joined.withColumn("copies", F.col("epochs") + extra).drop("mix_key", "plan_source", "cut")


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """The rows of ``docs`` that the mix takes, one row for every time it takes them.

    Needs ``doc_id, source, text``; a null source is a source of its own, and a document without
    words weighs nothing, so it comes with the complete epochs and wherever its key falls.
    """
    size = count_words(F.col("text"))
    key = sample_key(F.col("doc_id"), text_quality(F.col("text"), size))
    rows = stored(docs.select("doc_id", "source", size.alias("size"), key.alias("key")), "mix-rows")
    taken = with_copies(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source"),
                        plan_mix(rows, weights), sample_key(F.col("doc_id"), text_quality(
                            F.col("row.text"), count_words(F.col("row.text")))))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))) \
        .filter("copies > 0").select("row.*")
