"""What lies behind the differences between countries: partnerships, and authors who change country.

Scores count once for each work: the mean of its works rows' scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citelens.operators.explode import explode_countries
from citelens.operators.metrics import SCORE
from citelens.operators.quantiles import summarise


def work_scores(scored: DataFrame) -> DataFrame:
    """``work_id, score`` for every work in ``scored``; null for works without any score."""
    return scored.groupBy("work_id").agg(F.avg(SCORE).alias("score"))


def country_collaborations(authorships: DataFrame, scored: DataFrame, min_works: int = 50) -> DataFrame:
    """Mean score of the works that two countries share, beside each one's purely domestic works, for
    pairs with at least ``min_works`` shared works.  A work's few dozen countries at most are paired, never
    its authors."""
    codes = explode_countries(authorships).groupBy("work_id").agg(F.collect_set("country_code").alias("codes"))
    works = codes.join(work_scores(scored), "work_id")
    shared = works.select("score", "codes", F.explode("codes").alias("country_a")).select(
        "score", "country_a", F.explode(F.filter("codes", lambda c: c > F.col("country_a"))).alias("country_b"))
    pairs = shared.groupBy("country_a", "country_b").agg(
        F.count("*").alias("n_works"), F.avg("score").alias("mean_norm")).where(F.col("n_works") >= min_works)
    domestic = works.where(F.size("codes") == 1).groupBy(F.col("codes")[0].alias("code")).agg(
        F.avg("score").alias("mean"))
    for side in ("a", "b"):
        pairs = pairs.join(domestic.select(F.col("code").alias(f"country_{side}"), F.col("mean").alias(f"domestic_{side}")),
                           f"country_{side}", "left")
    return pairs.select("country_a", "country_b", "n_works", "mean_norm", "domestic_a", "domestic_b").orderBy(
        F.col("mean_norm").desc_nulls_last(), "country_a", "country_b")


def same_author_country_gap(authorships: DataFrame, scored: DataFrame, min_authors: int = 50) -> DataFrame:
    """How much higher authors' works score when they list a country than when the same authors list
    others: mean and median over the authors with both, for codes with at least ``min_authors``.

    Works count once for an author.  Those without a score, or where the author lists no country, are
    left out."""
    own = explode_countries(authorships).where("author_id IS NOT NULL").groupBy("author_id", "work_id").agg(
        F.collect_set("country_code").alias("codes"))
    works = own.join(work_scores(scored).where("score IS NOT NULL"), "work_id")
    # An author has few sets of countries, however many works.
    sets = works.groupBy("author_id", F.sort_array("codes").alias("codes")).agg(
        F.sum("score").alias("sum"), F.count("*").alias("n"))
    author = Window.partitionBy("author_id")
    sets = sets.withColumns({"all_sum": F.sum("sum").over(author), "n_all": F.sum("n").over(author)}).where("n < n_all")
    listed = sets.withColumn("country_code", F.explode("codes")).groupBy(
        "author_id", "country_code", "all_sum", "n_all").agg(F.sum("sum").alias("in_sum"), F.sum("n").alias("n_in"))
    gap = F.col("in_sum") / F.col("n_in") - (F.col("all_sum") - F.col("in_sum")) / (F.col("n_all") - F.col("n_in"))
    gaps = listed.where("n_in < n_all").select("country_code", gap.alias("gap"))
    return summarise(gaps, ["country_code"], "gap", {"median_gap": 0.5}).where(F.col("n_rows") >= min_authors).select(
        "country_code", F.col("mean").alias("mean_gap"), "median_gap", F.col("n_rows").alias("n_authors")).orderBy(
        F.col("mean_gap").desc(), "country_code")
