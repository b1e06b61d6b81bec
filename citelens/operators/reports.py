"""Report and dashboard cuts: filters, top-k lists, the score histogram and headline figures.

Top-k lists sort with ``orderBy(...).limit(k)``, which Spark runs as a distributed top-k
(each partition keeps its best ``k`` rows); only those ``k`` rows are numbered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citelens.operators.quantiles import attach_scalars

N_BINS = 80
POSITION_ORDER = ("first", "middle", "last")


def filter_years(works: DataFrame, lo: int | None = 2018, hi: int | None = None) -> DataFrame:
    """Rows with a non-null year in ``[lo, hi]``; a missing bound is open."""
    cond = F.col("year").isNotNull()
    if lo is not None:
        cond = cond & (F.col("year") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("year") <= F.lit(hi))
    return works.where(cond)


def venue_matches(pattern: str, venue: Column | str = "venue") -> Column:
    """Case-insensitive (for all Unicode letters) regular-expression search in the venue; a
    null venue is searched as ``""`` and an empty pattern matches everything."""
    return F.coalesce(venue, F.lit("")).rlike(f"(?iu){pattern}")


def filter_venue(works: DataFrame, pattern: str = "journal") -> DataFrame:
    return works.where(venue_matches(pattern)) if pattern else works


def filter_finite_scores(scored: DataFrame, xmax: float = 5.0, col: str = "norm_cites") -> DataFrame:
    """Rows whose score is finite and at most ``xmax``: the histogram's input."""
    x = F.col(col)
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return scored.where(finite & (x <= F.lit(xmax)))


def score_histogram(values: DataFrame, col: str = "norm_cites", bins: int = N_BINS) -> DataFrame:
    """``bins`` equal-width bins between the smallest and largest value, empty bins included.

    A constant column is widened by 0.5 on each side; the last bin is closed.  Equal values are
    counted together first, and both the bounds and the bins are read from those counts, so the
    input runs once.  The bounds are inlined as scalar subqueries and the bin list comes from
    ``spark.range``, so no value ever reaches the driver.
    """
    spark = values.sparkSession
    found = values.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_x")).agg(
        F.count(F.lit(1)).alias("_c"))
    bounds = found.agg(F.min("_x").alias("_mn"), F.max("_x").alias("_mx"), F.sum("_c").alias("_cnt"))
    bounds = bounds.where(F.col("_cnt") > 0).select(
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"))
    idx = F.least(F.floor((F.col("_x") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * bins),
                  F.lit(bins - 1)).cast("int")
    counts = attach_scalars(found, bounds).groupBy(idx.alias("bin")).agg(F.sum("_c").alias("n"))
    grid = attach_scalars(spark.range(bins).select(F.col("id").cast("int").alias("bin")), bounds)
    grid = grid.where(F.col("_lo").isNotNull())
    width = (F.col("_hi") - F.col("_lo")) / bins
    out = grid.join(counts, "bin", "left").select(
        "bin",
        (F.col("_lo") + F.col("bin") * width).alias("bin_lo"),
        (F.col("_lo") + (F.col("bin") + 1) * width).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
    return out.orderBy("bin")


def summary_kpis(scored: DataFrame, cite_col: str = "cited_by_count",
                 col: str = "norm_cites") -> DataFrame:
    """Works rows, mean citations to 2 decimals and mean score to 3 (half to even)."""
    return scored.agg(
        F.count(F.lit(1)).alias("papers"),
        F.bround(F.avg(F.col(cite_col)), 2).alias("avg_cites"),
        F.bround(F.avg(F.col(col)), 3).alias("avg_norm"))


def year_bounds(works: DataFrame, floor_year: int = 2018) -> DataFrame:
    """Smallest and largest year and the default range start, ``max(min_year, floor_year)``."""
    agg = works.where(F.col("year").isNotNull()).agg(
        F.min("year").alias("min_year"), F.max("year").alias("max_year"))
    return agg.where(F.col("min_year").isNotNull()).select(
        "min_year", "max_year", F.greatest(F.col("min_year"), F.lit(floor_year)).alias("default_lo"))


def top_ranked(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based ``rank``."""
    best = df.orderBy(*order).limit(n)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *df.columns).orderBy("rank")


def tie_safe(col: str, digits: int = 10) -> Column:
    """A sort key that treats values equal to ``digits`` decimals as ties, so that rounding
    noise in sums never reorders equal means."""
    return F.round(F.col(col), digits)


def top_countries_by_advantage(country_adv: DataFrame, top_n: int = 30) -> DataFrame:
    return top_ranked(country_adv, top_n, [tie_safe("country_advantage").desc_nulls_last(),
                                           F.col("country_code")])


def top_countries_by_decile_share(shares: DataFrame, top_n: int = 30) -> DataFrame:
    return top_ranked(shares, top_n, [tie_safe("avg_share_top10").desc_nulls_last(),
                                      F.col("country_code")])


def top_venues(venues: DataFrame, top_n: int = 40) -> DataFrame:
    return top_ranked(venues, top_n, [tie_safe("median_norm").desc_nulls_last(),
                                      tie_safe("p90").desc_nulls_last(), F.col("venue")])


def top_institutions(institutions: DataFrame, top_n: int = 200) -> DataFrame:
    return top_ranked(institutions, top_n,
                      [tie_safe("institution_median_norm").desc_nulls_last(),
                       tie_safe("p90").desc_nulls_last(), F.col("institution_name")])


def order_author_positions(effect: DataFrame) -> DataFrame:
    """Add ``ord``: reading order first, middle, last when only those labels occur, else the
    effect table's own order (mean descending, then label).

    The effect table has one row per distinct position label, so numbering it in one
    partition is cheap.
    """
    labels = F.array(*[F.lit(p) for p in POSITION_ORDER])
    standard = F.array_position(labels, F.col("author_pos")) > 0
    all_std = F.bool_and(standard).over(Window.partitionBy())
    by_effect = F.row_number().over(
        Window.orderBy(tie_safe("mean_norm").desc_nulls_last(), F.col("author_pos")))
    ordinal = F.when(all_std, F.array_position(labels, F.col("author_pos"))).otherwise(by_effect)
    out = effect.withColumn("ord", ordinal.cast("int"))
    return out.select("ord", "author_pos", "mean_norm", "median_norm", "n").orderBy("ord")


def label_groups(international: DataFrame, corresponding: DataFrame) -> DataFrame:
    """Readable labels for the two premium tables, as one table with a ``source`` column."""
    a = international.select(
        F.lit("international_premium").alias("source"),
        F.when(F.col("is_international"), "International").otherwise("Single-country").alias("group"),
        "mean_norm", "median_norm", "n")
    b = corresponding.select(
        F.lit("corresponding_author_premium").alias("source"),
        F.when(F.col("is_corresponding"), "Corresponding").otherwise("Not-corresponding").alias("group"),
        "mean_norm", "median_norm", "n")
    return a.unionByName(b)


def filter_countries(trend: DataFrame, countries: Sequence[str] | None = ("CN", "US", "DE")) -> DataFrame:
    """Keep trend rows of the listed country strings; no list keeps everything."""
    if not countries:
        return trend
    return trend.where(F.col("country_code").isin(list(countries)))
