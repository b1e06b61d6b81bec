"""Citation normalisation: score each work against the citations expected for its venue and year.

``norm_cites = cited_by_count / (baseline + 1e-9)``.  The baseline is a statistic of the work's
(venue, year) group when that group has at least ``min_group`` rows, else the plain mean
citations of the work's year.  Rows are never dropped: a null venue takes the year baseline and
a null year gives a null score.

Plan shape: one aggregation of the works table to one row per (venue, year) - partial
aggregation makes that cheap even for a venue holding a large share of all works - a tiny
roll-up of those rows to years, and one join of the works rows to their group's baseline.
The baseline table has one row per group, so adaptive execution broadcasts it whenever it is
small, and otherwise splits skewed groups in the sort-merge join.

The robust baselines (median, winsorised mean) need the values of a group.  They come from one table
of (group, citations, number of works), which also gives the group sizes and the year means, so the
works are read once for all statistics and once more to be scored.

``within`` names key columns, such as a field of study, whose values are scored each on their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelens.functions.joins import null_safe_join
from citelens.operators.quantiles import attach_scalars, counted_quantiles, grouped_quantiles, value_counts

EPSILON = 1e-9
METHODS = ("mean", "median", "winsor_mean")
SCORED_COLUMNS = ("work_id", "year", "venue", "cited_by_count", "norm_cites")


def year_baseline(works: DataFrame, cite_col: str = "cited_by_count") -> DataFrame:
    """Mean citations per non-null year (``year_mean``) and its row count (``n_rows``)."""
    return (works.where(F.col("year").isNotNull())
            .groupBy("year")
            .agg(F.avg(cite_col).alias("year_mean"), F.count(F.lit(1)).alias("n_rows")))


def venue_year_baselines(works: DataFrame, min_group: int = 10,
                         cite_col: str = "cited_by_count") -> DataFrame:
    """The baseline behind every mean score: one row per (venue, year) among dated rows, null
    venue included, with its row count, its own mean, the year mean, whether it qualifies as a
    group, and the baseline its works are divided by."""
    cites = F.col(cite_col)
    return cell_baselines(works.where(F.col("year").isNotNull()).groupBy("venue", "year").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(cites).alias("_sum"), F.count(cites).alias("_cnt")), min_group)


def cell_baselines(cells: DataFrame, min_group: int = 10) -> DataFrame:
    """:func:`venue_year_baselines` from one row per (venue, year) with its number of rows ``n_rows``,
    and the sum ``_sum`` and number ``_cnt`` of the citations."""
    return cells.selectExpr(
        "venue", "year", "n_rows",
        "try_divide(CAST(_sum AS DOUBLE), _cnt) AS venue_mean",
        "try_divide(CAST(sum(_sum) OVER (PARTITION BY year) AS DOUBLE), "
        "sum(_cnt) OVER (PARTITION BY year)) AS year_mean",
        f"venue IS NOT NULL AND n_rows >= {int(min_group)} AND _cnt > 0 AS qualifies",
    ).selectExpr("*", "CASE WHEN qualifies THEN venue_mean ELSE year_mean END AS baseline")


def group_bounds(works: DataFrame, by: Sequence[str] = ("venue", "year"),
                 cite_col: str = "cited_by_count", pct: float = 0.01,
                 accuracy: int | None = None) -> DataFrame:
    """The ``pct`` and ``1 - pct`` quantiles of citations per group of non-null ``by`` keys."""
    keys = list(by)
    complete = works.where(_all_not_null(keys))
    return grouped_quantiles(complete, keys, cite_col, {"_lo": pct, "_hi": 1.0 - pct}, accuracy)


def winsorize(works: DataFrame, by: Sequence[str] = ("venue", "year"),
              cite_col: str = "cited_by_count", pct: float = 0.01) -> DataFrame:
    """Clip citations into their group's ``[pct, 1 - pct]`` quantile range; nulls stay null.
    Rows outside any group (a null key) are not returned."""
    keys = list(by)
    complete = works.where(_all_not_null(keys))
    bounds = group_bounds(complete, keys, cite_col, pct)
    joined = null_safe_join(complete, bounds, keys, "left")
    return joined.select(
        "work_id", *keys, cite_col,
        _clip(F.col(cite_col), F.col("_lo"), F.col("_hi")).alias("clipped"))


def normalize(works: DataFrame, method: str = "mean", by: Sequence[str] = ("venue", "year"),
              cite_col: str = "cited_by_count", min_group: int = 10, winsor_pct: float = 0.01,
              out_col: str = "norm_cites", drop_incomplete: bool = False,
              within: Sequence[str] = ()) -> DataFrame:
    """Add ``out_col`` to every row of ``works``; see the module docstring for the rule.

    ``method`` picks the group statistic: ``mean``, ``median`` (average of the two middle
    values for even counts) or ``winsor_mean`` (mean after clipping to the group's
    ``winsor_pct`` quantiles; the numerator is not clipped).  The fallback is always the year
    mean.  ``drop_incomplete`` first drops rows whose ``by`` keys or year are null.
    """
    if method not in METHODS:
        raise ValueError(f"unknown normalisation method {method!r}; expected one of {METHODS}")
    keys = [*within, *by]
    if drop_incomplete:
        works = works.where(_all_not_null(list(dict.fromkeys(keys + ["year"]))))
    cites = F.col(cite_col)

    # One row per combination of the by keys and year among dated rows.  A combination with a
    # null by key is no group: it only carries the year mean, taken over its cells by a window
    # (one row per cell, never the works rows themselves).
    cell_keys = list(dict.fromkeys(keys + ["year"]))
    dated = works.where(F.col("year").isNotNull())
    counts = None if method == "mean" else value_counts(dated, cell_keys, cite_col)
    cells = _sizes(dated, counts, cell_keys, cites)
    of_year = ", ".join(_q(k) for k in [*within, "year"])
    cells = cells.selectExpr(
        *[_q(c) for c in cell_keys], "_rows", "_sum", "_cnt",
        f"try_divide(CAST(sum(_sum) OVER (PARTITION BY {of_year}) AS DOUBLE), "
        f"sum(_cnt) OVER (PARTITION BY {of_year})) AS _year_mean")
    complete = " AND ".join(f"{_q(k)} IS NOT NULL" for k in keys)
    large = f"({complete} AND _rows >= {int(min_group)})"
    mean = "try_divide(CAST(_sum AS DOUBLE), _cnt)"

    if "year" in keys:
        stat = mean
        if method != "mean":
            cells = null_safe_join(cells, _robust_statistic(counts, cell_keys, method, winsor_pct), cell_keys, "left")
            stat = "_stat"
        base = cells.selectExpr(*[_q(c) for c in cell_keys],
                                f"coalesce(CASE WHEN {large} THEN {stat} END, _year_mean) AS _base")
        scored = null_safe_join(works, base, keys, "left").select(*works.columns, "_base")
    else:
        counts = None if method == "mean" else value_counts(works, keys, cite_col)
        groups, stat = _sizes(works, counts, keys, cites), mean
        if method != "mean":
            groups = null_safe_join(groups, _robust_statistic(counts, keys, method, winsor_pct), keys, "left")
            stat = "_stat"
        groups = groups.where(large).selectExpr(*[_q(k) for k in keys], f"{stat} AS _group_stat")
        years = cells.groupBy(*within, "year").agg(F.first("_year_mean").alias("_year_mean"))
        scored = null_safe_join(null_safe_join(works, groups, keys, "left"), years, [], "left", [*within, "year"])
        scored = scored.select(*works.columns,
                               F.coalesce(F.col("_group_stat"), F.col("_year_mean")).alias("_base"))
    score = cites / (F.col("_base") + F.lit(EPSILON))
    return scored.withColumn(out_col, score).drop("_base")


def _sizes(works: DataFrame, counts: DataFrame | None, keys: list[str], cites: Column) -> DataFrame:
    """Rows, and sum and number of the citations, per group: from the counted values if there are any."""
    if counts is None:
        return works.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_rows"), F.sum(cites).alias("_sum"), F.count(cites).alias("_cnt"))
    return counts.groupBy(*keys).agg(
        F.sum("_c").alias("_rows"), F.sum(F.col("_v") * F.col("_c")).alias("_sum"),
        F.sum(F.when(F.col("_v").isNotNull(), F.col("_c")).otherwise(0)).alias("_cnt"))


def _robust_statistic(counts: DataFrame, keys: list[str], method: str, winsor_pct: float) -> DataFrame:
    """Median or winsorised mean (``_stat``) of the counted values per group."""
    if method == "median":
        return counted_quantiles(counts, keys, {"_stat": 0.5})
    bounds = counted_quantiles(counts, keys, {"_lo": winsor_pct, "_hi": 1.0 - winsor_pct})
    # Null values count for nothing.  They stay in the join, so that it reads the counts as they are.
    clipped = _clip(F.col("_v"), F.col("_lo"), F.col("_hi"))
    n_values = F.sum(F.when(F.col("_v").isNotNull(), F.col("_c")))
    return null_safe_join(counts, bounds, keys).groupBy(*keys).agg(
        (F.sum(clipped * F.col("_c")) / n_values).alias("_stat"))


def normalize_mean(works: DataFrame, min_group: int = 10) -> DataFrame:
    return normalize(works, "mean", min_group=min_group).select(*SCORED_COLUMNS)


def normalize_median(works: DataFrame, min_group: int = 10) -> DataFrame:
    return normalize(works, "median", min_group=min_group).select(*SCORED_COLUMNS)


def normalize_winsor_mean(works: DataFrame, min_group: int = 10, pct: float = 0.01) -> DataFrame:
    return normalize(works, "winsor_mean", min_group=min_group,
                     winsor_pct=pct).select(*SCORED_COLUMNS)


def normalize_drop_incomplete(works: DataFrame, min_group: int = 10) -> DataFrame:
    return normalize(works, "mean", min_group=min_group,
                     drop_incomplete=True).select(*SCORED_COLUMNS)


def top_decile_by_year(scored: DataFrame, score_col: str = "norm_cites",
                       accuracy: int | None = None, within: Sequence[str] = ()) -> DataFrame:
    """Flag rows whose score is at or above the 0.9 quantile of their year's scores.

    Ties at the threshold are all flagged; a null score or year is never flagged.  The
    thresholds table has one row per year.
    """
    dated = scored.where(F.col("year").isNotNull())
    keys = [*within, "year"]
    thresholds = grouped_quantiles(dated, keys, score_col, {"_t": 0.9}, accuracy)
    flagged = null_safe_join(scored, thresholds, [], "left", keys)
    return flagged.withColumn(
        "is_top_decile", F.coalesce(F.col(score_col) >= F.col("_t"), F.lit(False))).drop("_t")


def top_decile_global(scored: DataFrame, score_col: str = "norm_cites",
                      accuracy: int | None = None) -> DataFrame:
    """Flag rows whose score is at or above the 0.9 quantile of all scores."""
    threshold = grouped_quantiles(scored, [], score_col, {"_t": 0.9}, accuracy)
    flagged = attach_scalars(scored, threshold)
    return flagged.withColumn(
        "is_top_decile", F.coalesce(F.col(score_col) >= F.col("_t"), F.lit(False))).drop("_t")


def _clip(x, lo, hi):
    """``min(max(x, lo), hi)`` that keeps a null ``x`` null (least/greatest skip nulls)."""
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(x.cast("double"), lo), hi))


def _q(name):
    return "`" + name.replace("`", "``") + "`"


def _all_not_null(cols):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
