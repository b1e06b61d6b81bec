"""Citation metrics: scored works paired with their authorship rows, summarised per group.

Conventions shared by every metric:

* Scores ``s`` are ``norm_cites`` from :mod:`citelens.operators.normalize`.
* Authorships pair with scored works by a left equi-join on ``work_id``: an authorship whose
  work is missing (or filtered out) still counts, with a null score.  Repeated rows on either
  side multiply, as in any join.
* Counts are row counts of pairs, null scores included; means and quantiles skip nulls.
* Null grouping keys are dropped; the empty string is a real key.
* Outputs are sorted as documented per metric, always ending with the ascending key.

Every group statistic is one aggregation with map-side combining, so a hot key (one country
string may hold a third of all rows) never reaches a single task as raw rows.  Quantiles come
from :func:`citelens.operators.quantiles.summarise`, which is exact by default and
stays distributed for huge groups; pass ``accuracy`` for sketch-based quantiles.

``within`` names further key columns of the input, such as a field of study.  The metric is then
computed for each of their values on its own, minimum counts and top lists included, in the same
aggregations; the columns lead the output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citelens.operators.explode import explode_countries, explode_institutions
from citelens.operators.quantiles import summarise

SCORE = "norm_cites"
PAIR_COLUMNS = ("work_id", "author_id", "author_pos", "is_corresponding", "countries")


def join_work_scores(authorships: DataFrame, scored: DataFrame,
                     cols: Sequence[str] = PAIR_COLUMNS,
                     score_cols: Sequence[str] = ("year", SCORE), how: str = "left") -> DataFrame:
    """Pair authorship rows with the scored works rows of the same ``work_id``.

    ``how="left"`` keeps orphan authorships with null score columns; ``how="inner"`` keeps
    only authorships whose work is present.
    """
    right = scored.select("work_id", *score_cols)
    return authorships.select(*cols).join(right, "work_id", how)


def _mean(col: str = SCORE) -> Column:
    return F.avg(F.col(col))


def _ordered(df: DataFrame, *order: Column | str) -> DataFrame:
    return df.orderBy(*order)


def _mean_count(pairs: DataFrame, key: str, n_name: str, mean_name: str, within: Sequence[str]) -> DataFrame:
    return (pairs.where(F.col(key).isNotNull())
            .groupBy(*within, key)
            .agg(_mean().alias(mean_name), F.count(F.lit(1)).alias(n_name)))


def country_advantage(pairs: DataFrame, min_works: int = 50, key: str = "countries",
                      within: Sequence[str] = ()) -> DataFrame:
    """Mean score per country string (never split), for strings with ``min_works`` pairs."""
    agg = _mean_count(pairs, key, "n_works", "country_advantage", within)
    out = agg.where(F.col("n_works") >= min_works).select(
        *within, F.col(key).alias("country_code"), "country_advantage", "n_works")
    return _ordered(out, *within, F.col("country_advantage").desc_nulls_last(), F.col("country_code"))


def country_advantage_by_code(authorships: DataFrame, scored: DataFrame,
                              min_works: int = 50) -> DataFrame:
    """Mean score per single country code; each authorship counts once per listed country."""
    codes = explode_countries(authorships)
    pairs = codes.join(scored.select("work_id", SCORE), "work_id", "left")
    return country_advantage(pairs, min_works, key="country_code")


def country_top_decile_share(flagged_pairs: DataFrame, min_works: int = 50,
                             within: Sequence[str] = ()) -> DataFrame:
    """Share of pairs on top-decile works per country string and year, averaged over years.

    ``flagged_pairs`` holds ``countries``, ``year`` and ``is_top_decile`` per pair (null year
    and flag for orphans).  ``n_works`` counts all pairs, undated ones included; a string
    without any dated pair is dropped.
    """
    cells = (flagged_pairs.groupBy(*within, "countries", "year")
             .agg(F.count(F.lit(1)).alias("_n"),
                  F.avg(F.col("is_top_decile").cast("int")).alias("_share")))
    per_key = cells.groupBy(*within, "countries").agg(
        F.sum("_n").alias("n_works"),
        F.avg(F.when(F.col("year").isNotNull(), F.col("_share"))).alias("avg_share_top10"))
    out = per_key.where(F.col("countries").isNotNull() & (F.col("n_works") >= min_works)
                        & F.col("avg_share_top10").isNotNull())
    out = out.select(*within, F.col("countries").alias("country_code"), "avg_share_top10", "n_works")
    return _ordered(out, *within, F.col("avg_share_top10").desc_nulls_last(), F.col("country_code"))


def country_year_cells(pairs: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Mean score and pair count per (country string, non-null year)."""
    return (pairs.where(F.col("countries").isNotNull() & F.col("year").isNotNull())
            .groupBy(*within, "countries", "year")
            .agg(_mean().alias("mean_norm"), F.count(F.lit(1)).alias("n")))


def top_countries_by_volume(cells: DataFrame, min_per_year: int = 20, k: int = 12) -> DataFrame:
    """The ``k`` country strings with the most pairs over their years with ``min_per_year``
    pairs; ties go to the ascending key."""
    totals = (cells.where(F.col("n") >= min_per_year)
              .groupBy("countries").agg(F.sum("n").alias("total_n")))
    return (totals.orderBy(F.col("total_n").desc(), F.col("countries")).limit(k)
            .select(F.col("countries").alias("country_code"), "total_n"))


def join_top_countries(cells: DataFrame, min_per_year: int = 20, k: int = 12,
                       within: Sequence[str] = ()) -> DataFrame:
    """Every row of ``cells`` whose country string is among the first ``k`` of
    :func:`top_countries_by_volume`.

    The cells of a country, one a year, are gathered beside its total, so they are computed once
    and only those of ``k`` countries are unfolded again."""
    counted = F.when(F.col("n") >= min_per_year, F.col("n"))
    totals = cells.groupBy(*within, "countries").agg(
        F.sum(counted).alias("total_n"), F.collect_list(F.struct("year", "mean_norm", "n")).alias("cells"))
    order = [F.col("total_n").desc(), F.col("countries")]
    top = totals.where(F.col("total_n").isNotNull())
    if within:
        place = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
        top = top.withColumn("_place", place).where(F.col("_place") <= k)
    else:
        top = top.orderBy(*order).limit(k)
    return top.select(*within, "countries", F.inline("cells"))


def country_trend(pairs: DataFrame, min_per_year: int = 20, keep_top_k: int = 12,
                  within: Sequence[str] = ()) -> DataFrame:
    """Yearly mean score for the strings :func:`top_countries_by_volume` picks, with all of
    their years, small ones included."""
    cells = country_year_cells(pairs, within)
    trend = join_top_countries(cells, min_per_year, keep_top_k, within)
    out = trend.select(*within, F.col("countries").alias("country_code"), "year", "mean_norm", "n")
    return _ordered(out, *within, F.col("country_code"), F.col("year"))


def country_trend_by_code(authorships: DataFrame, scored: DataFrame, min_per_year: int = 20,
                          keep_top_k: int = 12) -> DataFrame:
    """:func:`country_trend` on single country codes: each authorship counts once per listed
    country, and an authorship with ``""`` counts for none."""
    codes = explode_countries(authorships).select("work_id", F.col("country_code").alias("countries"))
    pairs = codes.join(scored.select("work_id", "year", SCORE), "work_id", "left")
    return country_trend(pairs, min_per_year, keep_top_k)


def _quantile_summary(pairs: DataFrame, keys: Sequence[str], probs: dict[str, float],
                      accuracy: int | None) -> DataFrame:
    """Counts, mean and quantiles of the scores per group, with ``n_works`` counting all pairs."""
    return summarise(pairs.where(_not_null(keys)), keys, SCORE, probs, accuracy).withColumnRenamed(
        "n_rows", "n_works")


def institution_scores(mention_pairs: DataFrame, min_works: int = 50, accuracy: int | None = None,
                       within: Sequence[str] = ()) -> DataFrame:
    """Median and 90th percentile score per institution name over its mention pairs."""
    summary = _quantile_summary(mention_pairs, [*within, "institution_name"],
                                {"institution_median_norm": 0.5, "p90": 0.9}, accuracy)
    out = summary.where(F.col("n_works") >= min_works).select(
        *within, "institution_name", "institution_median_norm", "p90", "n_works")
    return _ordered(out, *within, F.col("institution_median_norm").desc_nulls_last(),
                    F.col("p90").desc_nulls_last(), F.col("institution_name"))


def institution_mention_pairs(authorships: DataFrame, scored: DataFrame) -> DataFrame:
    mentions = explode_institutions(authorships)
    return mentions.join(scored.select("work_id", SCORE), "work_id", "left")


def institution_scores_by_id(author_institutions: DataFrame, scored: DataFrame,
                             min_works: int = 50, accuracy: int | None = None) -> DataFrame:
    """Quantiles per (institution id, name), so namesakes stay apart; here ``n_works`` counts
    pairs with a non-null score."""
    pairs = author_institutions.select("work_id", "institution_id", "institution_name").join(
        scored.select("work_id", SCORE), "work_id", "left")
    keys = ["institution_id", "institution_name"]
    summary = _quantile_summary(pairs, keys, {"institution_median_norm": 0.5, "p90": 0.9}, accuracy)
    out = summary.where(F.col("n_values") >= min_works).select(
        *keys, "institution_median_norm", "p90", F.col("n_values").alias("n_works"))
    return _ordered(out, F.col("institution_median_norm").desc_nulls_last(),
                    F.col("p90").desc_nulls_last(), *[F.col(k) for k in keys])


def institution_scores_by_country(author_institutions: DataFrame, scored: DataFrame,
                                  min_works: int = 50, accuracy: int | None = None) -> DataFrame:
    """Median and 90th percentile score per (institution name, institution country code), so
    that namesakes in different countries stay apart; ``n_works`` counts pairs, null scores
    included."""
    pairs = author_institutions.select("work_id", "institution_name", "country_code").join(
        scored.select("work_id", SCORE), "work_id", "left")
    keys = ["institution_name", "country_code"]
    summary = _quantile_summary(pairs, keys, {"institution_median_norm": 0.5, "p90": 0.9}, accuracy)
    out = summary.where(F.col("n_works") >= min_works).select(
        *keys, "institution_median_norm", "p90", "n_works")
    return _ordered(out, F.col("institution_median_norm").desc_nulls_last(),
                    F.col("p90").desc_nulls_last(), *[F.col(k) for k in keys])


def mean_median_by(pairs: DataFrame, keys: Sequence[str], accuracy: int | None = None) -> DataFrame:
    """Mean and median score and number of pairs per group of non-null ``keys``."""
    summary = _quantile_summary(pairs, keys, {"median_norm": 0.5}, accuracy)
    return summary.select(*keys, F.col("mean").alias("mean_norm"), "median_norm", F.col("n_works").alias("n"))


def author_position_effect(pairs: DataFrame, accuracy: int | None = None,
                           within: Sequence[str] = ()) -> DataFrame:
    """Mean and median score per author position; null positions are dropped."""
    if "author_pos" not in pairs.columns:
        return _empty(pairs, "author_pos string, mean_norm double, median_norm double, n bigint")
    out = mean_median_by(pairs, [*within, "author_pos"], accuracy)
    return _ordered(out, *within, F.col("mean_norm").desc_nulls_last(), F.col("author_pos"))


def corresponding_author_premium(pairs: DataFrame, accuracy: int | None = None,
                                 within: Sequence[str] = ()) -> DataFrame:
    """Mean and median score of corresponding versus other authors."""
    if "is_corresponding" not in pairs.columns:
        return _empty(pairs,
                      "is_corresponding boolean, mean_norm double, median_norm double, n bigint")
    out = mean_median_by(pairs, [*within, "is_corresponding"], accuracy)
    return _ordered(out, *within, F.col("mean_norm").desc_nulls_last(), F.col("is_corresponding"))


def team_stats(authorships: DataFrame) -> DataFrame:
    """Rows and distinct country strings per work id; an authorless work's placeholder row
    makes a team of one, and ``""`` counts as a country string."""
    return authorships.groupBy("work_id").agg(
        F.count(F.lit(1)).alias("team_size"),
        F.count_distinct(F.col("countries")).alias("n_countries"))


def team_score_pairs(teams: DataFrame, scored: DataFrame) -> DataFrame:
    """Team rows paired with the scored works rows of the same work (null score if none)."""
    return teams.join(scored.select("work_id", SCORE), "work_id", "left")


def team_size_curve(team_pairs: DataFrame, max_team: int = 50, accuracy: int | None = None,
                    within: Sequence[str] = ()) -> DataFrame:
    """Median and mean score per team size; teams above ``max_team`` are dropped."""
    small = team_pairs.where(F.col("team_size") <= max_team)
    summary = _quantile_summary(small, [*within, "team_size"], {"median_norm": 0.5}, accuracy)
    out = summary.select(*within, "team_size", "median_norm", F.col("mean").alias("mean_norm"),
                         F.col("n_works").alias("n"))
    return _ordered(out, *within, F.col("team_size"))


def international_premium(team_pairs: DataFrame, accuracy: int | None = None,
                          within: Sequence[str] = ()) -> DataFrame:
    """Mean and median score of works with more than one distinct country string."""
    flagged = team_pairs.withColumn("is_international", F.col("n_countries") > 1)
    out = mean_median_by(flagged, [*within, "is_international"], accuracy)
    return _ordered(out, *within, F.col("mean_norm").desc_nulls_last(), F.col("is_international"))


def open_access_premium(flags: DataFrame, scored: DataFrame, accuracy: int | None = None) -> DataFrame:
    """Mean and median score of open-access versus other works.

    ``flags`` has one row per work id with ``work_id, is_oa``; an id without a works row counts
    with a null score, and ids without a flag are dropped."""
    pairs = flags.select("work_id", "is_oa").join(scored.select("work_id", SCORE), "work_id", "left")
    out = mean_median_by(pairs, ["is_oa"], accuracy)
    return _ordered(out, F.col("mean_norm").desc_nulls_last(), F.col("is_oa"))


def venue_rank(scored: DataFrame, min_works: int = 50, accuracy: int | None = None,
               within: Sequence[str] = ()) -> DataFrame:
    """Median and 90th percentile score per venue with at least ``min_works`` works rows."""
    if "venue" not in scored.columns:
        return _empty(scored, "venue string, median_norm double, p90 double, n_works bigint")
    summary = _quantile_summary(scored, [*within, "venue"], {"median_norm": 0.5, "p90": 0.9}, accuracy)
    out = summary.where(F.col("n_works") >= min_works).select(
        *within, "venue", "median_norm", "p90", "n_works")
    return _ordered(out, *within, F.col("median_norm").desc_nulls_last(), F.col("p90").desc_nulls_last(),
                    F.col("venue"))


def global_year_trend(scored: DataFrame, accuracy: int | None = None,
                      within: Sequence[str] = ()) -> DataFrame:
    """Mean and median score of all works per publication year."""
    out = mean_median_by(scored, [*within, "year"], accuracy)
    return _ordered(out, *within, F.col("year"))


def _not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _empty(df: DataFrame, ddl: str) -> DataFrame:
    return df.sparkSession.createDataFrame([], ddl)
