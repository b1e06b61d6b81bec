"""Country differences in score that remain beside who signs, who corresponds and how large the team is.

Ordinary least squares with one coefficient per country needs no matrix over countries: taking each
country's means off the other terms leaves a system of five unknowns, from which the countries'
coefficients follow.  All it takes from the data are sums per country, and for the standard errors
sums of the residuals per work and country.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citelens.operators.explode import explode_countries
from citelens.operators.metrics import SCORE, team_stats

#: Term and level of each column beside the countries.
TERMS = [("author_pos", "middle"), ("author_pos", "last"), ("is_corresponding", "true"),
         ("is_international", "true"), ("ln_team_size", "")]
#: Sums of each column over the authorships of a cell.
_SUMS = ["middle", "last", "corresponding", "n * international", "n * ln_team"]
#: Sums of the products of two columns over the authorships of a cell.
_PRODUCTS = {
    (0, 0): "middle", (0, 1): "0", (0, 2): "middle_corresponding", (0, 3): "middle * international",
    (0, 4): "middle * ln_team", (1, 1): "last", (1, 2): "last_corresponding",
    (1, 3): "last * international", (1, 4): "last * ln_team", (2, 2): "corresponding",
    (2, 3): "corresponding * international", (2, 4): "corresponding * ln_team",
    (3, 3): "n * international", (3, 4): "n * international * ln_team", (4, 4): "n * ln_team * ln_team"}
_SIZE = range(len(TERMS))
_SCHEMA = "term string, level string, effect double, std_error double, n bigint"


def observation_cells(authorships: DataFrame, scored: DataFrame) -> DataFrame:
    """One row per work and country code, with its authorships counted by role.

    An observation is one authorship, one of its country codes and one scored works row of the work.
    Authorships without a known position or corresponding flag take no part, but count in the team."""
    counts = {"n": "true", "middle": "author_pos = 'middle'", "last": "author_pos = 'last'",
              "corresponding": "is_corresponding",
              "middle_corresponding": "author_pos = 'middle' AND is_corresponding",
              "last_corresponding": "author_pos = 'last' AND is_corresponding"}
    cells = explode_countries(authorships, "author_pos", "is_corresponding").where(
        "author_pos IN ('first', 'middle', 'last') AND is_corresponding IS NOT NULL").groupBy(
        "work_id", "country_code").agg(*(F.expr(f"count_if({c})").alias(k) for k, c in counts.items()))
    works = scored.where(F.col(SCORE).isNotNull()).groupBy("work_id").agg(
        F.count("*").alias("copies"), F.sum(SCORE).alias("score"))
    teams = team_stats(authorships).selectExpr(
        "work_id", "int(n_countries > 1) AS international", "ln(team_size) AS ln_team")
    return cells.join(works, "work_id").join(teams, "work_id")


def country_effects(cells: DataFrame, min_works: int = 50) -> DataFrame:
    """Coefficients of every country and term, with standard errors clustered by work.

    ``cells`` is a stored table of :func:`observation_cells`; it is read twice.  Countries are compared
    with the one that has most observations, and those with fewer than ``min_works`` count as
    ``other``.  A coefficient that the data leave open is null.  The session gathers a few sums for
    each country code."""
    sums = cells.groupBy("country_code").agg(
        F.expr("sum(n * copies)"), F.expr("sum(n * score)"),
        *(F.expr(f"double(sum(({s}) * copies))") for s in _SUMS),
        *(F.expr(f"sum(({s}) * score)") for s in _SUMS),
        *(F.expr(f"double(sum(({p}) * copies))") for p in _PRODUCTS.values())).collect()
    if not sums:
        return cells.sparkSession.createDataFrame([], _SCHEMA)
    reference = min(sums, key=lambda row: (-row[1], row[0]))[0]
    level_of = {code: code if n >= min_works or code == reference else "other" for code, n, *_ in sums}
    levels: dict[str, np.ndarray] = {}
    for code, *numbers in sums:
        levels[level_of[code]] = levels.get(level_of[code], 0) + np.array(numbers, float)

    k = len(TERMS)
    n = {level: row[0] for level, row in levels.items()}
    mean_score = {level: row[1] / row[0] for level, row in levels.items()}
    means = {level: row[2:2 + k] / row[0] for level, row in levels.items()}
    total = sum(levels.values())
    raw = _symmetric(total[2 + 2 * k:])
    within = raw - sum(n[c] * np.outer(means[c], means[c]) for c in levels)
    with_score = total[2 + k:2 + 2 * k] - sum(n[c] * means[c] * mean_score[c] for c in levels)
    inverse, open_directions = _invert(within, raw, total[0])
    slopes = inverse @ with_score
    intercepts = {c: mean_score[c] - means[c] @ slopes for c in levels}

    places = cells.sparkSession.createDataFrame(
        [(code, level, float(intercepts[level]), *map(float, means[level])) for code, level in level_of.items()],
        "country_code string, level string, intercept double, " + ", ".join(f"mean{i} double" for i in _SIZE))
    spread = {row[0]: np.array(row[1:]) for row in _residual_sums(cells, places, slopes, reference).collect()}
    scores = _symmetric(sum(spread.values())[2 + k:])

    def result(term: str, level: str, count: float, effect: float, variance: float, known: bool) -> tuple:
        found = (float(effect), float(np.sqrt(max(variance, 0.0)))) if known else (None, None)
        return term, level, *found, int(count)

    variances = np.diag(inverse @ scores @ inverse)
    rows = [result(*TERMS[i], total[2 + i] if i < k - 1 else total[0], slopes[i], variances[i],
                   np.all(np.abs(open_directions[i]) < 1e-6))
            for i in _SIZE if i == k - 1 or total[2 + i]]
    base, base_n = spread[reference], n[reference]
    for level in levels.keys() - {reference}:
        own, apart = spread[level], means[level] - means[reference]
        pull = inverse @ apart
        variance = (own[0] / n[level] ** 2 + base[0] / base_n ** 2 - 2 * own[1] / (n[level] * base_n)
                    + pull @ scores @ pull - 2 * pull @ (own[2:2 + k] / n[level] - base[2:2 + k] / base_n))
        rows.append(result("country", level, n[level], intercepts[level] - intercepts[reference], variance,
                           np.all(np.abs(apart @ open_directions) < 1e-6)))
    return cells.sparkSession.createDataFrame(sorted(rows, key=lambda r: r[:2]), _SCHEMA)


def _symmetric(upper: np.ndarray) -> np.ndarray:
    """The matrix whose upper triangle lists ``upper`` in the order of ``_PRODUCTS``."""
    full = np.zeros((len(TERMS),) * 2)
    for (i, j), value in zip(_PRODUCTS, upper):
        full[i, j] = full[j, i] = value
    return full


def _invert(within: np.ndarray, raw: np.ndarray, n: float) -> tuple[np.ndarray, np.ndarray]:
    """The pseudo-inverse of ``within``, and the directions (columns) that it does not determine."""
    size = np.sqrt(np.diag(raw) / n)
    scale = 1 / np.where(size > 0, size, 1)
    values, vectors = np.linalg.eigh(within / n * np.outer(scale, scale))
    kept, vectors = values > 1e-9, vectors * scale[:, None]
    return (vectors[:, kept] / (values[kept] * n)) @ vectors[:, kept].T, vectors[:, ~kept]


def _residual_sums(cells: DataFrame, places: DataFrame, slopes: np.ndarray, reference: str) -> DataFrame:
    """Per level: sums over works of its squared residual, of its residual times the reference's and times
    each term's score, and its share of the products of the terms' scores."""
    fitted = reduce(lambda a, b: f"{a} + {b}", (f"{float(s)!r}D * ({z})" for s, z in zip(slopes, _SUMS)))
    terms = []
    for i in _SIZE:
        slope = " + ".join(f"{float(slopes[j])!r}D * ({_PRODUCTS[min(i, j), max(i, j)]})" for j in _SIZE)
        terms.append(f"({_SUMS[i]}) * (score - copies * intercept) - copies * ({slope}) - mean{i} * residual")
    # One exchange by work serves both groupings.
    per_level = (cells.repartition("work_id").join(F.broadcast(places), "country_code")
                 .withColumn("residual", F.expr(f"n * score - copies * (n * intercept + {fitted})"))
                 .groupBy("work_id", "level").agg(
                     F.sum("residual").alias("residual"),
                     *(F.sum(F.expr(t)).alias(f"term{i}") for i, t in enumerate(terms))))
    work = Window.partitionBy("work_id")
    whole = per_level.select("*", F.sum(F.when(F.col("level") == reference, F.col("residual")).otherwise(0.0)).over(
        work).alias("base"), *(F.sum(f"term{i}").over(work).alias(f"work{i}") for i in _SIZE))
    return whole.groupBy("level").agg(
        F.expr("sum(residual * residual)"), F.expr("sum(residual * base)"),
        *(F.expr(f"sum(residual * work{i})") for i in _SIZE),
        *(F.expr(f"sum(term{i} * work{j})") for i, j in _PRODUCTS))
