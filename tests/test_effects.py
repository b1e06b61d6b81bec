"""Country effects equal a least-squares fit over one row per observation."""

import math
import random

import numpy as np
import pytest

from citelens.operators import effects
from citelens.operators.explode import explode_countries
from citelens.operators.metrics import team_stats
from citelens.plans import metric_jobs as M
from citelens.sources.tables import read_authorships

AUTHORSHIPS = "work_id string, author_id string, author_pos string, is_corresponding boolean, countries string"


def fit(authorships, scored, min_works):
    """The same table from a dense design matrix, one row per observation."""
    teams = {r.work_id: r for r in team_stats(authorships).collect()}
    rows = explode_countries(authorships, "author_pos", "is_corresponding").where(
        "author_pos IN ('first', 'middle', 'last') AND is_corresponding IS NOT NULL").join(
        scored.where("norm_cites IS NOT NULL"), "work_id").collect()
    codes = [r.country_code for r in rows]
    reference = min(set(codes), key=lambda c: (-codes.count(c), c))
    level = {c: c if codes.count(c) >= min_works or c == reference else "other" for c in set(codes)}
    names = [("country", c) for c in sorted(set(level.values()) - {reference})] + [
        t for t in effects.TERMS]
    x = np.array([[1.0, *(float(level[r.country_code] == c) for t, c in names if t == "country"),
                   r.author_pos == "middle", r.author_pos == "last", r.is_corresponding,
                   teams[r.work_id].n_countries > 1, math.log(teams[r.work_id].team_size)] for r in rows], float)
    y = np.array([r.norm_cites for r in rows])
    inverse = np.linalg.pinv(x.T @ x, rcond=1e-11, hermitian=True)
    coefficients = inverse @ x.T @ y
    by_work = {}
    for r, row, e in zip(rows, x, y - x @ coefficients):
        by_work[r.work_id] = by_work.get(r.work_id, 0) + row * e
    clusters = np.array(list(by_work.values()))
    errors = np.sqrt(np.diag(inverse @ clusters.T @ clusters @ inverse).clip(0))
    known = np.isclose(inverse @ (x.T @ x), np.eye(len(inverse)), atol=1e-6).all(axis=1)
    counts = [len(y) if t == "ln_team_size" else int(x[:, i].sum()) for i, (t, _) in enumerate(names, 1)]
    return {name: (coefficients[i] if known[i] else None, errors[i] if known[i] else None, counts[i - 1])
            for i, name in enumerate(names, 1) if counts[i - 1]}


def assert_fits(found, expected):
    got = {(r.term, r.level): (r.effect, r.std_error, r.n) for r in found.collect()}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        for a, b in zip(got[key], values):
            assert (a is None) == (b is None) and (a is None or a == pytest.approx(b, rel=1e-6, abs=1e-8)), key


@pytest.mark.parametrize("which, min_works", [("sf001", 50), ("odd", 2)])
def test_whole_tables(spark, request, which, min_works):
    data_dir = request.getfixturevalue(which)
    assert_fits(M.adjusted_country_effects(spark, data_dir, min_works),
                fit(read_authorships(spark, data_dir), M.scored_works(spark, data_dir), min_works))


def made_up(spark, positions, team=lambda rng: rng.randint(1, 6), codes="ABCDE"):
    rng = random.Random(4)
    rows = [(f"w{w}", f"a{i}", rng.choice(positions), rng.random() < 0.3,
             "; ".join(rng.choices(codes, k=rng.randint(0, 3))))
            for w in range(120) for i in range(team(rng))]
    scores = [(f"w{rng.randrange(110)}", rng.random() * 3 if rng.random() < 0.9 else None) for _ in range(160)]
    return (spark.createDataFrame(rows, AUTHORSHIPS),
            spark.createDataFrame(scores, "work_id string, norm_cites double"))


@pytest.mark.parametrize("options", [
    {"positions": ["first", "middle", "last", None]},
    {"positions": ["middle", "last"]},             # nobody is first: the two positions can't be told apart
    {"positions": ["first"], "team": lambda rng: 1},  # every team has the same size
    {"positions": ["first", "last"], "codes": "A"},
])
def test_what_the_data_leave_open_is_null(spark, options):
    authorships, scored = made_up(spark, **options)
    cells = effects.observation_cells(authorships, scored).cache()
    assert_fits(effects.country_effects(cells, 30), fit(authorships, scored, 30))


def test_no_observations(spark):
    authorships, scored = made_up(spark, ["first"])
    found = effects.country_effects(effects.observation_cells(authorships.limit(0), scored))
    assert found.collect() == [] and found.columns == ["term", "level", "effect", "std_error", "n"]
