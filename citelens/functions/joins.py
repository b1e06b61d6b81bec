"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                   exact_keys: Sequence[str] = ()) -> DataFrame:
    """Equi-join on ``keys`` where null matches null (``<=>``) and on ``exact_keys`` with
    plain equality.  Returns the key columns once (from the left), then the other columns of
    the left and of the right side.  Both sides are aliased, so either may derive from the
    other."""
    keys = list(keys)
    exact = list(exact_keys)
    lft, rgt = left.alias("_l"), right.alias("_r")
    cond = " AND ".join([f"_l.{_q(k)} <=> _r.{_q(k)}" for k in keys]
                        + [f"_l.{_q(k)} = _r.{_q(k)}" for k in exact])
    on = keys + exact
    joined = lft.join(rgt, F.expr(cond), how)
    left_cols, right_cols = left.columns, right.columns
    return joined.selectExpr(
        *[f"_l.{_q(c)} AS {_q(c)}" for c in left_cols if c in on],
        *[f"_l.{_q(c)} AS {_q(c)}" for c in left_cols if c not in on],
        *[f"_r.{_q(c)} AS {_q(c)}" for c in right_cols if c not in on])


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
