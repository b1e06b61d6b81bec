"""Reference SQL that states what a job returns, for checking jobs against a second engine.

Each ``sql/<name>.sql`` file is plain SQL over the tables ``works``, ``authorships``,
``raw_works`` and ``landed_files`` registered as views.  ``{{scored_works}}`` stands for the
mean-normalised works query (``{{scored_by_median}}`` and ``{{scored_by_winsor_mean}}`` for the others), ``{{scored_recent}}`` for the same over works from 2018 on, and
``{{exploded_countries}}`` for one row per authorship and country code.
"""

from __future__ import annotations

from importlib import resources

_SNIPPETS = {"exploded_countries": "explode_countries", "scored_works": "scored_works", "scored_recent": "scored_recent_works",
             "scored_by_median": "normalize_median", "scored_by_winsor_mean": "normalize_winsor_mean"}
_ONLY_SNIPPETS = {"scored_works", "scored_recent_works"}


def _read(name: str) -> str:
    return resources.files("citelens.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")


def available() -> list[str]:
    folder = resources.files("citelens.plans").joinpath("sql")
    names = [p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n not in _ONLY_SNIPPETS)


def load(name: str) -> str:
    """The SQL text for ``name`` with shared snippets expanded."""
    sql = _read(name)
    for marker, snippet in _SNIPPETS.items():
        token = "{{" + marker + "}}"
        if token in sql:
            sql = sql.replace(token, "(" + _read(snippet).strip().rstrip(";") + ")")
    return sql
