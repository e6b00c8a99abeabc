"""DuckDB reference SQL for queries whose result SQL can state, kept beside each operator.

Each ``<query>.sql`` file in :mod:`matchday.operators` may start from the shared
``match_set.sql`` definitions (current state per fixture, the played match set
and its team-side view) through the ``{match_set}`` placeholder. The SQL runs
over the raw tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent / "operators"
_SHARED = {"match_set"}


def load(name: str) -> str:
    """The complete SQL text of query ``name``."""
    text = (_DIR / f"{name}.sql").read_text()
    return text.replace("{match_set}", (_DIR / "match_set.sql").read_text().strip())


def all_queries() -> dict[str, str]:
    """Every query that has reference SQL, by query name."""
    return {p.stem: load(p.stem) for p in sorted(_DIR.glob("*.sql")) if p.stem not in _SHARED}
