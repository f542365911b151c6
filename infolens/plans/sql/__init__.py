"""DuckDB SQL stating what some jobs return, over the same tables as views.

Each ``<job>.sql`` file computes the job's result from the base columns with
DuckDB's own regex, JSON and list functions, so a mistake in the Spark
expressions cannot cancel itself out. Jobs whose result is approximate or
depends on character-level edit distance have no file.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """``{job name: SQL text}`` for every SQL file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
