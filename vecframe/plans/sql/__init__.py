"""Expected-result SQL (DuckDB dialect) stating what some named jobs return.

Each ``<name>.sql`` file computes the result of the job of the same name over
the input tables registered as views under their table names. Tests compare
the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    files = resources.files(__package__)
    return {
        f.name[: -len(".sql")]: f.read_text()
        for f in sorted(files.iterdir(), key=lambda p: p.name)
        if f.name.endswith(".sql")
    }
