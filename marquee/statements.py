"""DuckDB statements that state what a query returns, kept beside the code
that computes it (``<query>.sql`` in the package folders).  Each reads the
input tables as views named after them.  The tests compare every query with
its statement."""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def statements(root: Path = _ROOT) -> dict[str, str]:
    """Query name -> DuckDB SQL, for every statement under a folder."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(root.rglob("*.sql"))}
