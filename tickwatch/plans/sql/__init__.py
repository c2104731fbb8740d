"""Reference SQL for the reports, run by DuckDB over the same tables as tests.

Each ``<report>.sql`` file states what one report returns, independently of the
Spark plan (bars, for instance, as three aggregates and two inner joins rather
than one conditional aggregation).  Shared definitions live in
``fragments/<name>.sql`` and are written into a query where it says
``@name@``.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
FRAGMENT = re.compile(r"@([a-z0-9_]+)@")


def _fragment(match: re.Match) -> str:
    return (HERE / "fragments" / f"{match.group(1)}.sql").read_text().strip()


def load(name: str) -> str:
    """Full SQL text of one report, with its shared definitions written in."""
    text = (HERE / f"{name}.sql").read_text()
    while FRAGMENT.search(text):
        text = FRAGMENT.sub(_fragment, text)
    return text.strip().rstrip(";")


def names() -> list[str]:
    """Every report that has reference SQL."""
    return sorted(p.stem for p in HERE.glob("*.sql"))
