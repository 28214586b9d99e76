"""DuckDB statements that state what several jobs return, used to test them.

Each ``<job>.sql`` computes the same rows as the job of that name, written
independently as plain SQL over the export root's tables registered as views
under their own names (``feed_files``, ``order_log_rows``, ...).  The shared
staging rules live in ``staged_lines.sql`` and are spliced in where a
statement says ``@staged_lines@``.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
FRAGMENTS = ("staged_lines", "observed_dates")


def statement(name: str) -> str:
    """The full SQL statement for the job ``name``."""
    text = (HERE / f"{name}.sql").read_text()
    for frag in FRAGMENTS:
        marker = f"@{frag}@"
        if marker in text:
            body = "\n".join(line for line in (HERE / f"{frag}.sql").read_text().splitlines()
                             if not line.startswith("--"))
            text = text.replace(marker, body)
    return text


def available() -> list[str]:
    """Jobs that have a statement."""
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem not in FRAGMENTS)
