"""Reference SQL beside the reports: one ``<name>.sql`` file per report that has one.

Each file is standard SQL over views named after the input tables
(``corpus_lines``, ``corpus_entries``, ``access_log``, ``stage_lines``,
``documents``). It states what the report returns without sharing its Spark code,
and the tests compare both on small tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """Text of ``<name>.sql`` in this package, or None when the report has none."""
    path = resources.files(__package__) / f"{name}.sql"
    return path.read_text() if path.is_file() else None


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
