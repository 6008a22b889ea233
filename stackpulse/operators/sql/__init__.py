"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file is named for the query it states and reads the tables as views
named questions, answers, tags and lexicon.  The tests compare the Spark
jobs with these statements.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every statement in this folder."""
    folder = resources.files(__name__)
    return {entry.name[:-4]: entry.read_text() for entry in folder.iterdir() if entry.name.endswith(".sql")}
