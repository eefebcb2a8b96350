"""DuckDB SQL equivalents of the jobs, run against the ingested tables to cross-check results on small datasets.

The files live in the ``sql`` directories next to the jobs and are named after what they compute. A ``{{name}}``
placeholder expands to the statement in the file of that name.
"""

import re
from pathlib import Path


def statement(name: str) -> str:
    """Load the SQL statement ``name``, recursively expanding its placeholders into subqueries."""
    (sql_file,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{statement(match[1])})",
        sql_file.read_text(encoding="utf-8"),
    )
