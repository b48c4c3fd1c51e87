"""Independent DuckDB SQL implementations that define the expected results of the built-in queries."""

from __future__ import annotations

import re
from importlib.resources import files


def load_expected_sql(name: str) -> str:
    """Load ``sql/<name>.sql``, recursively replacing each ``{{other}}`` placeholder with that file as a subquery."""
    template = (
        files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{\{([\w/]+)\}\}",
        lambda match: f"(\n{load_expected_sql(match[1])})",
        template,
    )


def list_queries_with_sql() -> list[str]:
    """Return the sorted names of the queries that have an exact SQL equivalent."""
    entries = files(__package__).joinpath("sql").iterdir()
    return sorted(
        entry.name.removesuffix(".sql") for entry in entries if entry.is_file()
    )
