"""DuckDB reference queries for the plans, used to verify the Spark jobs independently.

Statements reference input tables by name. `{{name}}` expands to another statement as a subquery.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)}}")


def has_statement(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load `sql/<name>.sql` and recursively expand its placeholders."""
    template = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: f"(\n{load_statement(match.group(1))})", template
    )
