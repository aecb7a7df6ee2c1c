"""Reference implementations of the queries in DuckDB SQL, over views named after the input tables.

These statements favour readability over performance and share no code with the Spark versions,
which are tested against them. In a SQL file, `$name` expands to the statement in `name.sql` or,
for fragments that are not standalone queries, `parts/name.sql`.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    file_names = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load the SQL for a query or fragment, with all references expanded."""
    directory = _SQL_DIR if name in names() else _SQL_DIR / "parts"
    return expand_references((directory / f"{name}.sql").read_text(encoding="utf-8"))


def expand_references(sql: str) -> str:
    """Replace each `$name` in `sql` with the referenced statement, in parentheses."""
    return re.sub(r"\$([a-z]\w*)", lambda match: f"(\n{load_statement(match[1])})", sql)
