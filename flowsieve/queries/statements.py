"""What the queries compute, stated a second time in plain DuckDB SQL, to test them against.

Each statement is a file in `sql/`. It reads the input tables as views under their own names, and
`{{name}}` stands for the result of another statement.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def has_statement(name: str) -> bool:
    """Whether SQL can state the result of a query."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """The SQL for a query, with the statements that it builds on filled in."""
    return expand_includes((_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8"))


def expand_includes(text: str) -> str:
    """SQL with each `{{name}}` replaced by that statement."""
    return _INCLUDE_PATTERN.sub(
        lambda include: f"(\n{load_statement(include[1])})", text
    )
