"""The `.sql` files that state, in DuckDB's dialect, what a query must return.

They lie in the `sql` folder beside each query's code, and are written independently of it, for
clarity and not for speed. The tests compare the queries with them. In a file, `{{name}}` stands
for the result of the file `name.sql`.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> list[str]:
    return sorted(_SQL_FILES)


def sql(name: str) -> str:
    """One self-contained statement over the input tables."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda included: f"(\n{sql(included[1])})",
        _SQL_FILES[name].read_text("utf-8"),
    )
