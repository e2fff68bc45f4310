"""Reference SQL implementations of the jobs, in the DuckDB dialect.

Each ``.sql`` file is stored next to the job it describes and reads the input tables by name. The
statements favour clarity over speed; the tests compare job output against them. A ``${name}`` placeholder
expands to the statement with that name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_find_sql_files())


def load_statement(name: str) -> str:
    """Load a SQL statement by name, recursively inlining its dependencies as subqueries."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)
