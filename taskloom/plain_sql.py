"""Reference implementations of the jobs, as plain DuckDB SQL over the input tables.

The statements live in `sql` directories next to the jobs. They favor readability over scalability,
and the tests compare each job's output with its reference query. A `{{name}}` placeholder expands
to the contents of `name.sql`.
"""

import re
from importlib.resources import files

_STATEMENT_PATHS = {
    path.name.removesuffix(".sql"): path
    for folder in ("plans/sql", "plans/sql/shared", "streaming/sql")
    for path in files("taskloom").joinpath(folder).iterdir()
    if path.name.endswith(".sql")
}


def has_plain_sql(name: str) -> bool:
    return name in _STATEMENT_PATHS


def load_plain_sql(name: str) -> str:
    """Load the named SQL statement, expanding its placeholders recursively."""
    template = _STATEMENT_PATHS[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"\n{load_plain_sql(match[1])}", template
    )
