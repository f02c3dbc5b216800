"""Reference implementations of the jobs in DuckDB SQL. The tests compare each job's output with its reference query.

The queries favour simplicity (cross joins, whole-partition windows) over performance, and read
the tables through views of the same names. `{{name}}` includes the contents of `name.sql`, and
`{{name argument}}` also substitutes the argument for `$value`.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def exists(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").exists()


def load(name: str) -> str:
    """Load the named query and recursively expand its includes into one self-contained statement."""
    (path,) = _SQL_DIR.rglob(f"{name}.sql")
    return re.sub(
        r"\{\{(\w+) ?(.*?)\}\}", _expand_include, path.read_text(encoding="utf-8")
    ).strip()


def _expand_include(mention: re.Match) -> str:
    return f"({load(mention[1]).replace('$value', f'({mention[2]})')})"
