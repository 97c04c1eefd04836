"""DuckDB SQL equivalents of the queries, stored in each package's `sql` folder.

They document each result and let the tests check the Spark jobs against a second engine.
"""

from __future__ import annotations

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def expand_sql_references(statement: str) -> str:
    """Replace every `${name}` with the statement of that name, as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", statement)


def load_sql(name: str) -> str:
    """Load `<name>.sql` and expand its references. The statement expects views named after the source tables."""
    return expand_sql_references(_FILES[name].read_text(encoding="utf-8"))


def has_sql(name: str) -> bool:
    return name in _FILES
