"""Reference implementations of the queries in plain DuckDB SQL over the same tables.

Tests compare each query's result against the SQL file of the same name. Within a file, ``{name}`` is a
placeholder for the result of ``name.sql``.
"""

import re
from importlib.resources import files


def expand_subqueries(sql: str) -> str:
    """Recursively replace each ``{name}`` placeholder with the contents of ``name.sql`` as a subquery."""
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{load_definition(match[1])})", sql
    )


def load_definition(name: str) -> str:
    """Load ``name.sql`` and expand its placeholders into self-contained SQL."""
    return expand_subqueries(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
