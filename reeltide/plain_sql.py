"""Reference DuckDB SQL for the Spark queries, written for clarity rather than scale.

Each package keeps its statements in its ``sql`` folder, and the tests compare the Spark results
against them. A ``${name}`` placeholder expands to the statement of that name, as a subquery.
"""

import re
from pathlib import Path


def plain_sql(name: str) -> str:
    """Load statement ``name`` and expand its placeholders. The SQL expects input tables as views."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    statement = path.read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{plain_sql(match[1])})", statement)
