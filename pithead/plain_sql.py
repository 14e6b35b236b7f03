"""Load reference SQL implementations of the queries, written in DuckDB's dialect.

Each package keeps them in its `sql` folder. They favour clarity over scalability, so they serve as both
documentation and an independent correctness check. `{{name}}` includes another statement as a subquery.
"""

import re
from pathlib import Path


def load_sql(name: str) -> str:
    """Load the statement in `<package>/sql/<name>.sql` and recursively expand its includes."""
    matches = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(matches) != 1:
        raise LookupError(f"Expected one statement named {name}, found {len(matches)}")
    return expand_includes(matches[0].read_text(encoding="utf-8"))


def expand_includes(statement: str) -> str:
    """Replace each `{{name}}` placeholder with the named statement, wrapped in parentheses."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", statement
    )
