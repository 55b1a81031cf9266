"""Reference SQL that defines each query's expected result, for documentation and testing. No job runs it.

``sql/<module>/<query>.sql`` uses the DuckDB dialect, references source tables by name, and favours clarity over
performance. The other files there define intermediate results. In any of these files, ``{{ name }}`` includes
the named statement as a subquery.
"""

import re
from pathlib import Path

STATEMENT_FILES = {
    path.stem: path for path in Path(__file__).with_name("sql").glob("*/*.sql")
}


def load_statement(name: str) -> str:
    """Load a SQL statement by name and expand its includes."""
    return expand_sql_includes(STATEMENT_FILES[name].read_text(encoding="utf-8"))


def expand_sql_includes(sql: str) -> str:
    """Replace each ``{{ name }}`` placeholder with the named statement in parentheses."""
    return re.sub(
        r"\{\{ (\w+) \}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
