"""Reference DuckDB SQL for each query's expected result, over views named after the input tables.

The statements are stored next to the queries, in `sql/<query name>.sql`. They implement the
definitions directly, regardless of performance, and validate the Spark plans on small datasets. An
`-- include <name>` line expands to the common table expressions in `operators/sql/<name>.sql`.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"-- include (?P<name>\w+)\n(?P<select>\s*SELECT)?")


def _expand_includes(sql: str) -> str:
    def resolve_include(match: re.Match) -> str:
        include_path = files("chatwarden.operators") / "sql" / f"{match['name']}.sql"
        ctes = _expand_includes(include_path.read_text("utf-8"))
        # Every shared CTE has a trailing comma, which must be stripped before the final SELECT.
        return ctes.rstrip(",\n") + "\nSELECT" if match["select"] else ctes

    return _INCLUDE_PATTERN.sub(resolve_include, sql)


def load_expected_sql() -> dict[str, str]:
    """Load the reference SQL for every query with an exact result, keyed by query name."""
    return {
        sql_file.name.removesuffix(".sql"): _expand_includes(
            sql_file.read_text("utf-8")
        )
        for package in ("chatwarden.plans", "chatwarden.streaming")
        for sql_file in (files(package) / "sql").iterdir()
    }
