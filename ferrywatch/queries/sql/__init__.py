"""Independent reference implementations of the queries in plain DuckDB SQL.

The SQL favours readability over scalability. A file may select from another by name, and those
dependencies are included as common table expressions (CTEs).
"""

import re
from functools import cache
from importlib.resources import files

# CTEs shared by several statements that are not standalone queries.
SHARED_CTES = {
    "current_lines",
    "dated_events",
    "flagged_site_days",
    "frozen_baselines",
    "landed_lines",
    "site_day_volumes",
    "source_keys",
    "volume_expectations",
}

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_SUBQUERY_PATTERN = re.compile(r"\{(\w+)\}")


@cache
def _load_sql_files() -> dict[str, str]:
    entries = [
        entry for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    ]
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in entries
    }


def _expand_sql_template(name: str) -> str:
    """Return a file's SQL with each ``{query_name}`` inlined in full, so it can run over substituted tables."""
    return _SUBQUERY_PATTERN.sub(
        lambda match: (
            build_statement(match[1]) if match[1] in _load_sql_files() else match[0]
        ),
        _load_sql_files()[name],
    )


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = [
        table
        for table in _TABLE_REFERENCE_PATTERN.findall(_load_sql_files()[name])
        if table in _load_sql_files()
    ]
    return list(
        dict.fromkeys(
            [
                cte_name
                for table in dependencies
                for cte_name in _resolve_dependencies(table)
            ]
            + [name]
        )
    )


def build_statement(name: str) -> str:
    """Build the complete SQL for one query, reading from views named after the source tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_expand_sql_template(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def build_all_statements() -> dict[str, str]:
    """Build the complete SQL for every query that has a SQL implementation, keyed by query name."""
    return {
        name: build_statement(name)
        for name in sorted(_load_sql_files())
        if name not in SHARED_CTES
    }
