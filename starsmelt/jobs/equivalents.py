"""DuckDB reference queries equivalent to the jobs, written for clarity rather than scalability.

``sql/<job>.sql`` reads the source tables through views with the same names. It may also reference another job's
query, or an intermediate result in ``sql/shared``, by file name. A ``-- with A as B`` directive substitutes
A for B in the query and all of its dependencies.
"""

import re
from functools import cache
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(FROM|JOIN) (\w+)")
_SUBSTITUTION_PATTERN = re.compile(r"^-- with (\w+) as (\w+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    sql_files = [
        entry
        for folder in (_SQL_DIR, _SQL_DIR / "shared")
        for entry in folder.iterdir()
        if entry.is_file()
    ]
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sql_files
    }


def has_sql(name: str) -> bool:
    """Check whether the job has a SQL equivalent. Estimates, models, samples and logged timings have none."""
    return name in _load_statements()


def _add_cte(
    name: str, substitutions: dict[str, str], prefix: str, ctes: dict[str, str]
) -> str:
    """Add the query to ``ctes`` after its dependencies, and return the name to reference it by.

    Queries that inherit substitutions get separate CTEs, with ``prefix`` prepended to their names.
    """
    if name in substitutions or not has_sql(name):
        return substitutions.get(name, name)
    sql = _load_statements()[name]
    cte_name = prefix + name
    for replacement, original in _SUBSTITUTION_PATTERN.findall(sql):
        substitutions = substitutions | {original: _add_cte(replacement, {}, "", ctes)}
        prefix = f"{name}__"
    ctes[cte_name] = _TABLE_REFERENCE_PATTERN.sub(
        lambda match: f"{match[1]} {_add_cte(match[2], substitutions, prefix, ctes)}",
        sql,
    )
    return cte_name


def build_equivalent_sql(name: str) -> str:
    """Build a self-contained query for the job, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _add_cte(name, {}, "", ctes)
    main_query = ctes.pop(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return (
        f"WITH {cte_definitions}\nSELECT * FROM (\n{main_query})"
        if cte_definitions
        else main_query
    )
