"""Reference SQL of the report's queries, for checking the engine with DuckDB.

Each query has its own ``sql/<name>.sql`` file, written independently of the
Spark code: time rules piecewise as text comparisons, no weighting of repeated
rows. Parameters such as ``$as_of`` are filled in with :func:`reference_sql`;
a placeholder naming another query (``$flash_report_item``) is replaced by that
query's SQL as a subquery. The SQL runs over views named after the source tables.
"""

from __future__ import annotations

from importlib import resources
from string import Template


def reference_sql(name: str, **params) -> str:
    """The reference SQL of query ``name`` with its ``$`` parameters filled in."""
    text = resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
    template = Template(text)
    values = {k: str(v) for k, v in params.items()}
    for ident in template.get_identifiers():
        if ident not in values and ident in available():
            values[ident] = f"({reference_sql(ident, **params)})"
    return template.substitute(**values)


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
