"""DuckDB reference queries that specify the expected output of the jobs.

``sql/NAME.sql`` specifies the job of that name, favouring clarity over speed, and the tests compare the job's output
against it. The files may use the relations in ``sql/_relations.sql`` and write terms as ``{prefix:name}``.
"""

import re
from importlib import resources

from triplemill.namespaces import EXAMPLE_PREFIXES, expand

_SQL_DIR = resources.files("triplemill.plans") / "sql"


def specified_jobs() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if not file.name.startswith("_")
    )


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def with_relations(query: str) -> str:
    """Make a query self-contained by prepending the shared relations as CTEs and expanding prefixed names."""
    sql = f"WITH RECURSIVE\n{_read_sql('_relations')}\nSELECT * FROM (\n{query})"
    return re.sub(
        r"\{([A-Za-z]+:\w+)\}",
        lambda match: f"'{expand(match[1], EXAMPLE_PREFIXES)}'",
        sql,
    )


def specification(job_name: str) -> str:
    """Return the job's reference query, which expects each input table to be registered under its own name."""
    return with_relations(_read_sql(job_name))
