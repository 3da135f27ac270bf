"""Reference SQL definitions of each job's expected output.

Each package has one DuckDB query per job in its `sql` directory. The queries express the business
logic directly and ignore scalability, so they serve as an independent check of the Spark code.
A `$name` placeholder in a query refers to the result of the definition with that name.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def list_definitions() -> list[str]:
    """Return all definition names, including helpers used only by other definitions."""
    return list(_files())


def get_definition_sql(name: str) -> str:
    """Return a definition as a single query that depends only on the five input tables."""
    return expand_definitions(_files()[name].read_text("utf-8"))


def expand_definitions(sql: str) -> str:
    """Replace each `$name` placeholder in `sql` with that definition as a subquery."""
    template = Template(sql)
    subqueries = {
        name: f"(\n{get_definition_sql(name)})" for name in template.get_identifiers()
    }
    return template.substitute(subqueries)
