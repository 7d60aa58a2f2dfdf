"""Reference SQL definitions for validating job output with DuckDB on small datasets.

Each `<name>.sql` is stored next to the job of that name and reads the raw tables as views. A `$other` placeholder
expands to `other.sql` as a subquery. The definitions are deliberately naive and share no logic with the Spark code.
"""

from functools import cache
from pathlib import Path
from string import Template

PACKAGE_DIR = Path(__file__).parents[1]


@cache
def definition_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(PACKAGE_DIR.rglob("*.sql"))}


def sql_definition(name: str) -> str:
    """Return the named definition as a self-contained SELECT statement with its dependencies inlined."""
    template = Template(definition_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"(\n{sql_definition(ref)})" for ref in template.get_identifiers()}
    )
