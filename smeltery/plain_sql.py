"""Reference DuckDB SQL for the queries, used to verify Spark's results independently.

Each package stores its statements as `sql/<name>.sql`. A statement reads the extracts by table
name and references another statement as `$name`. References are inlined as subqueries, so an
enclosing WITH clause can override the extracts they read.
"""

from functools import cache
from pathlib import Path
from string import Template


def names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_files())


@cache
def statement(name: str) -> str:
    """Return the named statement with its dependencies recursively inlined."""
    template = Template(_files()[name].read_text(encoding="utf-8").strip())
    subqueries = {ref: f"(\n{statement(ref)}\n)" for ref in template.get_identifiers()}
    return template.substitute(subqueries)


@cache
def _files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}
