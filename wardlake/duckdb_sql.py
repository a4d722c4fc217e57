"""DuckDB reference queries that the tests compare with the Spark jobs' results.

Each query is a ``.sql`` file named after its job and stored next to it. It assumes the job's default
parameters, reads the raw tables as views and favours obvious correctness over performance.
A ``${other}`` placeholder expands to another reference query.
"""

from pathlib import Path
from string import Template

STATEMENT_PATHS = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def render_statement(name: str) -> str:
    """Return the named SQL statement with the statements it references inlined as subqueries."""
    template = Template(STATEMENT_PATHS[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"(\n{render_statement(ref)})" for ref in template.get_identifiers()}
    )
