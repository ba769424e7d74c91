"""Plain SQL definitions of the ready-made queries.

Beside a package's ``queries.py``, ``sql/<query>.sql`` states in DuckDB's dialect what the query returns, without
any regard for scale. The tests compare each query with its definition. A first line such as ``-- uses: load_cases``
names other definitions that it reads as tables, and ``a AS b`` in that list lets ``a`` stand in for ``b``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_USES_PREFIX = "-- uses:"


def get_sql_definition(query: Callable) -> str | None:
    """The definition of a query as one self-contained statement, or None if it has none."""
    file = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not file.exists():
        return None
    known = {
        path.stem: path
        for path in (
            *Path(__file__).parent.glob("*/sql/*.sql"),
            *file.parent.glob("*.sql"),
        )
    }
    bodies: dict[str, str] = {}

    def add(name: str, alias: str) -> None:
        if alias in bodies:
            return
        text = known[name].read_text(encoding="utf-8")
        if text.startswith(_USES_PREFIX):
            uses, _, text = text.removeprefix(_USES_PREFIX).partition("\n")
            for words in map(str.split, uses.split(",")):
                add(words[0], words[-1])
        bodies[alias] = text

    add(file.stem, file.stem)
    tables = ",\n".join(f"{name} AS (\n{body})" for name, body in bodies.items())
    return f"WITH {tables}\nSELECT * FROM {file.stem}"
