"""DuckDB reference queries that define each job's expected output independently of Spark.

A job's query is the ``.sql`` file of the same name next to its module. Logic used by several queries is defined
as macros in the ``shared`` directory: ``@name`` expands to the contents of ``shared/name.sql``, and ``@name{x}``
also substitutes ``x`` for ``$1``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

SHARED_SQL_DIR = Path(__file__).parent / "shared"

_MACRO_PATTERN = re.compile(r"@(\w+)\b(?:\{([^{}@]*)\}|(?!\{))")


def _shared_text(use: re.Match) -> str:
    lines = (SHARED_SQL_DIR / f"{use[1]}.sql").read_text(encoding="utf-8").splitlines()
    return "\n".join(line for line in lines if not line.startswith("--")).replace(
        "$1", use[2] or ""
    )


def expand_macros(statement: str) -> str:
    """Expand all macros in ``statement``, including nested ones."""
    substitution_count = 1
    while substitution_count:
        statement, substitution_count = _MACRO_PATTERN.subn(_shared_text, statement)
    return statement


def statement_for(job: Callable) -> str | None:
    """Return the expanded reference query for ``job``, or None if it has none.

    The query reads from views named after the input tables.
    """
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return expand_macros(path.read_text(encoding="utf-8")) if path.exists() else None
