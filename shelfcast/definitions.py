"""Reference definitions of the reports in plain DuckDB SQL over the landing tables.

Each ``<name>.sql`` file is stored next to the report's Spark implementation. It specifies the expected
result without regard to scalability, and the tests compare the Spark job's output against it.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_sql_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(path.stem for path in _PACKAGE_DIR.rglob("*.sql"))


def load_sql_definition(name: str) -> str:
    """Load a SQL definition by name, recursively expanding ``${other}`` references to other definitions."""
    [path] = _PACKAGE_DIR.rglob(f"{name}.sql")
    return re.sub(
        r"\$\{(\w+)}",
        lambda match: load_sql_definition(match[1]),
        path.read_text(encoding="utf-8"),
    )
