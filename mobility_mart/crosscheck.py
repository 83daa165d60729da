"""DuckDB reference queries for validating job output against a second engine.

Each package stores ``sql/<job>.sql`` next to its code. Queries reference raw tables by name. They
can also reference other queries by name, such as the typed tables in ``model/sql``, and call the
macros in ``model/sql/macros``, where ``$1`` is the argument placeholder.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PACKAGE_DIR / "model" / "sql"
# Matches a parenthesized argument containing up to two levels of nested parentheses.
_ARGUMENT_PATTERN = r"\(((?:[^()]|\((?:[^()]|\([^()]*\))*\))*)\)"


def load_sql_statements(*extra_dirs: Path) -> dict[str, str]:
    """Return a self-contained query for each job that has a SQL file, keyed by job name."""
    macros = {file.stem: _read(file) for file in _SHARED_SQL_DIR.glob("macros/*.sql")}
    macro_pattern = re.compile(rf"\b({'|'.join(macros)}){_ARGUMENT_PATTERN}")

    def expand_macro(match: re.Match) -> str:
        return f"({macros[match[1]].replace('$1', match[2])})"

    files = sorted(
        file
        for root in (_PACKAGE_DIR, *extra_dirs)
        for file in root.glob("*/sql/*.sql")
    )
    queries = {
        file.stem: macro_pattern.sub(expand_macro, _read(file)) for file in files
    }
    return {
        file.stem: _build_query_with_ctes(file.stem, queries)
        for file in files
        if file.parent != _SHARED_SQL_DIR
    }


def _read(file: Path) -> str:
    return file.read_text(encoding="utf-8").strip()


def _build_query_with_ctes(name: str, queries: dict[str, str]) -> str:
    deps, pending = {}, [name]
    while pending:
        current = pending.pop()
        table_refs = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", queries[current])
        deps[current] = sorted(queries.keys() & table_refs)
        pending += [dep for dep in deps[current] if dep not in deps]
    ctes = [
        f"{cte} AS (\n{queries[cte]}\n)"
        for cte in TopologicalSorter(deps).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
