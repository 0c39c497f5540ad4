"""Reference DuckDB SQL definitions that the tests validate job outputs against.

Each definition is a `sql/NAME.sql` file next to the job's code. It reads the input tables by name,
assumes the defaults in `campaign`, and may select from other definitions by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def definitions() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def build_definition_sql(name: str) -> str:
    """Build a self-contained query for a definition, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{definitions()[cte]})" for cte in _resolve_dependencies(name)
    )
    return f"WITH RECURSIVE {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", definitions()[name])
    direct_deps = [source for source in sources if source in definitions()]
    all_deps = [dep for source in direct_deps for dep in _resolve_dependencies(source)]
    return [*dict.fromkeys(all_deps), name]
