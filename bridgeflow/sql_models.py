"""DuckDB reference models that the tests compare query results against.

Each `sql/<name>.sql` next to a query module is a single SELECT over the input tables. A model may
depend on other models, declared on its first line as `-- uses: name, name`. To evaluate another
model with a dependency overridden, it defines that CTE itself and embeds `{name given dependency}`.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"
_MODEL_REFERENCE_PATTERN = re.compile(r"\{(\w+) given (\w+)\}")


def render_query_sql(name: str, given: str | None = None) -> str | None:
    """Render the reference SQL for the query `name`, or return None if it has no SQL equivalent."""
    if name not in _files():
        return None
    ctes = ",\n".join(
        f"{model} AS (\n{_files()[model]})" for model in (*_uses(name, given), name)
    )
    statement = f"WITH {ctes}\nSELECT * FROM {name}"
    return _MODEL_REFERENCE_PATTERN.sub(
        lambda match: f"({render_query_sql(*match.groups())})", statement
    )


@cache
def _files() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text("utf-8") for path in paths}


def _uses(name: str, given: str | None) -> list[str]:
    """Return the transitive dependencies of `name` in topological order, skipping `given`."""
    first_line = _files()[name].partition("\n")[0]
    declared_deps = re.findall(r"\w+", first_line.partition(_USES_DIRECTIVE)[2])
    direct_deps = [dep for dep in declared_deps if dep != given]
    return list(
        dict.fromkeys(
            model for dep in direct_deps for model in (*_uses(dep, given), dep)
        )
    )
