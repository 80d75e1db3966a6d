"""Reference implementations of the reports in DuckDB SQL.

The queries live in the ``sql`` directories next to the reports. They favour clarity over scalability, share no code
with the Spark jobs, and are used to validate those jobs on data that fits on one machine. A query references landed
tables by name and can declare dependencies on other queries with lines of the form ``-- uses: a, b``.
"""

from functools import cache
from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("plans", "streaming")
        for file in files(f"fleetpulse.{package}").joinpath("sql").iterdir()
        if file.name.endswith(".sql")
    }


def names() -> set[str]:
    """Return the names of all reports and shared steps that have a reference query."""
    return set(_load_sql_files())


def _resolve_dependencies(name: str) -> list[str]:
    declarations = [
        line.removeprefix(_DEPENDENCY_PREFIX)
        for line in _load_sql_files()[name].splitlines()
        if line.startswith(_DEPENDENCY_PREFIX)
    ]
    dependencies = [
        dep.strip() for declaration in declarations for dep in declaration.split(",")
    ]
    return [
        *(step for dep in dependencies for step in _resolve_dependencies(dep)),
        name,
    ]


def statement(name: str) -> str:
    """Build a self-contained query for ``name``, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{step} AS (\n{_load_sql_files()[step]})"
        for step in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
