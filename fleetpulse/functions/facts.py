"""Expressions that look up values in a row's nested arrays, avoiding an explode and a join."""

from fleetpulse.functions.text import literal
from fleetpulse.functions.units import kb_to_mb

MAJOR_VERSION = "(shiftright(packed_version, 24) & 255)"
MINOR_VERSION = "(shiftright(packed_version, 16) & 255)"
BUILD = "(packed_version & 65535)"
RAM_MB = kb_to_mb("total_physical_memory_kb")

# Setting names in a capture's config array.
MAX_PARALLELISM = "max degree of parallelism"
MAX_MEMORY = "max server memory (MB)"
MIN_MEMORY = "min server memory (MB)"
REMOTE_ADMIN = "remote admin connections"
LOW_AFFINITY_MASK = "affinity mask"
HIGH_AFFINITY_MASK = "affinity64 mask"


def lookup(array_col: str, key_field: str, key: str, value_field: str) -> str:
    """Return ``value_field`` of the first struct in ``array_col`` whose ``key_field`` equals ``key``, or null."""
    return f"get({array_col}.{value_field}, int(array_position({array_col}.{key_field}, {key})) - 1)"


def only(array_col: str, *fields: str) -> str:
    """Prune an array of structs to ``fields``. Spark reads every field when the array is exploded directly."""
    return f"arrays_zip({', '.join(f'{array_col}.{field}' for field in fields)})"


def configured_value(name: str) -> str:
    """Return a setting's configured value, which may not take effect until a restart."""
    return lookup("config", "name", literal(name), "value")


def running_value(name: str) -> str:
    """Return the value of a setting that is currently in effect on the server."""
    return lookup("config", "name", literal(name), "value_in_use")


def server_property(name: str) -> str:
    """Return a machine or installation property as a string."""
    return lookup("properties", "name", literal(name), "value")


def version_at_least(major: int, build: int) -> str:
    """Check whether the captured server runs the given major version and build, or a later one."""
    return f"({MAJOR_VERSION} > {major} OR ({MAJOR_VERSION} = {major} AND {BUILD} >= {build}))"
