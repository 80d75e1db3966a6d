"""Size conversions and integer arithmetic. Values truncate toward zero unless a report specifies otherwise."""

KB_PER_PAGE = 8
KB_PER_MB = 1024
BYTES_PER_MB = 1024 * 1024


def pages_to_mb(pages: str) -> str:
    """Convert a page count to whole megabytes."""
    return f"(({pages}) * {KB_PER_PAGE} div {KB_PER_MB})"


def kb_to_mb(kilobytes: str) -> str:
    """Convert kilobytes to whole megabytes."""
    return f"(({kilobytes}) div {KB_PER_MB})"


def bytes_to_mb(size_bytes: str) -> str:
    """Convert bytes to whole megabytes."""
    return f"(({size_bytes}) div {BYTES_PER_MB})"


def safe_int_divide(dividend: str, divisor: str) -> str:
    """Divide with truncation, returning null if the divisor is 0."""
    return f"(({dividend}) div nullif({divisor}, 0))"


def truncated_mean(value: str) -> str:
    """Aggregate the non-null values to their truncated mean, or null if there are none."""
    return safe_int_divide(f"sum({value})", f"count({value})")


def total(*values: str) -> str:
    """Sum ``values`` within a row, treating nulls as 0."""
    return "(" + " + ".join(f"coalesce({value}, 0)" for value in values) + ")"
