"""Timestamp arithmetic in UTC, independent of the session time zone."""

from fleetpulse.functions.text import literal

SECOND = 1
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_TIMEZONE_PATTERN = r"(Z|[+-]\d\d(?::?\d\d)?)"
_STANDARD_ISO_PATTERN = literal(
    rf"^\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?{_TIMEZONE_PATTERN}$"
)
_LENIENT_ISO_PATTERN = literal(
    rf"^\s*(\d{{4}})-?(\d\d)-?(\d\d)T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?{_TIMEZONE_PATTERN}?\s*$"
)


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO 8601 calendar date and time, assuming UTC if no zone is given. Any other text yields null.

    Separators are optional, the time may end at the hour or minute, and a comma may precede the fractional seconds.
    """
    normalized = (
        rf"regexp_replace({text}, {_LENIENT_ISO_PATTERN}, r'$1-$2-$3T$4:$5:$6.$7\0')"
    )
    zone = (
        f"coalesce(nullif(regexp_extract({text}, {_LENIENT_ISO_PATTERN}, 8), ''), 'Z')"
    )
    return f"""try_cast(CASE WHEN {text} RLIKE {_STANDARD_ISO_PATTERN} THEN {text} WHEN {text} RLIKE {_LENIENT_ISO_PATTERN}
        THEN replace(replace({normalized}, '::', ':00:'), ':.', ':00.') || {zone} END AS TIMESTAMP)"""


def period_index(time: str, period_seconds: int) -> str:
    """Return the index, counted from the epoch, of the fixed-length period containing ``time``."""
    return f"floor(unix_seconds({time}) / {period_seconds})"


def period_start(time: str, period_seconds: int) -> str:
    """Truncate ``time`` to the start of its epoch-aligned period."""
    return f"timestamp_seconds({period_index(time, period_seconds)} * {period_seconds})"


def utc_date(time: str) -> str:
    """Return the UTC calendar date of ``time``."""
    return f"date_from_unix_date(int({period_index(time, DAY)}))"


def boundaries_crossed(start: str, end: str, period_seconds: int) -> str:
    """Count the period boundaries between two timestamps. For example, 00:59 to 01:01 crosses one hour boundary."""
    return (
        f"({period_index(end, period_seconds)} - {period_index(start, period_seconds)})"
    )


def millis_between(start: str, end: str) -> str:
    """Return the milliseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return f"(unix_millis({end}) - unix_millis({start}))"


def add_millis(time: str, millis: str) -> str:
    """Add ``millis`` milliseconds to ``time``."""
    return f"timestamp_millis(unix_millis({time}) + ({millis}))"


def elapsed_ms(start: str) -> str:
    """Return the milliseconds from ``start`` to the capture, clamped at 0 because views are not read simultaneously."""
    return f"greatest({millis_between(start, 'captured_at')}, 0)"


def ticks_to_timestamp(ticks: str) -> str:
    """Convert the machine's millisecond tick count to a timestamp, using the capture's ``ms_ticks`` as reference."""
    return add_millis("captured_at", f"{ticks} - ms_ticks")
