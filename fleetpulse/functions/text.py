"""Expressions for parsing and cleaning text. Unparseable input yields null instead of an error."""

from collections.abc import Iterable, Mapping


def literal(value: str | float) -> str:
    """Format ``value`` as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)


def is_in(value: str, choices: Iterable[str | int]) -> str:
    """Check whether ``value`` is one of the literal ``choices``."""
    return f"{value} IN ({', '.join(map(literal, choices))})"


def translate(code: str, labels: Mapping, default: str = "NULL") -> str:
    """Map ``code`` to its label, falling back to the ``default`` expression for unmapped codes."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(label)}" for key, label in labels.items()
    )
    return f"CASE {code} {branches} ELSE {default} END"


def null_if_blank(text: str) -> str:
    """Return ``text`` untrimmed, or null if it is empty or only whitespace."""
    return rf"IF({text} RLIKE r'\S', {text}, NULL)"


def to_integer(text: str) -> str:
    """Cast ``text`` to BIGINT, or null if the cast fails."""
    return f"try_cast({text} AS BIGINT)"


def first_word(text: str) -> str:
    """Extract the first run of non-whitespace characters."""
    return rf"regexp_substr({text}, r'\S+')"


def extract_group(text: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group from the first regex match, or null if it is unmatched or empty."""
    return f"nullif(regexp_extract({text}, {literal(pattern)}, {group}), '')"


def handle(text: str) -> str:
    """Normalise a binary handle to the format used in the tables: lowercase hex without ``0x``."""
    return extract_group(f"lower({text})", r"(?:0x)?+(\S*)")


def sanitize_control_chars(text: str) -> str:
    """Remove NUL and replace other control characters, except tabs and line breaks, with ``?``."""
    return rf"regexp_replace(replace({text}, chr(0)), r'[\x01-\x08\x0B\x0C\x0E-\x1F]', '?')"


def sanitize_xml_text(text: str) -> str:
    """Apply ``sanitize_control_chars`` and replace U+FFFE and U+FFFF, which XML also forbids, with ``?``."""
    return rf"regexp_replace({sanitize_control_chars(text)}, r'[\uFFFE\uFFFF]', '?')"
