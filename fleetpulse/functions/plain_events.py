"""Regex fast path that skips the XML parser for events in the plain layout, which servers almost always emit.

The plain layout is a strict subset of well-formed XML: a flat list of named fields with fixed attributes and the
common entities. In this layout ``>`` only ever closes a tag, so a regex matches a field exactly where a parser would,
and only the fields a query uses are extracted. The patterns run on Arrow batches because Arrow's automaton-based
regex engine is several times faster here than either Spark's XML parser or its regex functions.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

# Entities allowed in the plain layout. The ampersand must come last to avoid double unescaping.
_XML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&apos;": "'",
    "&#x0D;": "\r",
    "&amp;": "&",
}

_TEXT = rf"(?:[^<>&\x00-\x08\x0B-\x1F\x{{FFFE}}\x{{FFFF}}]|{'|'.join(_XML_ENTITIES)})*"
_WHITESPACE = r"[ \t\r\n]*"
_PACKAGE = r'(?: package="\w+")?'
_VALUE_PREFIX = (
    rf'{_PACKAGE}>{_WHITESPACE}(?:<type name="\w+"{_PACKAGE} ?/>{_WHITESPACE})?<value>'
)
_FRAME_ATTRIBUTES = "".join(
    rf'(?: {name}="[\w-]*")?'
    for name in ("level", "handle", "line", "offsetStart", "offsetEnd")
)
_STACK = f"{_WHITESPACE}(?:<frames ?/>|<frames>(?:{_WHITESPACE}<frame{_FRAME_ATTRIBUTES} ?/>)*{_WHITESPACE}</frames>){_WHITESPACE}"
_FIELD = rf' name="\w+"{_VALUE_PREFIX}(?:{_TEXT}|{_STACK})</value>{_WHITESPACE}(?:<text>{_TEXT}</text>{_WHITESPACE})?'
_FIELDS = (
    f"(?:{_WHITESPACE}(?:<data{_FIELD}</data>|<action{_FIELD}</action>))*{_WHITESPACE}"
)
_EVENT = rf'\A<event name="\w+"{_PACKAGE} timestamp="[\w:.+-]+">{_FIELDS}</event>\z'


def extract_plain_timestamp(xml_col: str) -> Column:
    """Extract the timestamp string from the event in ``xml_col``, or null if it is not in the plain layout."""

    @arrow_udf(StringType())
    def extract_timestamp(documents: pa.Array) -> pa.Array:
        timestamps = pc.struct_field(
            pc.extract_regex(documents, ' timestamp="(?P<time>[^"]+)'), "time"
        )
        return pc.if_else(pc.match_substring_regex(documents, _EVENT), timestamps, None)

    return extract_timestamp(xml_col)


def extract_plain_field(xml_col: str, name: str, child: str = "value") -> Column:
    """Extract the ``value`` or ``text`` child of a plain event's first ``name`` field, or null if missing or blank."""
    # The layout is known to be plain, so one character of lookahead resolves every branch. Such patterns match fastest.
    pattern = (
        f'name="{name}"[^</]*<(?:type[^<]*<)?value>(?P<value>[^<]*(?:</?frame[^<]*)*)'
    )
    if child == "text":
        pattern += f"</value>(?:{_WHITESPACE}<text>(?P<text>[^<]*))?"

    @arrow_udf(StringType())
    def extract_field(documents: pa.Array) -> pa.Array:
        content = pc.struct_field(pc.extract_regex(documents, pattern), child)
        for entity, character in _XML_ENTITIES.items():
            content = pc.replace_substring(content, entity, character)
        return pc.if_else(
            pc.equal(pc.ascii_ltrim_whitespace(content), ""), None, content
        )

    return extract_field(xml_col)
