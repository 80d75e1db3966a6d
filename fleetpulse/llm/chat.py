"""Chat formatting with round-trip validation, using only Spark SQL functions.

Each conversation is rendered, parsed with the template's grammar, and compared with its source. On a mismatch it is
retried at the next escaping level: no escaping, then escaping markers and escape sequences, then escaping every
character that starts or ends a marker. Escapes have the form ``\\u003c``, so no marker remains in the content.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    expr,
    floor,
    inline,
    lead,
    lit,
    raise_error,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from fleetpulse.llm.columns import let, text_or_empty

VERBATIM, MARKERS_ESCAPED, EDGES_ESCAPED = range(3)


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that define a chat format.

    ``frames`` maps a role to the opener and closer that wrap its text. Turns with any other role include the role name
    and use ``named``: the opener, the separator between role and text, and the closer. ``reserved`` lists additional
    control strings that must not appear in any text.
    """

    named: tuple[str, str, str]
    frames: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    reserved: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not all(self.markers) or any(
            char.isalnum() or char == "\\" for char in self.edges
        ):
            raise ValueError(
                "a marker must begin and end with white space or punctuation other than a backslash"
            )
        if len(set(self.openers)) < len(self.openers) or any(
            a in b for a, b in permutations(self.markers, 2)
        ):
            raise ValueError("openers must differ, and no marker may contain another")

    @property
    def openers(self) -> list[str]:
        """The markers that begin a turn."""
        return [self.named[0], *(opener for opener, _ in self.frames.values())]

    @property
    def markers(self) -> list[str]:
        """All control strings."""
        return sorted(
            {
                *self.named,
                *self.reserved,
                *(marker for frame in self.frames.values() for marker in frame),
            }
        )

    @property
    def edges(self) -> list[str]:
        """The distinct first and last characters of the markers."""
        return sorted(
            {char for marker in self.markers for char in (marker[0], marker[-1])}
        )


INSTRUCT_TEMPLATE = ChatTemplate(
    named=("[ROLE]", "[/ROLE]", "[/TURN]"),
    frames={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    reserved=("<s>",),
)
CHATML_TEMPLATE = ChatTemplate(
    named=("<|im_start|>", "<|im_sep|>", "<|im_end|>"), reserved=("<|endoftext|>",)
)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    *,
    loss_roles: tuple[str, ...] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Render rows of (``conv_id``, ``turn``, ``role``, ``text``) as training text with a loss mask.

    Returns ``conv_id``, ``part``, ``section``, ``is_whole``, the ``formatted`` text, the ``escaping`` level used, and
    ``loss_spans``: the zero-based ``start`` and ``length``, in code points, of each text whose role is in
    ``loss_roles``. To bound task memory, conversations are split into parts every ``turns_per_part`` turn numbers. A
    part that is oversized because of duplicate turn numbers is split further into sections of ``2 * turns_per_part``
    turns. Concatenating by part and section gives the full conversation. ``is_whole`` is true for a part 0 that is
    its conversation's only row.

    A null role or text is treated as empty, and a null turn sorts before turn 0. Rows are not deduplicated, and ties
    on turn number are ordered by role and text. Rows with a null ``conv_id`` form one conversation. Texts are never
    truncated, other columns are ignored, and empty input gives an empty result.
    """

    def render_with_minimal_escaping(source_turns: Column) -> Column:
        levels = (VERBATIM, MARKERS_ESCAPED, EDGES_ESCAPED)
        attempts = (
            _try_render(source_turns, template, loss_roles, level) for level in levels
        )
        return coalesce(
            *attempts, raise_error("the template's own markers run into each other")
        )

    source_turns = transform("entries", lambda entry: entry.dropFields("turn"))
    return _group_turns_by_section(turns_df, turns_per_part).select(
        "conv_id",
        "part",
        "section",
        "is_whole",
        inline(array(let(source_turns, render_with_minimal_escaping))),
    )


def parse_turns(
    formatted: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Parse formatted text into an array of ``role`` and unescaped ``text`` structs. Malformed turns are null."""
    marker_pattern = _regex_alternation(template.markers)

    def match_turn(markers: Column, segments: Column) -> Column:
        def build_turn(role: Column, text: Column) -> Column:
            return struct(role.alias("role"), unescape(text, template).alias("text"))

        turn = when(
            markers == lit(list(template.named)),
            build_turn(unescape(segments[1], template), segments[2]),
        )
        for role, frame in template.frames.items():
            turn = turn.when(
                markers == lit(list(frame)), build_turn(lit(role), segments[1])
            )
        return when((segments[0] == "") & (element_at(segments, -1) == ""), turn)

    def parse_turn(raw_turn: Column) -> Column:
        markers = regexp_extract_all(raw_turn, lit(marker_pattern), 0)
        segments = split(raw_turn, marker_pattern)
        return let(array(markers, segments), lambda pair: match_turn(pair[0], pair[1]))

    return transform(
        split(formatted, f"(?={_regex_alternation(template.openers)})"), parse_turn
    )


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Return the unescaped, concatenated text covered by the loss mask."""

    def extract_spans(text: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: unescape(
                substring(text, span.start + 1, span.length), template
            ),
        )

    return array_join(let(formatted, extract_spans), "")


def unescape(text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    """Undo any level of escaping. The backslash is restored last to avoid double unescaping."""
    return reduce(
        lambda acc, char: replace(acc, lit(_unicode_escape(char)), lit(char)),
        [*template.edges, "\\"],
        text,
    )


def _group_turns_by_section(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect each section's turns into a sorted ``entries`` array. The window and aggregation share one shuffle."""
    part = coalesce(expr(f"turn div {turns_per_part:d}"), lit(0)).alias("part")
    # Part 0 spans negative and positive turn numbers, so only duplicates can fill a section of this size.
    section_size = 2 * turns_per_part
    df = turns_df.select(
        "conv_id",
        part,
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    # A sentinel row with null text in part 0 flags a conversation that has other parts.
    sentinel_df = (
        df.where("part != 0").select("conv_id", lit(0).alias("part")).distinct()
    )
    window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    section = floor(
        count("text").over(window.rowsBetween(Window.unboundedPreceding, -1))
        / section_size
    )
    is_overfull = lead("text", section_size).over(window).isNotNull()
    entry = when(col("text").isNotNull(), struct("turn", "role", "text"))
    # Filters on an aggregate are not pushed below the shuffle, so whole and split conversations can reuse the exchange.
    is_whole = expr(
        "every(part = 0 AND section = 0 AND text IS NOT NULL AND NOT is_overfull) AS is_whole"
    )
    return (
        df.unionByName(sentinel_df, allowMissingColumns=True)
        .withColumns({"section": section, "is_overfull": is_overfull})
        .groupBy("conv_id", "part", "section")
        .agg(sort_array(collect_list(entry)).alias("entries"), is_whole)
        .where(size("entries") > 0)
    )


def _escape(text: Column, template: ChatTemplate, level: int) -> Column:
    """Replace the first character of each conflicting string with its Unicode escape."""
    characters = ["\\", *template.edges]
    conflicts = {
        VERBATIM: [],
        MARKERS_ESCAPED: [*map(_unicode_escape, characters), *template.markers],
        EDGES_ESCAPED: characters,
    }
    for conflict in conflicts[level]:
        text = replace(
            text, lit(conflict), lit(_unicode_escape(conflict[0]) + conflict[1:])
        )
    return text


def _try_render(
    source_turns: Column,
    template: ChatTemplate,
    loss_roles: tuple[str, ...],
    level: int,
) -> Column:
    """Render the turns at the given escaping level, returning null if the result fails the round-trip check."""

    def render_turn(turn: Column) -> Column:
        opener, separator, closer = map(lit, template.named)
        head = concat(opener, _escape(turn.role, template, level), separator)
        for role, frame in template.frames.items():
            head = when(turn.role == role, frame[0]).otherwise(head)
            closer = when(turn.role == role, frame[1]).otherwise(closer)
        body = _escape(turn.text, template, level)
        is_loss_role = turn.role.isin(list(loss_roles))
        return struct(
            head.alias("head"),
            body.alias("body"),
            closer.alias("closer"),
            is_loss_role.alias("learned"),
        )

    def concat_and_validate(rendered_turns: Column) -> Column:
        def validate_round_trip(text: Column) -> Column:
            fields = (
                text.alias("formatted"),
                lit(level).alias("escaping"),
                _compute_loss_spans(rendered_turns).alias("loss_spans"),
            )
            return when(parse_turns(text, template) == source_turns, struct(*fields))

        return let(
            array_join(
                transform(rendered_turns, lambda t: concat(t.head, t.body, t.closer)),
                "",
            ),
            validate_round_trip,
        )

    return let(transform(source_turns, render_turn), concat_and_validate)


def _compute_loss_spans(rendered_turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.position + F.length(turn.head)
        length = F.length(turn.body)
        span = struct(start.alias("start"), length.alias("length"))
        spans = when(turn.learned, concat(acc.spans, array(span))).otherwise(acc.spans)
        return struct(
            (start + length + F.length(turn.closer)).alias("position"),
            spans.alias("spans"),
        )

    empty_spans = array().cast("array<struct<start: int, length: int>>")
    return aggregate(
        rendered_turns,
        struct(lit(0).alias("position"), empty_spans.alias("spans")),
        accumulate_spans,
    ).spans


def _unicode_escape(character: str) -> str:
    return (
        f"\\u{ord(character):04x}"
        if ord(character) <= 0xFFFF
        else f"\\U{ord(character):08x}"
    )


def _regex_alternation(strings: list[str]) -> str:
    return "|".join(map(re.escape, strings))
