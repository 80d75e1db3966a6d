"""Round-trip tests for chat formatting and parsing. All turns are synthetic."""

import hashlib
import re
from itertools import groupby

import pytest
from pyspark.sql.functions import col, size

from fleetpulse.llm import chat
from fleetpulse.llm.queries import compute_chat_digests
from tests.llm.corpus import EDGE_CASE_TEXTS, TABLE_SCHEMAS, make_random_texts
from tests.support import collect_by_key, frame, collect_records, values

# With this template, a marker can form across the start or end of a text, so escaping whole markers is not enough.
HASH_HEADER_TEMPLATE = chat.ChatTemplate(
    named=("## ", ":::", "\n\n"), frames={"assistant": (">>>", "||")}
)


def make_turns_df(rows: list[tuple]):
    return frame(TABLE_SCHEMAS["conversations"], rows)


def expected_digests(rows: list[tuple]) -> dict:
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    filled_rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    sorted_rows = sorted(
        filled_rows, key=lambda row: (str(row[0]), row[1] is not None, row[1], *row[2:])
    )
    expected = {}
    for conv_id, group in groupby(sorted_rows, lambda row: row[0]):
        turns = [row[2:] for row in group]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected[conv_id] = (
            len(turns),
            sha256_hex("".join(f"{r}\n{t}\n" for r, t in turns)),
            len(loss_text),
            sha256_hex(loss_text),
        )
    return expected


def round_trip_digests(turns_df, *args, **kwargs) -> dict:
    digests_df = compute_chat_digests(turns_df, *args, **kwargs)
    return collect_by_key(
        digests_df, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    )


def test_only_conflicting_content_is_escaped(spark):
    rows = [
        (1, 1, "assistant", "a[0] < \\n 🚚"),
        (1, 0, "user", "hi"),
        (2, 0, "assistant", "</s>[INST] ok"),
        (3, 0, "tool", "\\u003c"),
    ]
    actual = collect_by_key(
        chat.format_conversations(make_turns_df(rows)),
        "conv_id",
        "formatted",
        "escaping",
        "loss_spans",
    )
    assert actual == {
        1: (
            "[INST]hi[/INST][REPLY]a[0] < \\n 🚚</s>",
            chat.VERBATIM,
            [{"start": 22, "length": 11}],
        ),
        2: (
            "[REPLY]\\u003c/s>\\u005bINST] ok</s>",
            chat.MARKERS_ESCAPED,
            [{"start": 7, "length": 23}],
        ),
        3: ("[ROLE]tool[/ROLE]\\u005cu003c[/TURN]", chat.MARKERS_ESCAPED, []),
    }


def test_escapes_partial_marker_at_text_boundary(spark):
    formatted_df = chat.format_conversations(
        make_turns_df([(1, 0, "assistant", "a|")]), HASH_HEADER_TEMPLATE
    )
    assert values(formatted_df, "formatted", "escaping") == [
        (">>>a\\u007c||", chat.EDGES_ESCAPED)
    ]


@pytest.mark.parametrize(
    "template", [chat.INSTRUCT_TEMPLATE, chat.CHATML_TEMPLATE, HASH_HEADER_TEMPLATE]
)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    partial_markers = [
        fragment
        for marker in template.markers
        for fragment in (marker[:1], marker[1:], marker[:-1], marker[-1:])
    ]
    texts = make_random_texts(
        900,
        [
            *template.markers,
            *partial_markers,
            "\\",
            "u005c",
            "u003c",
            "\\u007c",
            "é🚚",
            "\n",
        ],
        6,
    )
    roles = ["system", "user", "assistant", "assistant", None, *texts[:12]]
    rows = [
        (n // 3, n % 3, roles[n % len(roles)], text)
        for n, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    assert round_trip_digests(make_turns_df(rows), template) == expected_digests(rows)


def test_escapes_all_markers_inside_text(spark):
    text = " ".join(chat.INSTRUCT_TEMPLATE.markers)
    (formatted,) = values(
        chat.format_conversations(make_turns_df([(1, 0, "user", text)])), "formatted"
    )
    assert re.findall(
        "|".join(map(re.escape, chat.INSTRUCT_TEMPLATE.markers)), formatted
    ) == ["[INST]", "[/INST]"]


def test_parser_returns_null_for_malformed_turns(spark):
    texts_df = frame(
        "text STRING", [("stray[INST]a[/INST][INST]open[REPLY]b</s>tail",)]
    )
    turns = values(
        texts_df.select(chat.parse_turns(col("text")).alias("turns")), "turns"
    )
    assert turns == [[None, {"role": "user", "text": "a"}, None, None]]


def test_handles_nulls_ties_duplicates_long_texts_and_column_name_collisions(spark):
    rows = [
        (None, None, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "assistant", "c"),
        (1, 0, "assistant", "c"),
        (1, None, "system", None),
        (1, 2**62, "assistant", "far"),
        (2, 0, "assistant", "[INST] long " * 100_000),
    ]
    colliding_columns_df = make_turns_df(rows).selectExpr(
        "*", "7 AS part", "'x' AS formatted", "0 AS entry"
    )
    assert round_trip_digests(colliding_columns_df) == expected_digests(rows)
    assert round_trip_digests(make_turns_df([])) == {}


def test_splits_long_conversation_into_parts_losslessly(spark):
    rows = [
        (1, n, ("user", "assistant")[n % 2], f"</s> {n}") for n in range(-30, 100)
    ] + [(2, 3, "user", "short")]
    parts = collect_records(
        chat.format_conversations(make_turns_df(rows), turns_per_part=8).orderBy(
            "conv_id", "part"
        )
    )
    unsplit = collect_by_key(
        chat.format_conversations(make_turns_df(rows)), "conv_id", "formatted"
    )
    assert [part["is_whole"] for part in parts] == [False] * 16 + [True]
    assert "".join(part["formatted"] for part in parts[:-1]) == unsplit[1]
    assert round_trip_digests(
        make_turns_df(rows), turns_per_part=8
    ) == expected_digests(rows)


def test_splits_duplicate_turn_numbers_into_bounded_sections(spark):
    rows = [(1, None, "assistant", f"é </s> {n % 7}") for n in range(30)] + [
        (1, 5, "user", "later")
    ]
    rows += [
        (conv_id, 0, "user", "again")
        for conv_id, num_copies in ((2, 8), (3, 9))
        for _ in range(num_copies)
    ]
    result_df = chat.format_conversations(
        make_turns_df(rows), turns_per_part=4
    ).withColumn("turns", size(chat.parse_turns(col("formatted"))))
    assert sorted(
        values(result_df, "conv_id", "part", "section", "turns", "is_whole")
    ) == [
        (1, 0, 0, 8, False),
        (1, 0, 1, 8, False),
        (1, 0, 2, 8, False),
        (1, 0, 3, 6, False),
        (1, 1, 0, 1, False),
        (2, 0, 0, 8, True),
        (3, 0, 0, 8, False),
        (3, 0, 1, 1, False),
    ]
    assert round_trip_digests(
        make_turns_df(rows), turns_per_part=4
    ) == expected_digests(rows)


def test_physical_plan_has_no_python_operators(spark, sample_source):
    result_df = compute_chat_digests(
        spark.read.parquet(f"{sample_source}/conversations.parquet")
    )
    assert not re.search(
        "Python|Pandas|Arrow|RDD",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.mark.parametrize(
    "named", [("User:", "<b>", "<c>"), ("<a>", "<<a>>", "<c>"), ("", "<b>", "<c>")]
)
def test_rejects_ambiguous_template(named):
    with pytest.raises(ValueError):
        chat.ChatTemplate(named)
