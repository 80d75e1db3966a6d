"""Test statement extraction from SQL batches, and object and SQL Agent job name resolution."""

import random
import re

from fleetpulse.operators.catalog import with_agent_job, with_object_name
from fleetpulse.operators.statements import TEXT_CHUNK_SIZE, extract_statement
from tests.support import collect_by_key, frame

BATCH = "SELECT 1; SELECT 1/0;"


def extract_statements(cases: list[tuple]) -> list[tuple]:
    df = frame(
        "n INT, text STRING, start BIGINT, end BIGINT",
        [(n, *case) for n, case in enumerate(cases)],
    )
    results = collect_by_key(
        extract_statement(df, "text", ("start", "`end`")),
        "n",
        "statement",
        "is_fallback",
    )
    return [results[n] for n in range(len(cases))]


def reference_extract_statement(
    text: str, start: int | None, end: int | None
) -> tuple[str, bool]:
    encoded = text.encode("utf-16-le")
    first_index = max(start or 0, 0) // 2
    last_index = end // 2 if end and end > 0 else len(encoded) // 2 - 1
    try:
        prefix = encoded[: 2 * first_index].decode("utf-16-le")
        statement = encoded[2 * first_index : 2 * last_index + 2].decode("utf-16-le")
        is_valid = first_index <= last_index < len(encoded) // 2 and not re.fullmatch(
            "[A-Za-z0-9]{2}", prefix[-1:] + statement[:1]
        )
    except UnicodeDecodeError:
        is_valid = False
    output_text = (statement if is_valid else text).replace("\0", "")
    return (
        "".join(c if c >= " " or c in "\t\n\r" else "?" for c in output_text),
        not is_valid,
    )


def test_extracts_statements_at_known_offsets(spark):
    cases = {
        (BATCH, 0, 16): ("SELECT 1;", False),
        (BATCH, 20, -1): ("SELECT 1/0;", False),
        (BATCH, None, None): (BATCH, False),
        (BATCH, 20, 400): (BATCH, True),
        (BATCH, 4, 16): (BATCH, True),
        ("🚚; x", 8, -1): ("x", False),
        ("🚚; x", 2, -1): ("🚚; x", True),
        ("a\0\x07\r\n", 0, -1): ("a?\r\n", False),
        ("", 0, -1): ("", True),
        (None, 0, -1): (None, None),
    }
    assert extract_statements(list(cases)) == list(cases.values())


def test_random_offsets_match_utf16_slicing(spark):
    rng = random.Random(2)
    offsets = [None, -2, -1, 2**62, *range(26)]
    cases = [
        (
            "".join(rng.choices("aZ9 ;\n\0\x1fé倉䅁🚚", k=rng.randrange(12))),
            rng.choice(offsets),
            rng.choice(offsets),
        )
        for _ in range(5000)
    ]
    assert extract_statements(cases) == [
        reference_extract_statement(*case) for case in cases
    ]


def test_extracts_statements_across_chunk_boundaries(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in ("a ;", "a \r\né🚚")
        for n in (255, 256, 257, 512, 900)
    ]
    offsets = [
        -1,
        *(
            2 * (TEXT_CHUNK_SIZE * chunk + delta)
            for chunk in range(4)
            for delta in range(-2, 3)
        ),
    ]
    cases = [
        (text, start, end) for text in texts for start in offsets for end in offsets
    ]
    assert extract_statements(cases) == [
        reference_extract_statement(*case) for case in cases
    ]


def test_negative_object_id_prefers_exact_match_over_absolute_value(spark):
    objects = [
        {"object_id": object_id, "name": name}
        for object_id, name in ((7, "plus"), (-7, "minus"), (8, "only"))
    ]
    catalog_df = frame(
        "db_catalog",
        [{"server": "db1", "database_id": 5, "name": "shop", "objects": objects}],
    )
    object_keys = [("db1", 5, object_id) for object_id in (7, -7, -8, 9, None)]
    batches_df = frame(
        "server STRING, database_id BIGINT, object_id BIGINT", object_keys
    )
    assert collect_by_key(
        with_object_name(batches_df, catalog_df), "object_id", "object_name"
    ) == {
        7: "plus",
        -7: "minus",
        -8: "only",
        9: None,
        None: None,
    }


def test_program_names_resolve_to_jobs(spark):
    guid = "00112233-4455-6677-8899-aabbccddeeff"
    steps = [
        {"job_id": guid, "step_id": 1, "job_name": "Nightly", "step_name": "Purge"}
    ]
    catalog_df = frame(
        "db_catalog",
        [{"server": "db1", "database_id": 4, "name": "jobs", "job_steps": steps}],
    )
    format_program_name = "SQLAgent - TSQL JobStep (Job 0x33221100554477668899AABBCCDDEEFF : Step {})".format
    cases = {
        ("db1", format_program_name(1)): (guid, "Purge", "SQL Job = Nightly"),
        ("db1", format_program_name(2)): (guid, None, "SQL Job = Nightly"),
        ("db2", format_program_name(1)): (guid, None, None),
        ("db1", format_program_name(1) + "\n"): (
            None,
            None,
            format_program_name(1) + "\n",
        ),
        ("db1", "SQL Server Profiler - 42"): (None, None, "SQL Server Profiler"),
        ("db1", None): (None, None, None),
    }
    programs_df = frame(
        "n INT, server STRING, program_name STRING",
        [(n, *case) for n, case in enumerate(cases)],
    )
    actual = collect_by_key(
        with_agent_job(programs_df, catalog_df),
        "n",
        "job_id",
        "step_name",
        "program_label",
    )
    assert actual == dict(enumerate(cases.values()))
