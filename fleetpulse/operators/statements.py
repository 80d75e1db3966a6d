"""Resolve a handle and start/end offsets to the running statement's text and query plan."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from fleetpulse.functions.text import sanitize_control_chars
from fleetpulse.keys import BATCH

REQUEST_OFFSETS = ("statement_start_offset", "statement_end_offset")
FRAME_OFFSETS = ("offset_start", "offset_end")
WHOLE_BATCH_OFFSETS = ("0", "-1")

# Composite key that identifies a statement within a batch under a specific plan.
STATEMENT_PLAN_KEYS = [*BATCH, "plan_handle", *REQUEST_OFFSETS]

# Batch text is split once into chunks of this many characters, so a row reads only the chunks its statement spans.
TEXT_CHUNK_SIZE = 256

_NON_BMP_PATTERN = r"[\x{10000}-\x{10FFFF}]"


def cached_entry_sql(entries: str, offsets: Sequence[str] = REQUEST_OFFSETS) -> str:
    """Build SQL to find the entry matching a row's ``plan_handle`` and ``offsets`` in a batch's plans or stats array."""
    start, end = offsets
    return f"""get(filter({entries}, entry -> entry.plan_handle = plan_handle
        AND entry.statement_start_offset = {start} AND entry.statement_end_offset = {end}), 0)"""


STATEMENT_PLAN = f"{cached_entry_sql('plans')}.query_plan"
BATCH_PLAN = f"{cached_entry_sql('plans', WHOLE_BATCH_OFFSETS)}.query_plan"


def resolve_per_distinct_key(
    df: DataFrame,
    keys: Sequence[str],
    resolve: Callable[[DataFrame], DataFrame],
    key_source_df: DataFrame,
) -> DataFrame:
    """Add the columns that ``resolve`` derives from ``keys``, computing them once per distinct key.

    Keys come from ``key_source_df``, which must hold every key in ``df`` and be cheap to scan. The join is null-safe.
    """
    join_key = struct(*keys)
    resolved_df = resolve(
        key_source_df.select(*keys).distinct().withColumn("_key", join_key)
    ).drop(*keys)
    return (
        df.withColumn("_key", join_key).join(resolved_df, "_key", "left").drop("_key")
    )


def with_batch_columns(
    df: DataFrame, plan_cache: DataFrame, *columns: str
) -> DataFrame:
    """Add SQL expressions evaluated on the cached batch for each row's ``sql_handle``; null if it was evicted.

    Text and plans are by far the widest columns, so reports defer this join as long as possible. The cache is
    only projected before the join, which lets adaptive query execution split the skewed partition of a hot handle.
    """
    return df.join(plan_cache.selectExpr(*BATCH, *columns), BATCH, "left")


def with_statement(
    df: DataFrame,
    plan_cache: DataFrame,
    offsets: Sequence[str] = REQUEST_OFFSETS,
    also: Sequence[str] = (),
) -> DataFrame:
    """Add ``statement`` and ``is_fallback`` by ``sql_handle`` and offsets, plus the batch columns listed in ``also``.

    The cost per row scales with the statement length, not the batch length.
    """
    return _slice_by_offsets(
        with_batch_columns(df, plan_cache, *_split_into_chunks("text"), *also), offsets
    )


def extract_statement(
    df: DataFrame, text_col: str, offsets: Sequence[str] = REQUEST_OFFSETS
) -> DataFrame:
    """Replace the batch text in ``text_col`` with the ``statement`` between two offsets, and add ``is_fallback``.

    Offsets are in UTF-16 bytes and the end is inclusive; a null or non-positive end means the end of the text.
    They are not captured atomically with the text and may belong to another batch. If they are out of range, split
    a surrogate pair or start mid-word, the whole batch is returned and ``is_fallback`` is true.
    """
    return _slice_by_offsets(
        df.selectExpr(f"* EXCEPT ({text_col})", *_split_into_chunks(text_col)), offsets
    )


def _split_into_chunks(text_col: str) -> tuple[str, str]:
    """Build SQL for ``_blocks``, the chunked text with one character per UTF-16 code unit, and its length ``_units``.

    A NUL is the placeholder for the second half of a surrogate pair. All NULs are later removed from the statement.
    """
    padded = f"regexp_replace({text_col}, r'{_NON_BMP_PATTERN}', '$0' || chr(0))"
    code_units = (
        f"IF(length({text_col}) = octet_length({text_col}), {text_col}, {padded})"
    )
    chunks = f"regexp_extract_all({code_units}, '(?s).{{1,{TEXT_CHUNK_SIZE}}}+', 0)"
    return (
        f"IF(octet_length({text_col}) <= {TEXT_CHUNK_SIZE}, array({code_units}), {chunks}) AS _blocks",
        f"length({code_units}) AS _units",
    )


def _slice_by_offsets(df: DataFrame, offsets: Sequence[str]) -> DataFrame:
    start, end = offsets
    # The span covers the statement plus the preceding character.
    span_start = "greatest(_first - 1, 0)"
    chunks = f"slice(_blocks, int({span_start} div {TEXT_CHUNK_SIZE} + 1), int(_last div {TEXT_CHUNK_SIZE} - {span_start} div {TEXT_CHUNK_SIZE} + 1))"
    span = f"substr(concat_ws('', {chunks}), int({span_start} % {TEXT_CHUNK_SIZE} + 1), int(_last - {span_start} + 1))"
    has_invalid_offsets = f"""CASE WHEN _units IS NULL THEN NULL
        WHEN _span IS NULL OR octet_length(right(_span, 1)) = 4 THEN true
        ELSE _first > 0 AND left(_span, 2) RLIKE r'^(?:{_NON_BMP_PATTERN}|[0-9A-Za-z]{{2}})' END"""
    statement_expr = sanitize_control_chars(
        "IF(is_fallback, concat_ws('', _blocks), substr(_span, IF(_first > 0, 2, 1)))"
    )
    return (
        df.selectExpr("*", f"greatest({start}, 0) div 2 AS _first")
        .selectExpr("*", f"IF({end} > 0, {end} div 2, _units - 1) AS _last")
        .selectExpr(
            "*", f"IF(_first <= _last AND _last < _units, {span}, NULL) AS _span"
        )
        .selectExpr("*", f"{has_invalid_offsets} AS is_fallback")
        .selectExpr(
            "* EXCEPT (_blocks, _units, _first, _last, _span)",
            f"{statement_expr} AS statement",
        )
    )
