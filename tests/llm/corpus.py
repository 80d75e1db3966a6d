"""Helpers for building small test corpora. All texts are synthetic."""

import random
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support import make_arrow_table, frame

TABLE_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  WORDS ",
    "it's 12,345 o'clock; we'll SEE\n\n\nnext",
    "ÉCOLE école ΟΔΟΣ İstanbul straße",
    "no break em　wide\u0085next\x1cseparator     end",
    "漢字かな 🚚👩‍👩‍👧 \x00 ﻿ \U000e0041",
    "a\n\n<|endoftext|> b<|startoftext|>c <|endoftext",
    "x" * 5000,
    "aaaa " * 3000,
]


def make_random_texts(count: int, pieces: list[str], max_pieces: int = 25) -> list[str]:
    """Generate ``count`` reproducible random concatenations of ``pieces``."""
    rng = random.Random(count)
    return [
        "".join(rng.choices(pieces, k=rng.randint(0, max_pieces))) for _ in range(count)
    ]


def make_documents_df(texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return frame("doc_id BIGINT, text STRING", list(enumerate(texts)))


def expected_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def write_corpus(folder: Path, extra_columns: str = "", **tables: list[dict]) -> str:
    """Write the corpus tables as Parquet and return the folder path.

    ``extra_columns`` is a DDL fragment appended to every schema. Omitted tables are written empty.
    """
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema + extra_columns, tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a corpus folder."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()
