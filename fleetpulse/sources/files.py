"""Readers and writers for Parquet, ORC, JSON Lines and CSV files, plus a reader for raw XML event files."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
)
from pyspark.sql.types import ArrayType, StructType

from fleetpulse.sources.schemas import SCHEMAS

_ISO_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "timeZone": "UTC",
}

# CSV uses the Excel-style dialect: a header row, quotes escaped by doubling, multiline fields and no trimming.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": _ISO_TIMESTAMP_OPTIONS,
    "csv": {
        **_ISO_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "enforceSchema": "false",
    },
}

# Cap the micro-batch size so that a failure while processing a backlog requires little reprocessing.
BYTES_PER_BATCH = 256 * 1024**3
FILES_PER_BATCH = 5000

# Spark ignores files older than maxFileAge relative to the newest file seen. The maximum value disables that cutoff.
UNLIMITED_FILE_AGE = f"{2**63 - 1}ms"

# Split files after the "<" of each end tag. The trailing "<" distinguishes a complete event from a truncated one.
_EVENT_DELIMITER = "/event>"

_OPENING = r"<event(?=[\s/>])"
_CLOSING = r"</event\s*>"
_CDATA_OR_COMMENT_PATTERN = r"<!\[CDATA\[(?:[^<\]]++|\](?!\]>)|<(?!!\[CDATA\[))*+\]\]>|<!--(?:[^-]++|-(?!-))*+-->"
_CONTENT_PATTERN = (
    rf"(?:[^<]++|{_CDATA_OR_COMMENT_PATTERN}|(?!{_OPENING}|{_CLOSING})<)*+"
)
_EVENT_OR_FRAGMENT_PATTERN = (
    rf"{_OPENING}[^<>]*+(?<=/)>|(?:{_OPENING})?{_CONTENT_PATTERN}(?:{_CLOSING})?"
)

# Matches ignorable text around events: whitespace, an XML declaration, comments and the tags of enclosing elements.
_WRAPPER_ONLY_PATTERN = rf"\A(?:[\s\uFEFF]++|(?=<!--)(?:{_CDATA_OR_COMMENT_PATTERN})|(?!{_OPENING}|{_CLOSING}|<!\[)<[^<>]*+>)*+\z"


def _get_format_options(file_format: str) -> dict[str, str]:
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"unknown file format {file_format!r}; choose from {', '.join(FORMAT_OPTIONS)}"
        )
    return FORMAT_OPTIONS[file_format]


def _get_read_options(file_format: str) -> dict[str, str]:
    # Unquoted empty fields are null. Override nullValue so Spark does not also read quoted empty strings as null.
    return _get_format_options(file_format) | (
        {"nullValue": "\0"} if file_format == "csv" else {}
    )


def _get_schema(table: str) -> str:
    if table not in SCHEMAS:
        raise ValueError(f"unknown table {table!r}; choose from {', '.join(SCHEMAS)}")
    return SCHEMAS[table]


def table_path(source: str, table: str, file_format: str = "parquet") -> str:
    """Return the path of a table's file or directory in the landing directory, glob-escaped for Spark readers."""
    return f"{exact_pattern(source.rstrip('/'))}/{table}.{file_format}"


def table_glob(source: str, table: str, file_format: str = "parquet") -> str:
    """Return ``table_path`` as a glob pattern, because a streaming source does not accept a single file path."""
    return table_path(source, f"{{{table}}}", file_format)


def read_files(
    spark: SparkSession,
    schema: StructType | str,
    paths: str | Sequence[str],
    file_format: str = "parquet",
) -> DataFrame:
    """Read the files, directories or glob patterns in ``paths`` with the given schema."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.load(
        paths, format=file_format, schema=schema, **_get_read_options(file_format)
    )


def read_table(
    spark: SparkSession,
    table: str,
    paths: str | Sequence[str],
    file_format: str = "parquet",
) -> DataFrame:
    """Read a raw table's files from any server version using the table's declared schema."""
    return read_files(spark, _get_schema(table), paths, file_format)


def stream_table(
    spark: SparkSession,
    table: str,
    pattern: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a raw table as a stream that picks up each new file matching ``pattern``."""
    trigger_limits = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    reader = spark.readStream.options(maxFileAge=UNLIMITED_FILE_AGE, **trigger_limits)
    return reader.load(
        pattern, file_format, _get_schema(table), **_get_read_options(file_format)
    )


def stream_paths(
    spark: SparkSession, pattern: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each new file matching ``pattern``, without reading the file contents.

    If any path in a micro-batch contains a glob character, such as the backslash in a server instance name, Spark
    delivers that batch's files more than once. Jobs that count every row therefore use ``get_distinct_file_globs``.
    """
    binary_file_schema = (
        "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    )
    reader = spark.readStream.options(
        maxFileAge=UNLIMITED_FILE_AGE,
        maxFilesPerTrigger=files_per_batch or FILES_PER_BATCH,
    )
    return reader.load(pattern, "binaryFile", binary_file_schema).select("path")


def exact_pattern(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that it is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_distinct_file_globs(batch_df: DataFrame) -> list[str]:
    """Return one exact-match glob pattern per distinct file in a ``stream_paths`` micro-batch."""
    return sorted({exact_pattern(path) for (path,) in batch_df.collect()})


def read_event_xml(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files of ``<event ...>`` elements into the event log schema, without ``event_id``.

    Files are split at each end tag, so large files are read in parallel. Every opening tag outside CDATA and comments
    starts a new event, so a truncated event does not corrupt the next one. Any other text becomes a separate row that
    parses as malformed, as do both halves of an event containing an unescaped end tag. The server name comes from the
    file's parent directory, with an optional ``server=`` prefix.
    """

    def url_decode_expr(expr: str) -> str:
        return f"url_decode(replace({expr}, '+', '%2B'))"

    parent_dir = url_decode_expr("split_part(_metadata.file_path, '/', -2)")
    xml_chunk = F.expr(
        f"IF(endswith(value, '<'), value || '{_EVENT_DELIMITER}', value)"
    )
    fragments_df = (
        spark.read.text(list(paths), lineSep=_EVENT_DELIMITER)
        .select(
            "_metadata",
            explode(
                regexp_extract_all(xml_chunk, lit(_EVENT_OR_FRAGMENT_PATTERN), 0)
            ).alias("event_data"),
        )
        .where(~col("event_data").rlike(_WRAPPER_ONLY_PATTERN))
    )
    return fragments_df.select(
        F.expr(
            f"IF(startswith({parent_dir}, 'server='), {url_decode_expr(f'substr({parent_dir}, 8)')}, {parent_dir}) AS server"
        ),
        regexp_extract(
            "event_data", r"""\A<event[^>]*?\bname\s*=\s*["']([^"']*)["']""", 1
        ).alias("event_name"),
        "event_data",
        F.expr(f"{url_decode_expr('_metadata.file_path')} AS file_name"),
        col("_metadata.file_block_start").alias("file_offset"),
        col("_metadata.file_modification_time").alias("landed_at"),
    )


def write_files(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write ``df`` to a new directory. If the directory already exists, fail without modifying it."""
    df.write.save(
        path,
        format=file_format,
        mode="errorifexists",
        **_get_format_options(file_format),
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins with it are optimized away."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(inline(lit(None).cast(ArrayType(schema)))).limit(0)
