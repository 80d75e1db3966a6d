"""Column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    transform,
)

# Token ids are packed into one binary value as little-endian unsigned 32-bit integers, the format trainers read.
ID_TYPE, ID_BYTES = "<u4", 4


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def token_count(token_ids: Column | str) -> Column:
    """Return the number of token ids in a packed binary value."""
    return (octet_length(token_ids) / ID_BYTES).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` or its nested lambdas reference it."""
    return transform(array(value), lambda x: body(x))[0]
