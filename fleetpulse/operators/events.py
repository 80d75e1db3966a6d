"""Validation, timestamp parsing and field extraction for the envelope shared by all trace events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from fleetpulse.functions.plain_events import (
    extract_plain_field,
    extract_plain_timestamp,
)
from fleetpulse.functions.text import to_integer, literal, null_if_blank, is_in
from fleetpulse.functions.times import parse_iso_timestamp
from fleetpulse.operators.repeats import drop_repeats
from fleetpulse.operators.xml import parse_xml

IS_ACCEPTED = "outcome = 'accepted'"

# Columns retained for events that fail validation.
INVALID_EVENT_COLUMNS = ["event_id", "server", "event_name", "outcome"]

# An activity id is the 36-character GUID of a call, a dash, and the event's sequence number within that call.
ACTIVITY_FIELD = "attach_activity_id"
ACTIVITY_COLUMNS = (
    f"lower(left({ACTIVITY_FIELD}, 36)) AS activity_guid",
    f"{to_integer(f'substr({ACTIVITY_FIELD}, 38)')} AS activity_sequence",
)

_NAMED_FIELDS = [
    f"{tag} ARRAY<STRUCT<_name STRING, value STRING, text STRING>>"
    for tag in ("data", "action")
]


def classify_events(event_log: DataFrame) -> DataFrame:
    """Validate each raw event, adding its ``outcome`` and ``event_time``.

    The outcome is ``accepted`` or a rejection reason: ``empty``, ``malformed`` or ``no_time``. Servers can write
    U+0003 to their event files. It is illegal in XML, so it is replaced with ``?`` in ``event_data``.
    """
    return _classify_events(event_log, [], extract_plain_timestamp("event_data")).drop(
        "document", "is_plain"
    )


def parse_events(event_log: DataFrame, ddl_fields: Sequence[str]) -> DataFrame:
    """Like ``classify_events``, but also parse each well-formed event into a ``document`` with ``ddl_fields``."""
    return _classify_events(event_log, ddl_fields, lit(None).cast("string")).drop(
        "is_plain"
    )


def extract_event_fields(
    event_log: DataFrame,
    event_names: Sequence[str],
    fields: Sequence[str],
    columns: Sequence[str],
    texts: Sequence[str] = (),
    keep: str = "true",
) -> DataFrame:
    """Return one row per event in ``event_names``, valid or not, with its envelope and the SQL expressions ``columns``.

    The expressions can reference the value of each of ``fields`` by name, and the text child of each of ``texts`` as
    ``<name>_text``. If a name occurs more than once, the first is used; missing and blank fields are null.
    Deduplication runs last, so only the rows matching ``keep`` and the columns used downstream are shuffled.
    """
    field_paths = {name: (name, "value") for name in fields} | {
        f"{name}_text": (name, "text") for name in texts
    }
    envelope_columns = [
        "event_id",
        "server",
        "event_name",
        "landed_at",
        "outcome",
        "event_time",
    ]

    def parsed_field_sql(name: str, child: str) -> str:
        return null_if_blank(
            f"get(filter(_fields, field -> field._name = '{name}'), 0).{child}"
        )

    plain_fields = [
        extract_plain_field("event_data", *path).alias(column)
        for column, path in field_paths.items()
    ]
    value_exprs = [
        f"IF(is_plain, {column}, {parsed_field_sql(*path)}) AS {column}"
        for column, path in field_paths.items()
    ]
    return (
        _classify_events(
            event_log.where(is_in("event_name", event_names)),
            _NAMED_FIELDS,
            extract_plain_timestamp("event_data"),
            *plain_fields,
        )
        .selectExpr("*", f"{_parsed_fields_sql([*fields, *texts])} AS _fields")
        .selectExpr(*envelope_columns, *value_exprs)
        .selectExpr(*envelope_columns, *columns)
        .transform(_filter_without_pushdown, keep)
        .transform(drop_repeats, ["event_id"])
    )


def count_invalid_events(events: DataFrame) -> DataFrame:
    """Count events that failed validation by server, event name and rejection reason."""
    return (
        events.where(f"NOT {IS_ACCEPTED}")
        .groupBy("server", "event_name", "outcome")
        .agg(expr("count(*) AS events"))
    )


def count_outcomes(event_log: DataFrame) -> DataFrame:
    """Count raw deliveries by server, event name and outcome, with the time range of the accepted ones."""
    return (
        classify_events(event_log)
        .groupBy("server", "event_name", "outcome")
        .agg(
            expr("count(*) AS deliveries"),
            expr("min(event_time) AS first_time"),
            expr("max(event_time) AS last_time"),
        )
    )


def _filter_without_pushdown(events: DataFrame, condition: str) -> DataFrame:
    """Filter rows while blocking predicate pushdown, which would extract the condition's fields twice."""
    return events.selectExpr(
        "*", f"explode(IF({condition}, array(0), array())) AS _kept"
    ).drop("_kept")


def _parsed_fields_sql(names: Sequence[str]) -> str:
    """Build SQL that merges an event's data and action arrays, with the first occurrence of each of ``names`` first.

    The parser returns separate arrays, so when a name appears in both, the raw XML determines which came first.
    """
    open_tag_pattern = literal(r"""<(data|action)\s[^>]*?\bname\s*=\s*["']""")
    first_tag = (
        rf"regexp_extract(event_data, {open_tag_pattern} || field._name || r'\W')"
    )
    has_name_conflict = f"{is_in('field._name', names)} AND array_contains(document.data._name, field._name)"
    leading_actions = f"filter(document.action, field -> {has_name_conflict} AND {first_tag} = 'action')"
    return f"coalesce({leading_actions} || document.data || document.action, document.data, document.action)"


def _classify_events(
    event_log: DataFrame,
    ddl_fields: Sequence[str],
    plain_timestamp: Column,
    *plain_fields: Column,
) -> DataFrame:
    """Classify events, running the XML parser only on rows where ``plain_timestamp`` is null."""
    sanitised = (
        event_log.select("*", plain_timestamp.alias("_time"), *plain_fields)
        .selectExpr("*", "_time IS NOT NULL AS is_plain")
        .withColumn(
            "event_data",
            expr("IF(is_plain, event_data, replace(event_data, chr(3), '?'))"),
        )
    )
    event_time = parse_iso_timestamp("coalesce(_time, document._timestamp)")
    return (
        parse_xml(
            sanitised,
            "IF(is_plain, NULL, event_data)",
            "event",
            ", ".join(["_timestamp STRING", *ddl_fields]),
        )
        .selectExpr("* EXCEPT (is_well_formed, _time)", f"{event_time} AS event_time")
        .selectExpr(
            "*",
            r"""CASE WHEN event_time IS NOT NULL THEN 'accepted'
                     WHEN is_plain OR document IS NOT NULL THEN 'no_time'
                     WHEN event_data RLIKE r'\S' THEN 'malformed'
                     ELSE 'empty' END AS outcome""",
        )
    )
