"""Factories for telemetry test rows. All servers, logins, hosts and statements are synthetic."""

from datetime import UTC, datetime, timedelta
from xml.sax.saxutils import escape

NOON = datetime(2024, 3, 10, 12, tzinfo=UTC)
CAPTURE_KEY = {"server": "db1", "captured_at": NOON}


def at(**offset: float) -> datetime:
    return NOON + timedelta(**offset)


LOGIN, STARTED = at(hours=-1), at(seconds=-30)


def make_event_xml(
    name: str, time: datetime = NOON, stack: tuple | None = None, **fields
) -> str:
    """Build event XML from ``fields``. ``stack`` is an optional T-SQL frame: (handle, start offset, end offset)."""
    body = "".join(
        f'<data name="{key}"><value>{escape(str(value))}</value></data>'
        for key, value in fields.items()
    )
    if stack:
        frame = '<frame handle="0x{}" offsetStart="{}" offsetEnd="{}"/>'.format(*stack)
        body += f'<action name="tsql_stack"><value><frames>{frame}</frames></value></action>'
    return f'<event name="{name}" timestamp="{time.isoformat(timespec="milliseconds")}">{body}</event>'


def make_event(
    event_id: int, xml: str | None, name: str = "error_reported", **columns
) -> dict:
    envelope = {
        "server": "db1",
        "file_name": "events.xml",
        "file_offset": 0,
        "landed_at": NOON,
    }
    return (
        envelope
        | {"event_id": event_id, "event_name": name, "event_data": xml}
        | columns
    )


def error(
    event_id: int, number=8134, time: datetime = NOON, server: str = "db1", **fields
) -> dict:
    xml = make_event_xml("error_reported", time, error_number=number, **fields)
    return make_event(event_id, xml, server=server, landed_at=time)


def make_rpc_completed_event(
    event_id: int, duration=1, time: datetime = NOON, server: str = "db1", **fields
) -> dict:
    xml = make_event_xml(
        "rpc_completed", time, **{"duration": duration, "database_id": 5} | fields
    )
    return make_event(event_id, xml, "rpc_completed", server=server, landed_at=time)


def make_deadlock_event(
    event_id: int, graph_xml: str, time: datetime = NOON, server: str = "db1"
) -> dict:
    report = f'<data name="xml_report"><value><deadlock>{graph_xml}</deadlock></value></data></event>'
    xml = make_event_xml("xml_deadlock_report", time).replace("</event>", report)
    return make_event(event_id, xml, "xml_deadlock_report", server=server)


def notice(
    message_id: int, event_type: str = "ALTER_TABLE", time: datetime = NOON, **elements
) -> dict:
    """Build a schema-change notification row. Elements set to None are omitted from the XML."""
    defaults = {
        "EventType": event_type,
        "PostTime": time.replace(tzinfo=None).isoformat(),
        "SPID": 51,
        "LoginName": "dba",
        "DatabaseName": "shop",
        "SchemaName": "dbo",
        "ObjectName": "orders",
        "ObjectType": "TABLE",
    }
    body = "".join(
        f"<{name}>{value}</{name}>"
        for name, value in (defaults | elements).items()
        if value is not None
    )
    xml = f"<EVENT_INSTANCE>{body}</EVENT_INSTANCE>"
    return {
        "message_id": message_id,
        "server": "db1",
        "landed_at": time,
        "message_body": xml,
    }


def make_capture(
    major: int = 15,
    build: int = 2000,
    ram_mb: int = 16384,
    config=None,
    properties=None,
    **columns,
) -> dict:
    """Build a capture row. ``config`` and ``properties`` are name-to-value dicts."""
    return (
        CAPTURE_KEY
        | {
            "capture_seq": 1,
            "is_full": True,
            "collector_session_id": 99,
            "ms_ticks": 10_000_000,
            "start_time": at(days=-1),
            "packed_version": major << 24 | build,
            "cpu_count": 8,
            "hyperthread_ratio": 4,
            "max_workers_count": 512,
            "committed_kb": 1024,
            "committed_target_kb": 1024,
            "total_physical_memory_kb": ram_mb * 1024,
            "available_physical_memory_kb": ram_mb * 512,
            "locked_page_allocations_kb": 0,
            "sql_memory_model": 1,
            "config": config
            and [
                {"name": name, "value": value, "value_in_use": value}
                for name, value in config.items()
            ],
            "properties": properties
            and [{"name": name, "value": value} for name, value in properties.items()],
        }
        | columns
    )


def make_thread(spid: int, blocked: int = 0, **columns) -> dict:
    return (
        CAPTURE_KEY
        | {
            "spid": spid,
            "ecid": 0,
            "request_id": 0,
            "status": "running",
            "cmd": "SELECT",
            "blocked": blocked,
            "lastwaittype": "LCK_M_X" if blocked else "",
            "waitresource": "",
            "waittime": 5 if blocked else 0,
            "dbid": 5,
            "open_tran": 0,
            "memusage": 2,
            "hostprocess": "77",
            "hostname": "web1",
            "loginame": "app",
            "program_name": "Shop",
            "login_time": LOGIN,
            "last_batch": STARTED,
            "stmt_start": 0,
            "stmt_end": -1,
        }
        | columns
    )


def session(session_id: int, **columns) -> dict:
    return (
        CAPTURE_KEY
        | {
            "session_id": session_id,
            "login_time": LOGIN,
            "status": "running",
            "host_name": "web1",
            "login_name": "app",
            "program_name": "Shop",
            "is_user_process": True,
            "last_request_start_time": STARTED,
            "last_request_end_time": STARTED,
            "cpu_time": 1000,
            "reads": 0,
            "logical_reads": 0,
            "writes": 0,
            "transaction_isolation_level": 2,
            "group_id": 2,
            "endpoint_id": 4,
        }
        | columns
    )


def request(session_id: int, **columns) -> dict:
    return (
        CAPTURE_KEY
        | {
            "session_id": session_id,
            "request_id": 0,
            "start_time": STARTED,
            "status": "running",
            "command": "SELECT",
            "database_id": 5,
            "wait_time": 0,
            "wait_resource": "",
            "cpu_time": 10,
            "total_elapsed_time": 30_000,
            "reads": 0,
            "logical_reads": 0,
            "writes": 0,
            "granted_query_memory": 0,
            "percent_complete": 0.0,
            "estimated_completion_time": 0,
            "transaction_id": 0,
            "transaction_isolation_level": 2,
        }
        | columns
    )


def make_task(
    address: str, session_id: int | None = 51, *waits: tuple, **columns
) -> dict:
    """Build a task row. Each wait is a tuple of (type, duration in ms[, resource description[, blocking session]])."""
    wait_fields = (
        "wait_type",
        "wait_duration_ms",
        "resource_description",
        "blocking_session_id",
    )
    return (
        CAPTURE_KEY
        | {
            "task_address": address,
            "session_id": session_id,
            "request_id": 0,
            "task_state": "SUSPENDED",
            "waits": [dict(zip(wait_fields, wait)) for wait in waits],
        }
        | columns
    )


def lock(
    resource_type: str, description: str = "", entity_id: int | None = None, **columns
) -> dict:
    return (
        CAPTURE_KEY
        | {
            "request_session_id": 51,
            "request_request_id": 0,
            "resource_type": resource_type,
            "resource_subtype": "",
            "resource_database_id": 5,
            "resource_description": description,
            "resource_associated_entity_id": entity_id,
            "request_mode": "X",
            "request_status": "GRANT",
        }
        | columns
    )


def make_cpu_record(
    record_id: int, age_ms: int, server_pct=50, idle_pct=40, **columns
) -> dict:
    """Build a CPU ring buffer record taken ``age_ms`` before the default capture."""
    health = f"<ProcessUtilization>{server_pct}</ProcessUtilization><SystemIdle>{idle_pct}</SystemIdle>"
    body = f"<SchedulerMonitorEvent><SystemHealth>{health}</SystemHealth></SchedulerMonitorEvent>"
    return (
        CAPTURE_KEY
        | {
            "ring_buffer_type": "RING_BUFFER_SCHEDULER_MONITOR",
            "ticks": 10_000_000 - age_ms,
            "record": f'<Record id="{record_id}">{body}</Record>',
        }
        | columns
    )


def entries(field_names: str, *values: tuple) -> list[dict]:
    """Build an array of structs from space-separated field names and one tuple per struct. Omitted fields are null."""
    return [dict(zip(field_names.split(), entry)) for entry in values]


def make_sql_batch(handle: str, text: str | None, **columns) -> dict:
    return {"server": "db1", "sql_handle": handle, "text": text} | columns


def make_full_plan(
    plan_id: int, xml: str | None, handle: str = "0a", plan_handle: str = "p0"
) -> dict:
    return {
        "plan_id": plan_id,
        "server": "db1",
        "sql_handle": handle,
        "plan_handle": plan_handle,
        "statement_start_offset": 0,
        "statement_end_offset": -1,
        "plan_xml": xml,
    }


SHOP_DATABASE = {
    "server": "db1",
    "database_id": 5,
    "name": "shop",
    "state": 0,
    "db_schemas": [{"schema_id": 1, "name": "dbo"}],
    "objects": [
        {"object_id": 10, "schema_id": 1, "name": "orders", "type": "U"},
        {"object_id": 11, "schema_id": 1, "name": "place_order", "type": "P"},
    ],
    "db_indexes": [{"object_id": 10, "index_id": 1, "name": "pk_orders"}],
    "db_partitions": [
        {"hobt_id": 700, "partition_id": 800, "object_id": 10, "index_id": 1}
    ],
    "allocation_units": [
        {"allocation_unit_id": 901, "type": 1, "container_id": 700},
        {"allocation_unit_id": 902, "type": 2, "container_id": 800},
        {"allocation_unit_id": 903, "type": 2, "container_id": 700},
    ],
    "db_principals": [{"principal_id": 3, "name": "clerk"}],
}
