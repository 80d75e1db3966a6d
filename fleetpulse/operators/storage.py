"""Storage metrics: database sizes, files, volumes, autogrowth events and backup chains."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetpulse.functions.facts import only
from fleetpulse.functions.text import translate
from fleetpulse.functions.times import HOUR, boundaries_crossed, millis_between
from fleetpulse.functions.units import (
    BYTES_PER_MB,
    KB_PER_PAGE,
    bytes_to_mb,
    kb_to_mb,
    pages_to_mb,
)
from fleetpulse.keys import CAPTURE_KEY
from fleetpulse.operators.captures import explode_capture_entries
from fleetpulse.operators.catalog import TEMP_DATABASE_ID, with_database_name
from fleetpulse.operators.hot_keys import look_up, with_sort_position
from fleetpulse.operators.timeline import last_before

# Performance counters for a database's total and used log size.
LOG_SIZE_COUNTER = "Log File(s) Size (KB)"
LOG_USED_COUNTER = "Log File(s) Used Size (KB)"

# Trace event classes for autogrow and autoshrink of data and log files.
SIZE_CHANGE_CLASSES = (92, 93, 94, 95)

# Backup type names by code, and the codes of the types that can serve as the base of a restore.
BACKUP_TYPES = {
    "D": "Database",
    "I": "Diff_Database",
    "L": "Log",
    "F": "File",
    "G": "Diff_file",
    "P": "Partial",
    "Q": "Diff_partial",
}
BASE_BACKUP_TYPES = ("D", "F", "P")

_GROWTH_TYPE = "IF(is_percent_growth, 'Pct', 'MB') AS growth_type"


def build_database_inventory(captures: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return data, log and version store sizes and recovery options per capture for databases with log counters."""
    database_key = [*CAPTURE_KEY, "database_id"]
    log_sizes = (
        captures.selectExpr(*CAPTURE_KEY, "inline(counters)")
        .groupBy(*CAPTURE_KEY, expr("instance_name AS name"))
        .agg(
            expr(
                f"max(cntr_value) FILTER (WHERE counter_name = '{LOG_SIZE_COUNTER}') AS log_kb"
            ),
            expr(
                f"max(cntr_value) FILTER (WHERE counter_name = '{LOG_USED_COUNTER}') AS log_used_kb"
            ),
        )
        .where("log_kb > 0")
    )
    data_sizes = (
        explode_capture_entries(
            captures, only("files", "database_id", "type_desc", "size")
        )
        .groupBy(*database_key)
        .agg(
            expr("sum(size) FILTER (WHERE type_desc = 'ROWS') AS data_pages"),
            expr(
                "sum(size) FILTER (WHERE type_desc = 'FILESTREAM') AS filestream_pages"
            ),
        )
    )
    return (
        log_sizes.join(catalog, ["server", "name"])
        .join(data_sizes, database_key, "left")
        .join(explode_capture_entries(captures, "version_store"), database_key, "left")
        .selectExpr(
            *database_key,
            "name AS database_name",
            "recovery_model",
            f"{pages_to_mb('data_pages')} AS data_mb",
            f"{pages_to_mb('coalesce(filestream_pages, 0)')} AS filestream_mb",
            f"{kb_to_mb('log_kb')} AS log_mb",
            f"{kb_to_mb('log_used_kb')} AS log_used_mb",
            "bigint(round(CAST(log_used_kb AS DECIMAL(19, 0)) * 100 / log_kb)) AS log_used_pct",
            f"{kb_to_mb('coalesce(reserved_space_kb, 0)')} AS version_store_mb",
            "coalesce(target_recovery_time > 0, false) AS indirect_checkpoint",
        )
    )


def get_database_files(captures: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each database file with its size, maximum size in pages, and growth increment in percent or MB."""
    return with_database_name(
        explode_capture_entries(captures, "files"), catalog
    ).selectExpr(
        *CAPTURE_KEY,
        "database_id",
        "file_id",
        "database_name",
        "name AS file_name",
        "type_desc",
        "state_desc",
        f"{pages_to_mb('size')} AS size_mb",
        "IF(max_size = -1, 'Unlimited', string(max_size)) AS max_size",
        f"IF(is_percent_growth, growth, {pages_to_mb('growth')}) AS growth",
        _GROWTH_TYPE,
    )


def get_volume_space(captures: DataFrame) -> DataFrame:
    """Return the volumes that hold database files, ranked within each capture by ascending free space."""
    volumes = (
        explode_capture_entries(
            captures,
            only(
                "files",
                "volume_mount_point",
                "volume_total_bytes",
                "volume_available_bytes",
            ),
        )
        .where("volume_mount_point IS NOT NULL")
        .selectExpr(
            *CAPTURE_KEY,
            "volume_mount_point",
            f"{bytes_to_mb('volume_total_bytes')} AS total_mb",
            f"{bytes_to_mb('volume_available_bytes')} AS free_mb",
        )
        .distinct()
    )
    # No skew handling needed: a capture's volumes all come from a single record, so they fit in one task.
    ranked = with_sort_position(
        volumes, CAPTURE_KEY, ["free_mb", "volume_mount_point", "total_mb"], hot=None
    )
    return ranked.selectExpr(
        *CAPTURE_KEY, "sort_position", "volume_mount_point", "total_mb", "free_mb"
    )


def get_file_growth_events(
    captures: DataFrame, catalog: DataFrame, hours: int = 72
) -> DataFrame:
    """Return autogrow and autoshrink events in the ``hours`` before each capture. File growth stalls the workload."""
    age_hours = boundaries_crossed("start_time", "captured_at", HOUR)
    size_changes = (
        explode_capture_entries(captures, "trace")
        .where(f"event_class IN {SIZE_CHANGE_CLASSES} AND {age_hours} < {hours}")
        .groupBy(
            *CAPTURE_KEY,
            "database_id",
            "file_name",
            "pages",
            "duration_us",
            "start_time",
            "end_time",
        )
        .agg(expr(f"sum(pages * {KB_PER_PAGE}) AS growth_kb"))
        .where("growth_kb > 0")
        .selectExpr("*", "lower(file_name) AS folded_name")
    )
    files_expr = only(
        "files", "database_id", "name", "type_desc", "size", "is_percent_growth"
    )
    files = explode_capture_entries(captures, files_expr).selectExpr(
        "*", "lower(name) AS folded_name"
    )
    return (
        with_database_name(
            size_changes.join(files, [*CAPTURE_KEY, "database_id", "folded_name"]),
            catalog,
        )
        .selectExpr(
            *CAPTURE_KEY,
            "database_id",
            "database_name",
            "name AS file_name",
            "type_desc",
            f"{pages_to_mb('size')} AS size_mb",
            "growth_kb",
            _GROWTH_TYPE,
            "duration_us div 1000 AS duration_ms",
            "start_time",
            "end_time",
        )
        .distinct()
    )


def get_backups_since_full(captures: DataFrame) -> DataFrame:
    """Return each database's latest full backup and all later backups, excluding copy-only backups."""

    def to_decimal_mb(size_col: str) -> str:
        return f"CAST(CAST({size_col} AS DECIMAL(19, 0)) / {BYTES_PER_MB} AS DECIMAL(20, 2))"

    base_start_expr = f"""max(IF(type IN {BASE_BACKUP_TYPES}, backup_start_date, NULL))
               OVER (PARTITION BY {", ".join(CAPTURE_KEY)}, database_name)"""
    return (
        explode_capture_entries(captures, "backups")
        .where("NOT is_copy_only AND database_name IS NOT NULL")
        .selectExpr("*", f"{base_start_expr} AS base_start_date")
        .where("backup_start_date >= base_start_date")
        .selectExpr(
            *CAPTURE_KEY,
            "backup_set_id",
            "database_name",
            f"{translate('type', BACKUP_TYPES)} AS backup_type",
            "backup_start_date",
            "backup_finish_date",
            f"{to_decimal_mb('backup_size')} AS size_mb",
            f"{to_decimal_mb('compressed_backup_size')} AS compressed_mb",
        )
    )


def compute_backup_exposure(captures: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each database's data loss window as of its server's latest full capture, and its longest backup gap.

    Captures list only recent backups, so the history is merged across all captures, keeping the latest record for
    each backup. The temporary database and snapshots are excluded because they need no backups.
    """
    database_key = ["server", "database_name"]
    backup_fields = ("database_name", "type", "is_copy_only", "backup_finish_date")
    as_of = (
        captures.where("is_full")
        .groupBy("server")
        .agg(expr("max(captured_at) AS as_of"))
    )
    deduplicated_backups = (
        captures.selectExpr(
            *CAPTURE_KEY, f"inline({only('backups', 'backup_set_id', *backup_fields)})"
        )
        .groupBy("server", "backup_set_id")
        .agg(expr(f"max_by(struct({', '.join(backup_fields)}), captured_at) AS backup"))
        .selectExpr(
            "server",
            "backup_set_id",
            "backup.*",
            "backup.backup_finish_date AS finished",
        )
    )
    usable_backups = look_up(deduplicated_backups, as_of, ["server"], "inner").where(
        "NOT is_copy_only AND finished <= as_of"
    )
    backup_stats = (
        last_before(
            usable_backups,
            database_key,
            ["finished", "backup_set_id"],
            "backup_finish_date",
            "previous",
        )
        .groupBy(*database_key)
        .agg(
            expr("count(*) AS backups"),
            expr("max(finished) AS last_backup"),
            expr(
                f"max(finished) FILTER (WHERE type IN {BASE_BACKUP_TYPES}) AS last_full"
            ),
            expr("max(finished) FILTER (WHERE type = 'L') AS last_log"),
            expr(
                f"max({millis_between('previous', 'finished')}) div 1000 AS longest_gap_seconds"
            ),
        )
    )
    databases = catalog.where(
        f"database_id != {TEMP_DATABASE_ID} AND source_database_id IS NULL"
    )
    return (
        look_up(
            databases.withColumnRenamed("name", "database_name"),
            as_of,
            ["server"],
            "inner",
        )
        .join(backup_stats, database_key, "left")
        .selectExpr(
            *("server", "database_id", "database_name", "recovery_model", "as_of"),
            "coalesce(backups, 0) AS backups",
            *("last_backup", "last_full", "last_log"),
            f"{millis_between('last_backup', 'as_of')} div 1000 AS exposure_seconds",
            "longest_gap_seconds",
        )
    )
