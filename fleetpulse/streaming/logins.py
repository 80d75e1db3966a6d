"""Store logins from session captures so that streams can look up an event's login without a full history scan.

A session can stay open for months, so a fixed lookback window would miss logins. Instead, a small index table
records the login dates of each session ID, and lookups read only the date partitions that could contain a match.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, regexp_replace, split

from fleetpulse.functions.times import utc_date
from fleetpulse.sources.store import Transaction, anti_join_null_safe

LOGINS_TABLE = "logins"
DAYS_TABLE = "login_days"
FILES_TABLE = "login_files"

_SESSION_KEYS = ["server", "session_id"]
_URI_SCHEME_PATTERN = "^[^/]*/+"


def ingest_logins(txn: Transaction, sessions_df: DataFrame) -> None:
    """Append logins from the unprocessed files of ``sessions_df`` and update the login date index."""
    if (new_sessions_df := _ingest_new_files(txn, sessions_df)) is None:
        return
    latest_capture = expr("max(struct(captured_at, host_name)) AS latest")
    logins_df = (
        new_sessions_df.groupBy(*_SESSION_KEYS, "login_time")
        .agg(latest_capture)
        .select(*_SESSION_KEYS, "login_time", "latest.*")
    )
    appended_df = txn.append(LOGINS_TABLE, logins_df, utc_date("login_time"))
    login_days_df = appended_df.selectExpr(
        *_SESSION_KEYS, f"array({utc_date('login_time')}) AS days"
    ).distinct()
    txn.merge(DAYS_TABLE, login_days_df, _merge_login_days)


def read_logins_before_changes(txn: Transaction, changes_df: DataFrame) -> DataFrame:
    """Read candidate logins, including the latest one for each change's ``spid`` as of its ``post_time``."""
    session_days_df = changes_df.selectExpr(
        "server", "spid AS session_id", f"{utc_date('post_time')} AS own_day"
    ).join(txn.read(DAYS_TABLE), _SESSION_KEYS)
    candidate_days_df = session_days_df.selectExpr(
        "explode(array(own_day, array_max(filter(days, day -> day < own_day)))) AS day"
    )
    return txn.read_around(LOGINS_TABLE, candidate_days_df, "day")


def _merge_login_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_SESSION_KEYS).agg(
        expr("array_distinct(flatten(collect_list(days))) AS days")
    )


def _ingest_new_files(txn: Transaction, sessions_df: DataFrame) -> DataFrame | None:
    """Mark new files as processed and return their rows, or None if there are no new files.

    A DataFrame that is not backed by files is always returned in full.
    """
    try:
        file_path_col = regexp_replace(
            sessions_df.metadataColumn("_metadata").file_path, _URI_SCHEME_PATTERN, ""
        )
    except AnalysisException:
        return sessions_df
    input_files_df = txn.spark.range(1).select(
        explode(split(lit("\n".join(sessions_df.inputFiles())), "\n")).alias("path")
    )
    paths_df = input_files_df.select(
        regexp_replace("path", _URI_SCHEME_PATTERN, "").alias("path")
    )
    txn.create(FILES_TABLE, paths_df.schema)
    new_paths = [
        path
        for (path,) in txn.append(
            FILES_TABLE, anti_join_null_safe(paths_df, txn.read(FILES_TABLE), ["path"])
        ).collect()
    ]
    return sessions_df.where(file_path_col.isin(new_paths)) if new_paths else None
