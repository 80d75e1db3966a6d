"""Human-readable advice for health findings, and the list of findings that are still open."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetpulse.cluster import checkpoint
from fleetpulse.functions.text import translate
from fleetpulse.operators.hot_keys import look_up
from fleetpulse.operators.timeline import merge_runs

# Problem description and recommended action for each check and non-OK verdict.
EXPLANATIONS = {
    "parallelism": {
        "unknown": (
            "The parallelism setting or the processor layout was not captured.",
            "Let the collector read the configuration and scheduler views.",
        ),
        "warn_exceeds_cpus": (
            "A query may use more processors than are online.",
            "Lower the maximum degree of parallelism to the recommended value.",
        ),
        "warn_not_recommended": (
            "The degree of parallelism does not fit the processors of a memory node.",
            "Set the maximum degree of parallelism to the recommended value.",
        ),
    },
    "numa_affinity": {
        "warn_single_cpu_node": (
            "A memory node has a single processor online, on which its connections queue.",
            "Change the affinity so that every node keeps at least two processors.",
        ),
        "warn_empty_node": (
            "A memory node has no processor online, so its memory is remote for all work.",
            "Spread the affinity evenly over the memory nodes.",
        ),
    },
    "cpu_load": {
        "warn_over_70": (
            "Processors were over 70% busy for ten minutes within the last two hours.",
            "Tune the queries that use most CPU before the load grows further.",
        ),
        "warn_over_90": (
            "Processors were over 90% busy for ten minutes within the last two hours.",
            "Find what ran at that time and tune or move it, or add processors.",
        ),
    },
    "max_memory": {
        "warn_default": (
            "No memory limit is set, so the server can starve the operating system.",
            "Set the maximum server memory to the recommended size.",
        ),
        "warn_above_ram": (
            "The memory limit is higher than the machine's RAM.",
            "Lower the maximum server memory to the recommended size.",
        ),
        "warn_above_edition": (
            "The memory limit is higher than this edition can use.",
            "Lower the maximum server memory, or move to a larger edition.",
        ),
    },
    "min_memory": {
        "warn_unset_on_vm": (
            "This virtual machine has no memory floor, so its host can take the cache away.",
            "Set a minimum server memory and reserve it on the host.",
        ),
        "info_unset_on_cluster": (
            "This clustered server has no memory floor for sharing a node after a failover.",
            "Set a minimum server memory if instances can meet on one node.",
        ),
        "warn_equals_max": (
            "The memory floor equals the limit, so the server can never give memory back.",
            "Lower the minimum server memory well below the maximum.",
        ),
        "warn_foreign_memory": (
            "The memory floor asks more of each memory node than the node has.",
            "Lower the minimum server memory below the machine's RAM.",
        ),
    },
    "free_memory": {
        "warn_low_share": (
            "Only about a twentieth of the machine's memory is free, or less.",
            "Lower the maximum server memory, or move other programs off the machine.",
        ),
        "warn_low_amount": (
            "At most 192 MB of the machine's memory is free.",
            "Add memory, or lower the maximum server memory.",
        ),
    },
    "committed_memory": {
        "info_growing": (
            "The server holds less memory than it aims for.",
            "Nothing is needed; it takes more as its cache fills.",
        ),
        "info_shrinking": (
            "The server holds more memory than it aims for and is giving some back.",
            "Check whether the limit was lowered or another program needs memory.",
        ),
    },
    "memory_sizing": {
        "warn_unknown_architecture": (
            "The processor architecture is unknown, so no memory limit can be recommended.",
            "Let the collector read the machine's architecture.",
        ),
        "warn_above_recommended": (
            "The memory limit leaves too little for the operating system and thread stacks.",
            "Lower the maximum server memory to the recommended size.",
        ),
    },
    "locked_pages": {
        "unknown": (
            "Whether the server locks its memory pages was not captured.",
            "Let the collector read the server's memory model.",
        ),
        "warn_not_locked": (
            "This old 64-bit system may page out the server's memory, which is not locked.",
            "Grant the service account the right to lock pages, and restart the service.",
        ),
        "info_recommended": (
            "Memory pages are locked, as this old 64-bit system requires.",
            "Nothing is needed; keep the setting.",
        ),
        "info_locked": (
            "Memory pages are locked, so the operating system cannot reclaim them.",
            "Nothing is needed while the memory limit leaves the system enough room.",
        ),
    },
    "firmware": {
        "warn_affected": (
            "This vendor's firmware has a known fault with this family of processors.",
            "Ask the hardware vendor for current firmware and its power settings.",
        ),
    },
    "remote_admin": {
        "info_off": (
            "The admin connection can be reached only from the machine itself.",
            "Allow remote admin connections, so that a stalled server can still be examined.",
        ),
    },
}


def with_advice(findings: DataFrame) -> DataFrame:
    """Add human-readable ``problem`` and ``advice`` columns. Both are null for OK findings."""
    texts_by_finding = {
        f"{check} {verdict}": texts
        for check, verdicts in EXPLANATIONS.items()
        for verdict, texts in verdicts.items()
    }
    problem, advice = (
        translate(
            "check_name || ' ' || verdict",
            {finding: texts[i] for finding, texts in texts_by_finding.items()},
        )
        for i in (0, 1)
    )
    return findings.selectExpr("*", f"{problem} AS problem", f"{advice} AS advice")


def get_open_findings(findings: DataFrame) -> DataFrame:
    """Return the non-OK findings from each server's latest capture, with ``open_since`` and ``servers_affected``."""
    check_key = ["server", "check_name"]
    verdict_key = ["check_name", "verdict"]
    check_results = findings.selectExpr(
        *check_key,
        "captured_at",
        "captured_at AS open_since",
        *(
            f"struct(severity, verdict) AS {alias}"
            for alias in ("opens_with", "continues_with")
        ),
        "1L AS captures",
    )
    runs = merge_runs(
        check_results,
        check_key,
        "open_since",
        ["max(captured_at) AS captured_at", "sum(captures) AS captures"],
    )
    latest_run = expr(
        "max(struct(captured_at, opens_with.severity, opens_with.verdict, open_since, captures)) AS run"
    )
    open_findings = checkpoint(
        runs.groupBy(*check_key)
        .agg(latest_run)
        .select(*check_key, "run.*")
        .where("severity != 'ok'")
    )
    server_counts = open_findings.groupBy(*verdict_key).agg(
        expr("count(*) AS servers_affected")
    )
    return with_advice(
        look_up(open_findings, server_counts, verdict_key).select(
            *open_findings.columns, "servers_affected"
        )
    )
