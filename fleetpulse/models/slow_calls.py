"""Expected call duration given resource usage, to distinguish slow calls from those that simply do more work.

Log duration is regressed on log CPU time and log logical reads across the whole fleet. Each
server, and each object on it, then gets its median residual as a correction. Medians keep slow calls
in the training data from inflating the threshold for later ones.
"""

import itertools
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fleetpulse.cluster import checkpoint

SLOW_FACTOR = 10

# Shrinkage priors: the call count at which a server's or object's own median gets half the weight in its correction.
SERVER_PRIOR = 3
OBJECT_PRIOR = 20

_FEATURE_COLUMNS = ("log_cpu", "log_reads")
_OBJECT_KEY = ["server", "event_name", "object_name"]


def _with_log_features(completions: DataFrame) -> DataFrame:
    return completions.where("duration > 0").selectExpr(
        "event_id",
        "event_time",
        "server",
        "coalesce(event_name, '') AS event_name",
        "coalesce(object_name, '') AS object_name",
        "duration",
        "ln(duration) AS log_duration",
        "log1p(cpu_time) AS log_cpu",
        "log1p(logical_reads) AS log_reads",
    )


def fit_duration_model(history: DataFrame) -> str:
    """Fit ``log_duration`` by least squares and return the prediction as a SQL expression that is never null.

    A single scan aggregates the normal equations, with one row per combination of non-null features. A model is fitted
    for each feature subset, so a call with a missing feature is predicted from the remaining ones.
    """
    terms = ["1", *_FEATURE_COLUMNS, "log_duration"]
    cross_products = ", ".join(
        f"double(sum(CAST({a} * {b} AS DECIMAL(14, 8))))" for a in terms for b in terms
    )
    by_null_pattern = history.groupBy(
        *(
            expr(f"{feature} IS NOT NULL AS has_{feature}")
            for feature in _FEATURE_COLUMNS
        )
    )
    groups = sorted(
        by_null_pattern.agg(expr(f"array({cross_products}) AS sums")).collect()
    )
    predictions = []
    for num_features in range(len(_FEATURE_COLUMNS), -1, -1):
        for features in itertools.combinations(_FEATURE_COLUMNS, num_features):
            group_sums = [
                group.sums
                for group in groups
                if all(group[f"has_{feature}"] for feature in features)
            ]
            if group_sums:
                term_idx = [terms.index(term) for term in ("1", *features)]
                sums = (
                    np.array(group_sums, dtype=float)
                    .sum(axis=0)
                    .reshape(len(terms), -1)[term_idx]
                )
                weights = np.linalg.lstsq(sums[:, term_idx], sums[:, -1], rcond=1e-9)[
                    0
                ].tolist()
                predictions.append(
                    " + ".join(
                        f"{weight!r}D * {terms[i]}"
                        for weight, i in zip(weights, term_idx)
                    )
                )
    return f"coalesce({', '.join([*predictions, '0D'])})"


def fit_corrections(residuals: DataFrame) -> DataFrame:
    """Return each object's ``correction``: its median residual, shrunk towards the server's when it has few calls."""
    server_stats = residuals.groupBy("server").agg(
        expr(
            f"median(residual) * count(residual) / (count(residual) + {SERVER_PRIOR}) AS of_server"
        )
    )
    object_stats = residuals.groupBy(*_OBJECT_KEY).agg(
        expr("median(residual) AS of_object"),
        expr(f"count(residual) / (count(residual) + {OBJECT_PRIOR}) AS trust"),
    )
    correction = "coalesce(trust * of_object + (1 - trust) * of_server, of_server, 0) AS correction"
    return object_stats.join(server_stats, "server").selectExpr(
        *_OBJECT_KEY, correction
    )


def flag_slow_calls(
    completions: DataFrame, since: datetime, factor: float = SLOW_FACTOR
) -> DataFrame:
    """Return ``expected_us`` and ``is_slow`` for each call from ``since`` onwards, training only on earlier calls."""
    calls = checkpoint(
        _with_log_features(completions).withColumn(
            "is_history", col("event_time") < since
        )
    )
    prediction = fit_duration_model(calls.where("is_history"))

    # Rounding limits the exact median to a few thousand distinct values, regardless of the number of calls.
    residual = f"IF(is_history, rint((log_duration - {prediction}) * 100) / 100, NULL) AS residual"
    corrections = checkpoint(fit_corrections(calls.selectExpr(*_OBJECT_KEY, residual)))
    expected_duration = (
        f"least(greatest(exp({prediction} + correction), 1), 1e18) AS expected_us"
    )
    return (
        calls.where("NOT is_history")
        .join(corrections, _OBJECT_KEY)
        .selectExpr("event_id", "server", "duration", expected_duration)
        .withColumn("is_slow", col("duration") > factor * col("expected_us"))
    )
