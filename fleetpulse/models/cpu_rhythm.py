"""Daily CPU seasonality per server, and the hourly load forecast based on it.

The model is a mean level, plus one daily harmonic, plus a correction for each hour of the day. The harmonic interpolates
hours that no capture covers; the corrections dominate where there is enough history to show, say, a nightly job.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fleetpulse.cluster import checkpoint
from fleetpulse.functions.times import HOUR, period_index, period_start

# Ridge penalty on the harmonic's amplitude, and the sample count at which an hourly correction gets half weight.
HARMONIC_PENALTY = 3
CORRECTION_PRIOR = 240

# Fallback forecast when no server has any history.
DEFAULT_CPU_PCT = 50.0

_SINE = "CAST(sin(radians(15 * hour)) AS DECIMAL(7, 6))"
_COSINE = "CAST(cos(radians(15 * hour)) AS DECIMAL(7, 6))"


def aggregate_hourly_load(samples: DataFrame) -> DataFrame:
    """Return the count and ``total`` of distinct CPU readings per server and UTC hour."""
    return (
        samples.where("server_pct IS NOT NULL")
        .selectExpr("server", "event_time", "server_pct")
        .distinct()
        .groupBy("server", expr(f"{period_start('event_time', HOUR)} AS hour_start"))
        .agg(expr("count(*) AS samples"), expr("sum(server_pct) AS total"))
        .selectExpr("*", f"pmod({period_index('hour_start', HOUR)}, 24) AS hour")
    )


def fit_daily_seasonality(history: DataFrame) -> DataFrame:
    """Return ``predicted_pct`` per server for all 24 hours of the day, fitted on ``aggregate_hourly_load`` output."""
    hourly_totals = history.groupBy("server", "hour").agg(
        expr("sum(samples) AS n"), expr("sum(total) AS y")
    )

    def centred_product_sum(a: str, b: str, product: str) -> str:
        return f"double(sum({product})) - double(sum({a})) * double(sum({b})) / sum(n)"

    # The centred sums of squares and products of sine (s), cosine (c) and load (y) give the harmonic in closed form.
    moments = (
        hourly_totals.selectExpr("*", f"{_SINE} AS s", f"{_COSINE} AS c")
        .groupBy("server")
        .agg(
            expr("sum(y) / sum(n) AS level"),
            expr("double(sum(n * s)) / sum(n) AS mean_s"),
            expr("double(sum(n * c)) / sum(n) AS mean_c"),
            expr(
                f"{centred_product_sum('n * s', 'n * s', 'n * s * s')} + {HARMONIC_PENALTY} AS ss"
            ),
            expr(
                f"{centred_product_sum('n * c', 'n * c', 'n * c * c')} + {HARMONIC_PENALTY} AS cc"
            ),
            expr(f"{centred_product_sum('n * s', 'n * c', 'n * s * c')} AS sc"),
            expr(f"{centred_product_sum('n * s', 'y', 'y * s')} AS sy"),
            expr(f"{centred_product_sum('n * c', 'y', 'y * c')} AS cy"),
        )
    )
    harmonic_fit = f"""level + ((sy * cc - cy * sc) * ({_SINE} - mean_s) + (cy * ss - sy * sc) * ({_COSINE} - mean_c))
                       / (ss * cc - sc * sc)"""
    correction = f"coalesce((y - n * wave) / (n + {CORRECTION_PRIOR}), 0)"
    return (
        moments.selectExpr("*", "explode(sequence(0L, 23L)) AS hour")
        .selectExpr("server", "hour", f"{harmonic_fit} AS wave")
        .join(hourly_totals, ["server", "hour"], "left")
        .selectExpr(
            "server",
            "hour",
            f"least(greatest(wave + {correction}, 0), 100) AS predicted_pct",
        )
    )


def forecast_cpu(samples: DataFrame, since: datetime) -> DataFrame:
    """Return the actual and forecast load for each hour from ``since`` onwards, training only on earlier hours.

    ``since`` must be on the hour. Servers without history fall back to the fleet mean.
    """
    if since.timestamp() % HOUR:
        raise ValueError("a forecast must start on the hour")
    hourly_load = checkpoint(aggregate_hourly_load(samples))
    history = hourly_load.where(col("hour_start") < since)
    recent = hourly_load.where(col("hour_start") >= since)
    (fleet_mean,) = history.selectExpr(
        f"coalesce(sum(total) / sum(samples), {DEFAULT_CPU_PCT})"
    ).first()
    return (
        recent.join(fit_daily_seasonality(history), ["server", "hour"], "left")
        .selectExpr(
            "server",
            "hour_start",
            "samples",
            "total / samples AS actual_pct",
            "predicted_pct",
        )
        .fillna(min(max(fleet_mean, 0.0), 100.0), ["predicted_pct"])
    )
