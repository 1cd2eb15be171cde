"""Response-time reports: valid durations, exact and approximate medians."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from civicdesk.functions.expressions import (
    MAX_RESPONSE_DAYS,
    MICROS_PER_UNIT,
    duration_micros,
    duration_seconds,
    is_valid_duration,
    month_of,
    ratio_half_up,
)
from civicdesk.operators.median import median_bounds, median_bounds_of_counts

# DuckDB references. Durations are integer microseconds; the median of two
# middle values is kept exact as their sum s, and half-up rounding to two
# places is (100 * s + u) // (2 * u) for a unit of u microseconds.
_VALID_DURATION_ROWS_SQL = """
  SELECT *, epoch_us(closed_date) - epoch_us(created_date) AS us
  FROM service_requests
  WHERE created_date IS NOT NULL AND closed_date IS NOT NULL
    AND epoch_us(closed_date) - epoch_us(created_date) >= 0
    AND epoch_us(closed_date) - epoch_us(created_date) < 2592000000000
"""

MEDIAN_RESPONSE_DAYS_SQL = f"""
WITH v AS ({_VALID_DURATION_ROWS_SQL}),
m AS (SELECT agency, CAST(2 * quantile_cont(us, 0.5) AS HUGEINT) AS s FROM v GROUP BY agency)
SELECT agency, CAST((100 * s + 86400000000) // 172800000000 AS DOUBLE) / 100 AS median_response_days
FROM m
"""

MEDIAN_RESPONSE_HOURS_SQL = f"""
WITH v AS ({_VALID_DURATION_ROWS_SQL}),
m AS (SELECT agency, CAST(2 * quantile_cont(us, 0.5) AS HUGEINT) AS s FROM v GROUP BY agency)
SELECT agency, CAST((100 * s + 3600000000) // 7200000000 AS DOUBLE) / 100 AS median_response_hours
FROM m
"""

MEDIAN_RESPONSE_BY_BOROUGH_SQL = f"""
WITH v AS ({_VALID_DURATION_ROWS_SQL}),
m AS (SELECT borough, CAST(2 * quantile_cont(us, 0.5) AS HUGEINT) AS s, count(*) AS n
      FROM v GROUP BY borough)
SELECT borough, CAST((100 * s + 86400000000) // 172800000000 AS DOUBLE) / 100 AS median_response_days,
       n AS valid_count
FROM m
"""

MONTHLY_MEDIAN_RESPONSE_SQL = f"""
WITH v AS ({_VALID_DURATION_ROWS_SQL}),
m AS (SELECT CAST(date_trunc('month', created_date) AS DATE) AS month, agency,
             CAST(2 * quantile_cont(us, 0.5) AS HUGEINT) AS s, count(*) AS n
      FROM v GROUP BY 1, 2)
SELECT month, agency, CAST((100 * s + 3600000000) // 7200000000 AS DOUBLE) / 100 AS median_response_hours,
       n AS valid_count
FROM m
"""

DURATION_EXCLUSIONS_SQL = """
WITH d AS (SELECT agency, epoch_us(closed_date) - epoch_us(created_date) AS us FROM service_requests)
SELECT agency, count(*) AS total,
       count(*) FILTER (WHERE us IS NULL) AS no_dates,
       count(*) FILTER (WHERE us < 0) AS negative,
       count(*) FILTER (WHERE us >= 2592000000000) AS too_long,
       count(*) FILTER (WHERE us >= 0 AND us < 2592000000000) AS valid
FROM d GROUP BY agency
"""

VALID_DURATIONS_SQL = """
SELECT unique_key, agency,
       CAST(epoch_us(closed_date) - epoch_us(created_date) AS DECIMAL(24,0)) / 1000000 AS duration_seconds,
       CASE WHEN closed_date IS NULL OR created_date IS NULL THEN NULL
            ELSE epoch_us(closed_date) - epoch_us(created_date) BETWEEN 0 AND 2591999999999 END AS is_valid
FROM service_requests
"""


def valid_durations(df: DataFrame, start="created_date", end="closed_date", max_days=MAX_RESPONSE_DAYS) -> DataFrame:
    """Each row's time to close in exact seconds and whether it counts."""
    return df.select(
        "unique_key",
        "agency",
        duration_seconds(start, end).alias("duration_seconds"),
        is_valid_duration(start, end, max_days).alias("is_valid"),
    )


def median_duration(
    df: DataFrame,
    group="agency",
    unit: str = "days",
    start="created_date",
    end="closed_date",
    max_days=MAX_RESPONSE_DAYS,
    within=(),
    with_count: bool = False,
    name: str | None = None,
) -> DataFrame:
    """Exact interpolated median of valid durations per group, half-up to 2 places.

    Only rows with 0 <= end - start < max_days count. The median is taken in
    microseconds and scaled once, so hours are never derived from rounded days.
    """
    keys = [*within, group]
    rows = df.where(is_valid_duration(start, end, max_days)).select(
        *[F.col(k) for k in within if k != "month"],
        *([month_of(start).alias("month")] if "month" in within else []),
        F.col(group),
        duration_micros(start, end).alias("_micros"),
    )
    bounds = median_bounds(rows, keys, "_micros")
    per_unit = MICROS_PER_UNIT[unit]
    total = F.col("lo_value").cast("decimal(38,0)") + F.col("hi_value").cast("decimal(38,0)")
    out_name = name or f"median_response_{unit}"
    cols = [*keys, ratio_half_up(total, F.lit(2 * per_unit), 2).alias(out_name)]
    if with_count:
        cols.append(F.col("n").alias("valid_count"))
    return bounds.select(*cols)


def median_of_counts(counts: DataFrame, group="agency", unit: str = "days", value: str = "_micros",
                     count: str = "_n") -> DataFrame:
    """Exact median per group, half-up to 2 places, from counts per (group, valid duration in µs)."""
    bounds = median_bounds_of_counts(counts, [group], value, count)
    total = F.col("lo_value").cast("decimal(38,0)") + F.col("hi_value").cast("decimal(38,0)")
    name = f"median_response_{unit}"
    per_unit = MICROS_PER_UNIT[unit]
    return bounds.select(group, ratio_half_up(total, F.lit(2 * per_unit), 2).alias(name)).orderBy(
        F.desc(name), F.asc_nulls_last(group)
    )


def median_response_days(df: DataFrame, group="agency") -> DataFrame:
    return median_duration(df, group, "days").orderBy(
        F.desc("median_response_days"), F.asc_nulls_last(group)
    )


def median_response_hours(df: DataFrame, group="agency") -> DataFrame:
    return median_duration(df, group, "hours").orderBy(
        F.desc("median_response_hours"), F.asc_nulls_last(group)
    )


def median_response_by_borough(df: DataFrame) -> DataFrame:
    """Exact median days per raw borough value, NULL/''/'Unspecified' included."""
    return median_duration(df, "borough", "days", with_count=True).orderBy(F.asc_nulls_last("borough"))


def monthly_median_response(df: DataFrame, group="agency") -> DataFrame:
    """Exact median hours per (creation month, agency)."""
    return median_duration(
        df.where(F.col("created_date").isNotNull()), group, "hours", within=("month",), with_count=True
    ).orderBy("month", F.asc_nulls_last(group))


def duration_exclusions(df: DataFrame, group="agency", start="created_date", end="closed_date",
                        max_days=MAX_RESPONSE_DAYS) -> DataFrame:
    """Per group: total rows and why each is kept or left out of the medians."""
    s, e = F.col(start), F.col(end)
    no_dates = s.isNull() | e.isNull()
    negative = e < s
    too_long = (e - s) >= F.expr(f"INTERVAL {int(max_days)} DAYS")
    valid = is_valid_duration(start, end, max_days)
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(no_dates).alias("no_dates"),
        F.count_if(negative).alias("negative"),
        F.count_if(too_long).alias("too_long"),
        F.count_if(valid).alias("valid"),
    )


def approx_median_response(df: DataFrame, group="agency", accuracy: int = 10_000) -> DataFrame:
    """Approximate median hours per group from a mergeable quantile sketch.

    ``percentile_approx`` returns an actual value whose rank is within
    n / accuracy of the middle rank; the default keeps that under 0.01 %.
    """
    hours = duration_micros().cast("double") / F.lit(float(MICROS_PER_UNIT["hours"]))
    rows = df.where(is_valid_duration()).select(F.col(group), hours.alias("_h"))
    return rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("valid_count"),
        F.percentile_approx("_h", 0.5, accuracy).alias("approx_median_hours"),
    )
