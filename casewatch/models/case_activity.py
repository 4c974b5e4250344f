"""Forecast the number of cases that change per hour."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions import clock
from casewatch.functions.clock import HOUR

_HOUR_OF_WEEK = "weekday(hour_start) * 24 + hour(hour_start) AS hour_of_week"


def compute_hourly_activity(
    changes: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count the distinct cases that changed in each hour as ``actual``, including empty hours."""
    hours = changes.sparkSession.range((end - start) // timedelta(hours=1))
    calendar = hours.select(
        clock.add_micros(clock.at(start), F.col("id") * HOUR).alias("hour_start")
    )
    return (
        changes.filter(clock.in_time_range("changed_at", start, end))
        .select(
            clock.truncate_to_period("changed_at", HOUR).alias("hour_start"), "case_id"
        )
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(F.expr("count(DISTINCT case_id) AS actual"))
    )


def fit_weekly_profile(activity: DataFrame) -> DataFrame:
    """Compute the ``forecast`` per hour of the week as a median, which is robust to outliers."""
    return activity.groupBy(F.expr(_HOUR_OF_WEEK)).agg(
        F.median("actual").alias("forecast")
    )


def forecast(hours: DataFrame, profile: DataFrame) -> DataFrame:
    """Add the ``forecast`` for each ``hour_start``."""
    joined = hours.selectExpr("*", _HOUR_OF_WEEK).join(profile, "hour_of_week", "left")
    return joined.selectExpr(*hours.columns, "coalesce(forecast, 0) AS forecast")
