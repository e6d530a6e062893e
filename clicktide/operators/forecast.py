"""Forecast of daily clicks from the last weeks.

An owner's next days lie between the mean of all days and that of the same
weekday. How much weekdays matter is learned from the last week that is known.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEKS = 4
WEEK = dt.timedelta(days=7)


def recent_means(daily: DataFrame, owners: DataFrame, last_day: dt.date, first_day: dt.date) -> DataFrame:
    """For every owner and each of the seven days after ``last_day``: mean clicks of the same ``weekday`` and ``overall``.

    Means are over the last four weeks, or what there is of them since
    ``first_day``. Days without clicks count as 0, and so does an owner without any.
    """
    weeks = min(WEEKS, max(1, ((last_day - first_day).days + 1) // 7))
    ago = F.date_diff(F.lit(last_day), "date")
    recent = daily.filter((ago >= 0) & (ago < 7 * weeks))
    # The day k days ahead is the same weekday as k - 7, k - 14 and so on.
    by_weekday = recent.groupBy("user_id", (7 - ago % 7).alias("ahead")).agg((F.sum("clicks") / weeks).alias("weekday"))
    overall = recent.groupBy("user_id").agg((F.sum("clicks") / (7 * weeks)).alias("overall"))
    days = owners.select("user_id", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("ahead"))
    joined = days.join(by_weekday, ["user_id", "ahead"], "left").join(overall, "user_id", "left")
    means = [F.coalesce(name, F.lit(0.0)).alias(name) for name in ("weekday", "overall")]
    return joined.select("user_id", F.date_add(F.lit(last_day), F.col("ahead")).alias("date"), *means)


def weekday_weight(daily: DataFrame, owners: DataFrame, last_day: dt.date, first_day: dt.date) -> float:
    """How far the last known week leaned from the overall mean to that of its weekdays: 0 to 1, by least squares."""
    means = recent_means(daily, owners, last_day - WEEK, first_day).join(daily, ["user_id", "date"], "left")
    lean = F.col("weekday") - F.col("overall")
    clicks = F.coalesce("clicks", F.lit(0)) - F.col("overall")
    found = means.agg(F.sum(lean * clicks).alias("common"), F.sum(lean * lean).alias("size")).first()
    return min(1.0, max(0.0, found["common"] / found["size"])) if found["size"] else 0.0


def forecast_week(daily: DataFrame, owners: DataFrame, last_day: dt.date, first_day: dt.date) -> DataFrame:
    """``user_id``, ``date`` and ``expected_clicks`` for the seven days after ``last_day``, from days up to it."""
    weight = weekday_weight(daily, owners, last_day, first_day)
    expected = weight * F.col("weekday") + (1 - weight) * F.col("overall")
    return recent_means(daily, owners, last_day, first_day).select("user_id", "date", expected.alias("expected_clicks"))


def click_forecast(log: DataFrame) -> DataFrame:
    """Forecasts of the coming week, and of the log's last week from what was known before it, beside its real clicks."""
    daily = log.groupBy("user_id", F.to_date("event_time").alias("date")).agg(F.count("*").alias("clicks"))
    first, last = daily.agg(F.min("date"), F.max("date")).first()
    if last is None:
        first = last = dt.date(1970, 1, 1)
    owners = daily.select("user_id").distinct()
    held_out = forecast_week(daily, owners, last - WEEK, first).join(daily, ["user_id", "date"], "left")
    actual = F.coalesce("clicks", F.lit(0).cast("long")).alias("actual_clicks")
    coming = forecast_week(daily, owners, last, first)
    return held_out.select("user_id", "date", F.lit(True).alias("held_out"), "expected_clicks", actual).unionByName(
        coming.select("user_id", "date", F.lit(False).alias("held_out"), "expected_clicks", F.lit(None).cast("long").alias("actual_clicks"))
    )
