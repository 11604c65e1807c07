"""Forecast daily views per department."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    datediff,
    explode,
    lit,
    sequence,
    try_divide,
    zeroifnull,
)

from clicksieve.analytics.traffic import with_event_date
from clicksieve.scratch import materialize
from clicksieve.sources.inputs import read_input


def forecast_views(
    views: DataFrame, start: dt.date, days: int = 7, half_life_days: float = 21
) -> DataFrame:
    """Return forecast and actual views for `days` days from `start`, fitted on earlier views.

    Each forecast is the shop-wide mean for that weekday times the department's share of views,
    so small departments inherit the overall weekly seasonality. Both factors weight past days
    by exponential decay with a half-life of `half_life_days`.
    """
    valid_views = views.dropna(subset=["event_timestamp", "department_name"])
    counts = (
        with_event_date(valid_views).groupBy("department_name", "event_date").count()
    )
    daily_views = materialize(counts, "daily-views")

    history = daily_views.filter(col("event_date") < start)
    age_days = datediff(history.agg(F.max("event_date")).scalar(), "event_date")
    history = history.withColumn("weight", F.pow(0.5, age_days / half_life_days))
    weighted_views = F.sum(col("weight") * col("count"))
    daily_totals = history.groupBy("event_date", "weight").agg(
        F.sum("count").alias("count")
    )
    weighted_mean = try_divide(weighted_views, F.sum("weight"))
    weighted_total, overall_mean = daily_totals.agg(
        weighted_views, weighted_mean
    ).first()
    weekday = F.weekday("event_date")
    weekday_means = daily_totals.groupBy(weekday.alias("weekday")).agg(
        weighted_mean.alias("level")
    )

    horizon = sequence(lit(start), lit(start + dt.timedelta(days - 1)))
    shares = history.groupBy("department_name").agg(
        (weighted_views / weighted_total).alias("share")
    )
    return (
        shares.withColumn("event_date", explode(horizon))
        .join(broadcast(weekday_means), weekday == col("weekday"), "left")
        .join(daily_views, ["department_name", "event_date"], "left")
        .select(
            "department_name",
            "event_date",
            zeroifnull("count").alias("actual_views"),
            (col("share") * coalesce("level", lit(overall_mean))).alias(
                "forecast_views"
            ),
        )
    )


def forecast_department_traffic(
    spark: SparkSession, sf_dir: str, start: dt.date = dt.date(2025, 11, 16)
) -> DataFrame:
    """Run `forecast_views` on production clicks for the week beginning on `start`."""
    return forecast_views(read_input(spark, sf_dir, "prod_clicks"), start)
