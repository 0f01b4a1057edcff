"""Daily click forecasts per channel, computed as the recent level multiplied by weekly seasonality."""

import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.session import checkpoint_reliably
from promolake.sources import inputs

HORIZON_DAYS = 28


class Lookback(NamedTuple):
    """Lookback windows for the level and weekly seasonality. Seasonality is more stable, so its window is longer."""

    level_weeks: int = 4
    pattern_weeks: int = 26


def aggregate_daily_clicks(facts: DataFrame) -> DataFrame:
    valid_facts = facts.filter(
        "channel_id IS NOT NULL AND date IS NOT NULL AND clicks >= 0"
    )
    return valid_facts.groupBy("channel_id", "date").agg(
        F.sum("clicks").alias("actual_clicks")
    )


def forecast(
    daily_clicks: DataFrame,
    start_date: datetime.date | None,
    days: int = HORIZON_DAYS,
    memory: Lookback = Lookback(),
) -> DataFrame:
    """Forecast daily clicks from `start_date` using only earlier data. Channels with no history are omitted.

    Each weekday's share of weekly clicks is the median across weeks, which makes it robust to outliers.
    """
    start = F.lit(start_date).cast("date")
    weeks_ago = F.col("weeks_ago")
    week_clicks = F.col("week_clicks")

    def sum_if(condition: Column, column: str) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    def median_share(weekday: int) -> Column:
        share = F.try_divide(F.col("weekday_clicks")[weekday], week_clicks)
        return F.zeroifnull(F.median(F.when(weeks_ago <= memory.pattern_weeks, share)))

    weekday_clicks = F.array(
        *[sum_if(F.weekday("date") == weekday, "actual_clicks") for weekday in range(7)]
    )
    # If a channel's history is shorter than the level window, average over the available weeks only.
    level_weeks = F.least(F.max(weeks_ago), F.lit(memory.level_weeks))
    level = sum_if(weeks_ago <= memory.level_weeks, "week_clicks") / level_weeks
    return (
        daily_clicks.filter(F.col("date") < start)
        .groupBy("channel_id", F.ceil(F.datediff(start, "date") / 7).alias("weeks_ago"))
        .agg(
            F.sum("actual_clicks").alias("week_clicks"),
            weekday_clicks.alias("weekday_clicks"),
        )
        .groupBy("channel_id")
        .agg(
            F.array(*[level * median_share(weekday) for weekday in range(7)]).alias(
                "week"
            )
        )
        .withColumn("date", F.explode(F.sequence(start, F.date_add(start, days - 1))))
        .select(
            "channel_id",
            "date",
            F.col("week")[F.weekday("date")].alias("forecast_clicks"),
        )
    )


def forecast_next_days(
    facts: DataFrame, days: int = HORIZON_DAYS, memory: Lookback = Lookback()
) -> DataFrame:
    """Forecast daily clicks starting the day after the latest valid fact."""
    daily_clicks = checkpoint_reliably(aggregate_daily_clicks(facts))
    return forecast(
        daily_clicks,
        daily_clicks.agg(F.date_add(F.max("date"), 1)).first()[0],
        days,
        memory,
    )


def backtest(
    facts: DataFrame, days: int = HORIZON_DAYS, memory: Lookback = Lookback()
) -> DataFrame:
    """Hold out the latest days, forecast them from earlier data, and return actual and forecast clicks."""
    daily_clicks = checkpoint_reliably(aggregate_daily_clicks(facts))
    start_date = daily_clicks.agg(F.date_sub(F.max("date"), days - 1)).first()[0]
    return (
        forecast(daily_clicks, start_date, days, memory)
        .join(daily_clicks, ["channel_id", "date"], "left")
        .select(
            "channel_id",
            "date",
            F.zeroifnull("actual_clicks").alias("actual_clicks"),
            "forecast_clicks",
        )
    )


def channel_clicks_forecast(
    spark: SparkSession,
    data_dir: str,
    level_weeks: int = Lookback().level_weeks,
    pattern_weeks: int = Lookback().pattern_weeks,
) -> DataFrame:
    """Backtest each channel's daily click forecast on the latest four weeks."""
    return backtest(
        inputs.FACTS.read(spark, data_dir), memory=Lookback(level_weeks, pattern_weeks)
    )


def channel_clicks_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each channel's daily clicks for the four weeks after the latest valid fact."""
    return forecast_next_days(inputs.FACTS.read(spark, data_dir))
