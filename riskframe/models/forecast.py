"""Forecast each merchant's daily payment volume for the next week."""

from datetime import date
from statistics import median

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    date_add,
    datediff,
    floor,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from riskframe.folders import materialize
from riskframe.functions.times import time_literal
from riskframe.operators.feed import with_received_day


def volume_forecast(
    feed_df: DataFrame, merchants: DataFrame, start_date: date, additive: bool = False
) -> DataFrame:
    """Forecast each registered merchant's message volume for seven days from ``start_date``, using earlier rows.

    Daily volume is modelled as a Poisson count whose mean is the merchant's historical share of the feed-wide
    forecast. The result is the median of that distribution, which minimizes absolute error. With ``additive`` it is
    the mean, which can be summed over small merchants. ``last_week`` is the volume seven days earlier.
    """
    history_df = with_received_day(
        feed_df.filter(col("received_at") < time_literal(start_date))
    )
    by_merchant_day = history_df.groupBy(
        "merchant", datediff("received_day", lit(start_date)).alias("day")
    )
    volumes_df = by_merchant_day.agg(count_distinct("message_id").alias("volume"))
    # Spikes are poor predictors of the next week, so replace them with the merchant's median daily volume.
    volume = col("volume")
    median_volume = F.median("volume").over(Window.partitionBy("merchant"))
    adjusted_volume = when(volume > 3 * median_volume + 5, median_volume).otherwise(
        volume
    )
    daily_df = materialize(
        volumes_df.withColumn("usual", adjusted_volume), "daily-volumes"
    )

    totals = dict(daily_df.groupBy("day").agg(F.sum("usual")).collect())
    merchant_stats_df = daily_df.groupBy("merchant").agg(
        (F.sum("usual") / max(sum(totals.values()), 1)).alias("share"),
        array(*[F.sum(when(col("day") == day - 7, volume)) for day in range(7)]).alias(
            "last_week"
        ),
    )
    day = col("day")
    mean = zeroifnull("share") * col("total")
    return (
        merchants.join(merchant_stats_df, "merchant", "left")
        .select(
            "*", posexplode(lit(_forecast_daily_totals(totals))).alias("day", "total")
        )
        .select(
            "merchant_id",
            date_add(lit(start_date), day).alias("forecast_day"),
            (mean if additive else floor(mean + 1 / 3).cast("double")).alias(
                "forecast"
            ),
            zeroifnull(col("last_week")[day]).alias("last_week"),
        )
    )


def _forecast_daily_totals(totals: dict[int, float]) -> list[float]:
    """Forecast feed-wide volume for day offsets 0 to 6 from the totals at negative offsets.

    Each forecast is the median of past volumes on the same weekday, extrapolated by the median week-over-week growth.
    """
    growth_rates = [
        volume / totals[day - 7] - 1
        for day, volume in totals.items()
        if day - 7 in totals
    ]
    weekly_growth = median(growth_rates) if len(growth_rates) >= 7 else 0.0
    forecasts = []
    for day in range(7):
        same_weekday = {
            (day - past_day) // 7: volume
            for past_day, volume in totals.items()
            if (day - past_day) % 7 == 0
        }
        estimates = [
            volume * max(1 + weeks * weekly_growth, 0)
            for weeks, volume in same_weekday.items()
        ]
        is_unseen_weekday = totals and day - 7 < min(totals)
        forecasts.append(
            float(median(totals.values() if is_unseen_weekday else estimates or [0]))
        )
    return forecasts
