"""Behavioural checks that compare a payment with the same user's other payments. Each takes the raw feed.

Checks use the latest version of each transaction, ordered by terminal timestamp. Transactions without a user
or a valid timestamp are excluded. High-volume users are split across tasks to handle skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    signum,
    sqrt,
    try_divide,
    upper,
)

from riskframe.functions.numbers import sum_or_zero
from riskframe.functions.times import epoch_seconds, hour_start, seconds_between
from riskframe.operators.feed import get_latest_transactions, with_paid_at
from riskframe.operators.ordered import SplitWindow
from riskframe.operators.screening import ALERT_THRESHOLD

_PAYMENT_ORDER = ("paid_at", "message_id")


def user_velocity(
    feed: DataFrame, within_seconds: int = 600, max_count: int = 3
) -> DataFrame:
    """Count and sum each user's payments over a trailing window, and flag counts above ``max_count``."""
    feed = with_paid_at(feed).withColumn("second", epoch_seconds(col("paid_at")))
    user_window = SplitWindow.fit(feed, ["user_id"], ["second", "message_id"])
    rolling_totals = user_window.trailing(
        _payments_with_user_and_time(feed, "second", "amount"),
        within_seconds,
        {"recent_count": lit(1), "recent_amount": col("amount")},
    )
    flag = (col("recent_count") > max_count).alias("velocity_flag")
    return rolling_totals.select(
        "transaction_id", "user_id", "paid_at", "recent_count", "recent_amount", flag
    )


def location_jumps(feed: DataFrame, within_seconds: int = 3600) -> DataFrame:
    """Return payments made within ``within_seconds`` of the user's previous payment but in a different country."""
    feed = with_paid_at(feed).withColumn("country", upper("country"))
    payments = _payments_with_user_and_time(feed, "country").dropna(subset=["country"])
    return (
        SplitWindow.fit(feed, ["user_id"], _PAYMENT_ORDER)
        .previous(payments, ["transaction_id", "country", "paid_at"])
        .select(
            "transaction_id",
            "user_id",
            col("previous.transaction_id").alias("previous_id"),
            col("previous.country").alias("from_country"),
            col("country").alias("to_country"),
            seconds_between(col("previous.paid_at"), col("paid_at")).alias(
                "gap_seconds"
            ),
        )
        .filter(
            (col("from_country") != col("to_country"))
            & (col("gap_seconds") <= within_seconds)
        )
    )


def duplicate_charges(feed: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Return payments that repeat the same user, merchant and positive amount within ``within_seconds``."""
    feed = with_paid_at(feed)
    charge_keys = ["user_id", "merchant", "amount"]
    charges = _payments_with_user_and_time(feed, "merchant", "amount").filter(
        col("amount") > 0
    )
    return (
        SplitWindow.fit(feed, charge_keys, _PAYMENT_ORDER)
        .previous(charges.dropna(subset=["merchant"]), ["transaction_id", "paid_at"])
        .select(
            "transaction_id",
            col("previous.transaction_id").alias("previous_id"),
            *charge_keys,
            seconds_between(col("previous.paid_at"), col("paid_at")).alias(
                "gap_seconds"
            ),
        )
        .filter(col("gap_seconds") <= within_seconds)
    )


def split_payments(feed: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Return the (user, merchant, day) groups whose payments at or below ``threshold`` together exceed it."""
    return (
        _payments_with_user_and_time(with_paid_at(feed), "merchant", "amount")
        .filter(col("merchant").isNotNull() & col("amount").between(1, threshold))
        .groupBy("user_id", "merchant", col("paid_at").cast("date").alias("paid_day"))
        .agg(
            F.count("*").alias("payments"),
            F.sum("amount").alias("total_amount"),
            F.max("amount").alias("largest_amount"),
            seconds_between(F.min("paid_at"), F.max("paid_at")).alias("span_seconds"),
        )
        .filter(col("total_amount") > threshold)
    )


def amount_outliers(
    feed: DataFrame, z_threshold: float = 3, min_history: int = 5
) -> DataFrame:
    """Return positive payments whose z-score against the user's earlier ones exceeds ``z_threshold``."""
    feed = with_paid_at(feed)
    amount = col("amount").cast("long")
    count = col("history_count")
    total = col("total")
    history = SplitWindow.fit(feed, ["user_id"], _PAYMENT_ORDER).preceding(
        _payments_with_user_and_time(feed, "amount").filter(amount > 0),
        sums={
            "history_count": lit(1),
            "total": amount,
            "squares": (amount * amount).cast("decimal(27,0)"),
        },
    )
    # Compute both differences with exact integer arithmetic so identical amounts have exactly zero variance.
    decimal_count = count.cast("decimal(19,0)")
    decimal_total = total.cast("decimal(19,0)")
    scaled_diff = (decimal_count * amount - decimal_total).cast("double")
    scaled_var = (decimal_count * col("squares") - decimal_total * decimal_total).cast(
        "double"
    )
    z_score = signum(scaled_diff) * sqrt(
        try_divide(scaled_diff * scaled_diff * (count - 1), scaled_var * count)
    )
    return (
        history.filter(count >= max(min_history, 2))
        .select(
            "transaction_id",
            "user_id",
            "amount",
            "history_count",
            (total / count).alias("history_mean"),
            z_score.alias("z_score"),
        )
        .filter(col("z_score") > z_threshold)
    )


def device_bursts(feed: DataFrame, min_users: int = 3) -> DataFrame:
    """Return the (device, clock hour) groups with at least ``min_users`` users, a sign of stolen-account testing."""
    return (
        _payments_with_user_and_time(with_paid_at(feed), "device_id", "amount")
        .dropna(subset=["device_id"])
        .groupBy("device_id", hour_start(col("paid_at")).alias("hour_start"))
        .agg(
            count_distinct("user_id").alias("users"),
            F.count("*").alias("payments"),
            sum_or_zero("amount").alias("total_amount"),
        )
        .filter(col("users") >= min_users)
    )


def _payments_with_user_and_time(feed: DataFrame, *columns: str) -> DataFrame:
    payments = get_latest_transactions(feed, "user_id", *_PAYMENT_ORDER, *columns)
    return payments.dropna(subset=["user_id", "paid_at"])
