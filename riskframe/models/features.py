"""Point-in-time features that compare each payment with its user's history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    log,
    log1p,
    try_divide,
    upper,
    when,
)

from riskframe.functions.times import epoch_seconds, seconds_between
from riskframe.operators.feed import deduplicate_messages
from riskframe.operators.ordered import SplitWindow

SIGNALS = (
    "log_amount",
    "amount_surprise",
    "log_pause",
    "daily_pace",
    "country_novelty",
    "device_novelty",
)


def build_message_features(feed_df: DataFrame) -> DataFrame:
    """Return one row per message with ``SIGNALS``, computed only from messages received up to that point.

    ``amount_surprise`` is the deviation from the user's mean log amount, ``log_pause`` is the log time since their
    previous message, ``daily_pace`` is their messages per day so far, and the novelty signals are the fraction of
    their messages from a different country or device. A signal is null when there is nothing to compare against.
    """
    feed_df = feed_df.withColumn("country", upper("country"))
    partition_keys = (["user_id"], ["user_id", "country"], ["user_id", "device_id"])
    order_cols = ["received_at", "message_id"]
    keys_df = feed_df.select("user_id", "country", "device_id", *order_cols)
    user_window, country_window, device_window = SplitWindow.fit_several(
        keys_df, partition_keys, order_cols
    )
    log_amount = col("log_amount")
    prior_count = col("earlier")
    received_epoch = epoch_seconds(col("received_at"))
    messages_df = deduplicate_messages(
        feed_df,
        "transaction_id",
        "user_id",
        "amount",
        "merchant",
        "country",
        "device_id",
        "received_at",
    ).withColumn("log_amount", log("amount"))
    messages_df = user_window.preceding(
        user_window.settled(messages_df),
        sums={
            "earlier": lit(1),
            "priced": log_amount.isNotNull().cast("int"),
            "log_total": log_amount,
        },
        maxima={"last_seen": col("received_at"), "minus_first_second": -received_epoch},
    )
    messages_df = country_window.preceding(
        country_window.settled(messages_df), sums={"same_country": lit(1)}
    )
    messages_df = device_window.preceding(
        device_window.settled(messages_df), sums={"same_device": lit(1)}
    )

    def compute_novelty(column: str, match_count_col: str) -> Column:
        return when(
            isnotnull(column) & (prior_count > 0),
            (prior_count - col(match_count_col)) / (prior_count + 1),
        )

    history_features = {
        "amount_surprise": log_amount - try_divide("log_total", "priced"),
        "log_pause": log1p(seconds_between(col("last_seen"), col("received_at"))),
        "daily_pace": prior_count
        / (1 + (received_epoch + col("minus_first_second")) / 86_400),
        "country_novelty": compute_novelty("country", "same_country"),
        "device_novelty": compute_novelty("device_id", "same_device"),
    }
    return messages_df.select(
        "message_id",
        "transaction_id",
        "merchant",
        "received_at",
        "log_amount",
        *[
            when(isnotnull("user_id"), signal).alias(name)
            for name, signal in history_features.items()
        ],
    )
