"""Unsupervised anomaly scoring for payments in the feed."""

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    from_json,
    get,
    greatest,
    hour,
    lit,
    struct,
    when,
    zeroifnull,
)

from riskframe.folders import materialize
from riskframe.models.features import SIGNALS, build_message_features
from riskframe.operators.feed import get_latest_transactions
from riskframe.operators.ordered import SplitWindow

_BINS = 256


def anomaly_scores(feed_df: DataFrame) -> DataFrame:
    """Score and rank every transaction, and report its top contributing signal.

    Each signal contributes the negative log of its empirical tail probability (the fraction of payments at least
    as extreme), as in ECOD (Li et al., 2022). Probabilities are estimated from fixed-size histograms; for hour of
    day, lower-volume hours are more extreme. Rank 1 is the most anomalous payment.
    """
    bins = _bin_signals()
    payments_df = get_latest_transactions(
        build_message_features(feed_df), "received_at", *SIGNALS
    )
    binned_df = materialize(
        payments_df.withColumns(bins).select("transaction_id", *bins), "binned-signals"
    )
    histograms = _histograms(binned_df.select(*bins))

    surprisal_df = binned_df.withColumns(
        {signal: _surprisal(signal, counts) for signal, counts in histograms.items()}
    )
    contributions = [
        struct(col(signal).alias("surprise"), lit(signal).alias("signal"))
        for signal in bins
    ]
    scored_df = surprisal_df.select(
        "transaction_id",
        sum(map(col, bins)).alias("anomaly_score"),
        greatest(*contributions)["signal"].alias("main_signal"),
    )
    rank_window = SplitWindow.fit(
        scored_df, [], [-col("anomaly_score"), "transaction_id"]
    )
    return rank_window.row_number(scored_df, "anomaly_rank")


def _bin_signals() -> dict[str, Column]:
    """Return a bin index expression for each signal. Higher bins are more suspicious, except for hour of day."""

    def bucketize(signal: str, baseline: float, extreme: float) -> Column:
        bin_index = floor((col(signal) - baseline) / (extreme - baseline) * _BINS)
        return (
            when(bin_index < 0, 0)
            .when(bin_index >= _BINS, _BINS - 1)
            .otherwise(bin_index)
            .cast("int")
        )

    return {
        "large_amount": bucketize("log_amount", 0, 22),
        "large_for_user": bucketize("amount_surprise", -4, 12),
        "rapid_succession": bucketize("log_pause", 16, 0),
        "new_country": bucketize("country_novelty", 0, 1),
        "new_device": bucketize("device_novelty", 0, 1),
        "quiet_hour": hour("received_at"),
    }


def _histograms(binned_df: DataFrame) -> dict[str, list[int]]:
    histograms = {signal: [0] * _BINS for signal in binned_df.columns}
    counts_df = (
        binned_df.unpivot([], binned_df.columns, "signal", "bin")
        .dropna()
        .groupBy("signal", "bin")
        .count()
    )
    for signal, bin_index, count in counts_df.collect():
        histograms[signal][bin_index] = count
    return histograms


def _surprisal(signal: str, counts: list[int]) -> Column:
    if signal == "quiet_hour":
        tail_counts = [
            sum(other for other in counts if other <= count) for count in counts
        ]
    else:
        tail_counts = [sum(counts[bin_index:]) for bin_index in range(_BINS)]
    surprisal_json = json.dumps(
        [math.log((sum(counts) + 1) / (tail_count + 1)) for tail_count in tail_counts]
    )
    return zeroifnull(get(from_json(lit(surprisal_json), "ARRAY<DOUBLE>"), col(signal)))
