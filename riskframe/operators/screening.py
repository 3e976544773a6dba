"""Payment risk scoring, tiering, fraud checks, routing and screening summaries.

Scores are in points and have no upper bound. A payment with a null amount gets a null score, tier and
route, so it is never treated as low risk.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from riskframe.functions.numbers import exact_mean, round_to_cents, to_cents
from riskframe.operators.joins import lookup_join
from riskframe.operators.keyed import top_per_group

TIERS = ("HIGH", "MEDIUM", "LOW")
BATCH_ROUTES = ("process_high_risk", "process_medium_risk", "process_low_risk")
AUTO_APPROVE = "auto_approve"
MANUAL_REVIEW = "manual_review"
ENHANCED_VERIFICATION = "enhanced_verification"

# Amount thresholds for alerting (exclusive) and for routing to each manual queue (inclusive).
ALERT_THRESHOLD = 5000
REVIEW_THRESHOLD = 1000
VERIFICATION_THRESHOLD = 10000


@dataclass(frozen=True)
class ScreeningPolicy:
    """Merchant lists, points and thresholds for the screening rules. Merchant names must match exactly."""

    premium_merchants: Sequence[str] = ("Apple", "Amazon")
    premium_points: int = 10
    base_points: int = 5
    high_risk_above: float = 40
    high_tier_above: float = 50
    medium_tier_above: float = 25
    blacklist: Sequence[str] = ("Shell", "Starbucks")
    velocity_above: int = 3

    def __post_init__(self) -> None:
        if isinstance(self.premium_merchants, str) or isinstance(self.blacklist, str):
            raise ValueError("Merchant lists must be lists of names, not one text")
        if self.medium_tier_above > self.high_tier_above:
            raise ValueError("medium_tier_above must not be above high_tier_above")

    def score(self) -> Column:
        """Return the unrounded risk score: ``amount / 100`` plus the merchant's points."""
        is_premium = col("merchant").isin(list(self.premium_merchants))
        return col("amount") / 100.0 + when(is_premium, self.premium_points).otherwise(
            self.base_points
        )

    def is_high_risk(self) -> Column:
        """Return whether the score exceeds ``high_risk_above``, which is separate from the HIGH tier threshold."""
        return to_cents(self.score()) > _points_to_cents(self.high_risk_above)

    def tier(self) -> Column:
        """Return the risk tier. A score equal to a threshold falls in the lower tier."""
        return self.band(to_cents(self.score()), lit(1), TIERS)

    def band(self, total_cents: Column, count: Column, labels: Sequence[str]) -> Column:
        """Return the high, medium or low label for a mean score, comparing totals to avoid rounding error."""
        high, medium, low = labels
        return (
            when(total_cents > count * _points_to_cents(self.high_tier_above), high)
            .when(
                total_cents > count * _points_to_cents(self.medium_tier_above), medium
            )
            .when(total_cents.isNotNull(), low)
        )

    def is_blacklisted(self) -> Column:
        """Return whether the merchant is blacklisted, or false if the merchant is null."""
        return coalesce(col("merchant").isin(list(self.blacklist)), lit(False))


DEFAULT_POLICY = ScreeningPolicy()


def with_scores(
    payments: DataFrame, policy: ScreeningPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``risk_score``, ``is_high_risk`` and ``risk_tier``."""
    return payments.withColumns(
        {
            "risk_score": policy.score(),
            "is_high_risk": policy.is_high_risk(),
            "risk_tier": policy.tier(),
        }
    )


def with_velocity_flag(
    payments: DataFrame,
    policy: ScreeningPolicy = DEFAULT_POLICY,
    batch: Sequence[str] = ("batch_id",),
    among: DataFrame | None = None,
) -> DataFrame:
    """Add ``velocity_flag``, true when the merchant's payment count in the batch exceeds the limit.

    Null merchants form one group. Counts are aggregated and joined back because a window would send all of a
    skewed merchant's rows to one task. Pass the rows to count as ``among`` when only a subset needs the flag.
    """
    keys = [*batch, "merchant"]
    counts = (
        (payments if among is None else among)
        .groupBy(*keys)
        .agg(F.count("*").alias("_payments"))
    )
    high_velocity = counts.filter(col("_payments") > policy.velocity_above)
    joined = lookup_join(payments, high_velocity, keys, match_nulls=True)
    return joined.withColumn("velocity_flag", col("_payments").isNotNull()).drop(
        "_payments"
    )


def with_final_flag(checked: DataFrame) -> DataFrame:
    """Add ``final_fraud_flag``, true when the velocity or blacklist flag is set, regardless of the score."""
    return checked.withColumn(
        "final_fraud_flag", col("velocity_flag") | col("merchant_blacklisted")
    )


def screen_payments(
    payments: DataFrame,
    policy: ScreeningPolicy = DEFAULT_POLICY,
    batch: Sequence[str] = ("batch_id",),
    among: DataFrame | None = None,
) -> DataFrame:
    """Add risk scores and the velocity, blacklist and final flags. ``batch=()`` treats all rows as one batch."""
    checked = with_velocity_flag(with_scores(payments, policy), policy, batch, among)
    return with_final_flag(
        checked.withColumn("merchant_blacklisted", policy.is_blacklisted())
    )


def with_route(
    payments: DataFrame,
    review_from: int = REVIEW_THRESHOLD,
    verify_from: int = VERIFICATION_THRESHOLD,
) -> DataFrame:
    """Add ``route``, assigning each payment to a queue based on its amount."""
    if review_from > verify_from:
        raise ValueError("review_from must not be above verify_from")
    amount = col("amount")
    return payments.withColumn(
        "route",
        when(amount >= verify_from, ENHANCED_VERIFICATION)
        .when(amount >= review_from, MANUAL_REVIEW)
        .when(amount.isNotNull(), AUTO_APPROVE),
    )


def with_fraud_flag(payments: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Add ``is_fraud``, true when the amount is strictly above the threshold."""
    return payments.withColumn("is_fraud", col("amount") > threshold)


def build_threshold_alerts(
    payments: DataFrame, recipient: str, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Return the payments above the threshold, with a ``recipient`` column added."""
    if not recipient:
        raise ValueError("Alerts need a recipient")
    flagged = with_fraud_flag(payments, threshold).filter("is_fraud").drop("is_fraud")
    return flagged.withColumn("recipient", lit(recipient))


def summarize_by_tier(screened: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the payment count, flagged count and mean score for each tier, including empty tiers."""

    def summarize_tier(tier: str) -> Column:
        in_tier = col("risk_tier") == tier
        return struct(
            lit(tier).alias("risk_tier"),
            count_if(in_tier).alias("total"),
            count_if(in_tier & col("final_fraud_flag")).alias("flagged"),
            exact_mean(when(in_tier, col("risk_score"))).alias("avg_risk"),
        )

    tier_summaries = array(*[summarize_tier(tier) for tier in TIERS])
    return (
        screened.groupBy(*by)
        .agg(tier_summaries.alias("tiers"))
        .select(*by, inline("tiers"))
    )


def summarize_risk(scored: DataFrame) -> DataFrame:
    """Return one row with the payment count and the mean and maximum risk score."""
    return scored.agg(
        F.count("*").alias("total_cnt"),
        exact_mean(col("risk_score")).alias("avg_risk"),
        round_to_cents(F.max("risk_score")).alias("max_risk"),
    )


def route_batches(
    payments: DataFrame,
    policy: ScreeningPolicy = DEFAULT_POLICY,
    batch: Sequence[str] = ("batch_id",),
) -> DataFrame:
    """Assign each batch a processing route based on its mean score."""
    total_cents = F.sum(to_cents(policy.score()))
    scored_count = F.count("amount")
    return payments.groupBy(*batch).agg(
        scored_count.alias("scored"),
        try_divide(total_cents, 100 * scored_count).alias("mean_risk"),
        policy.band(total_cents, scored_count, BATCH_ROUTES).alias("route"),
    )


def count_check_hits(
    payments: DataFrame,
    policy: ScreeningPolicy = DEFAULT_POLICY,
    batch: Sequence[str] = ("batch_id",),
) -> DataFrame:
    """Count each check's hits per batch. ``total_flagged`` counts a payment once for each check it fails."""
    payment_count = col("payments")
    merchant_counts = payments.groupBy(*batch, "merchant").agg(
        F.count("*").alias("payments"),
        count_if(policy.is_high_risk()).alias("high_risk"),
    )
    batch_counts = merchant_counts.groupBy(*batch).agg(
        F.sum(payment_count).alias("transactions"),
        F.sum(
            when(payment_count > policy.velocity_above, payment_count).otherwise(0)
        ).alias("velocity_hits"),
        F.sum(when(policy.is_blacklisted(), payment_count).otherwise(0)).alias(
            "blacklist_hits"
        ),
        F.sum("high_risk").alias("high_risk"),
    )
    return batch_counts.withColumn(
        "total_flagged", col("velocity_hits") + col("blacklist_hits")
    )


def find_stale_high_risk(
    feed: DataFrame, policy: ScreeningPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return transactions that were high-risk in an earlier message but not in their latest scorable one."""
    message_id = col("message_id")
    score = policy.score()
    high_risk_message_id = when(policy.is_high_risk(), message_id)
    return (
        feed.dropna(subset=["transaction_id", "amount"])
        .groupBy("transaction_id")
        .agg(
            F.max(high_risk_message_id).alias("stale_message_id"),
            max_by(score, high_risk_message_id).alias("stale_score"),
            F.max(message_id).alias("latest_message_id"),
            max_by(score, message_id).alias("latest_score"),
        )
        .filter(col("stale_message_id") < col("latest_message_id"))
    )


def build_review_worklist(
    payments: DataFrame, top_n: int = 10, policy: ScreeningPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the ``top_n`` highest-risk payments per ``received_day`` in each of the two manual queues."""
    queued = with_route(with_scores(payments, policy)).filter(
        col("route") != AUTO_APPROVE
    )
    order_by = [to_cents(col("risk_score")).desc(), "transaction_id"]
    return top_per_group(queued, ["received_day", "route"], order_by, top_n).select(
        "received_day", "route", "position", "transaction_id", "amount", "risk_score"
    )


def _points_to_cents(points: float) -> float:
    return round(points * 100, 6)
