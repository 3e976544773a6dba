"""Screening performance monitoring: summary metrics, backtests, threshold tuning, drift and audit samples."""

from collections.abc import Mapping
from functools import reduce
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from riskframe.folders import materialize
from riskframe.functions.numbers import from_cents, sum_or_zero, to_cents
from riskframe.functions.text import fill_template, format_two_decimals
from riskframe.functions.times import week_start
from riskframe.operators.ordered import SplitWindow
from riskframe.operators.screening import (
    ALERT_THRESHOLD,
    DEFAULT_POLICY,
    ScreeningPolicy,
    screen_payments,
)

# Audit sampling rate per risk tier, expressed as 1 in N payments.
AUDIT_SAMPLE_ONE_IN = MappingProxyType({"HIGH": 10, "MEDIUM": 20, "LOW": 100})


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine one-row summaries with different columns into one row. They are computed in parallel."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), summaries
    )
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def source_metrics(
    feed: DataFrame, check_results: DataFrame, users: DataFrame
) -> DataFrame:
    """Return one row of counts and ratios from the feed, the check results and the user table."""
    failed_checks = check_results.filter(col("outcome") == "fail")
    counts = combine_summaries(
        feed.agg(count_distinct("transaction_id").alias("total_transactions")),
        failed_checks.agg(
            count_distinct("transaction_id").alias("flagged_transactions")
        ),
        users.agg(count_if(col("activity_count") > 0).alias("active_users")),
    )
    return counts.withColumns(
        {
            "fraud_rate": try_divide("flagged_transactions", "total_transactions")
            * 100,
            "transactions_per_user": try_divide("total_transactions", "active_users"),
        }
    )


def format_metric_lines(metrics: DataFrame) -> DataFrame:
    """Format the ``source_metrics`` row as numbered report lines."""
    lines = [
        fill_template("Total Transactions: {}", col("total_transactions")),
        fill_template(
            "Fraud Rate: {}",
            concat(format_two_decimals(col("fraud_rate")), lit("%")),
            null_as="n/a",
        ),
        fill_template("Active Users: {}", col("active_users")),
        fill_template(
            "Transactions per User: {}",
            format_two_decimals(col("transactions_per_user")),
            null_as="n/a",
        ),
    ]
    numbered = metrics.select(posexplode(array(*lines)))
    return numbered.select((col("pos") + 1).alias("line_no"), col("col").alias("line"))


def backtest_rules(
    payments: DataFrame,
    labels: DataFrame,
    policy: ScreeningPolicy = DEFAULT_POLICY,
    threshold: int = ALERT_THRESHOLD,
) -> DataFrame:
    """Compute each screening rule's confusion matrix, precision and recall on labelled payments."""
    scorable = payments.dropna(subset=["amount"])
    screened = screen_payments(
        scorable.join(labels, "transaction_id"), policy, among=scorable
    )
    is_fraud = col("is_fraud")
    rules = {
        "high_risk": col("is_high_risk"),
        "high_tier": col("risk_tier") == "HIGH",
        "over_threshold": col("amount") > threshold,
        "blacklist": col("merchant_blacklisted"),
        "velocity": col("velocity_flag"),
        "final_flag": col("final_fraud_flag"),
    }

    def build_confusion_matrix(name: str, fired: Column) -> Column:
        return struct(
            lit(name).alias("rule_name"),
            count_if(fired & is_fraud).alias("true_pos"),
            count_if(fired & ~is_fraud).alias("false_pos"),
            count_if(~fired & is_fraud).alias("false_neg"),
            count_if(~fired & ~is_fraud).alias("true_neg"),
        )

    true_pos = col("true_pos")
    return (
        screened.agg(
            array(
                *[build_confusion_matrix(name, fired) for name, fired in rules.items()]
            ).alias("rules")
        )
        .select(inline("rules"))
        .withColumn("precision", try_divide(true_pos, true_pos + col("false_pos")))
        .withColumn("recall", try_divide(true_pos, true_pos + col("false_neg")))
    )


def compute_threshold_metrics(
    payments: DataFrame, labels: DataFrame, policy: ScreeningPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute alerts, detected fraud, precision and recall using each labelled score as an exclusive threshold."""
    by_score = (
        payments.dropna(subset=["amount"])
        .join(labels, "transaction_id")
        .groupBy(to_cents(policy.score()).alias("cents"))
        .agg(
            count("*").alias("payments"),
            count_if("is_fraud").alias("fraud"),
            sum_or_zero(when(col("is_fraud"), col("amount"))).alias("fraud_amount"),
        )
    )
    scores = materialize(by_score, "labelled-scores")
    sum_exprs = {
        "alerts": col("payments"),
        "caught": col("fraud"),
        "caught_amount": col("fraud_amount"),
    }
    cumulative = SplitWindow.fit(scores, [], [-col("cents")]).preceding(
        scores, sums=sum_exprs
    )
    return cumulative.select(
        from_cents(col("cents"), precision=12).alias("cutoff"),
        *sum_exprs,
        try_divide("caught", "alerts").alias("precision"),
        try_divide("caught", scores.select(F.sum("fraud")).scalar()).alias("recall"),
    )


def compute_weekly_psi(
    payments: DataFrame,
    policy: ScreeningPolicy = DEFAULT_POLICY,
    num_bins: int = 11,
    bin_width: int = 10,
) -> DataFrame:
    """Compute the population stability index (PSI) of each week's scores, with the first week as the baseline.

    Additive smoothing of 0.5 per bin keeps the index finite when a bin is empty.
    """
    score_bin = floor(to_cents(policy.score()) / (100 * bin_width))
    row_count = count("*")
    shares = [
        (count_if(col("bin") == index) + 0.5) / (row_count + 0.5 * num_bins)
        for index in range(num_bins)
    ]
    histograms = (
        payments.dropna(subset=["amount"])
        .withColumn("bin", least(greatest(score_bin, lit(0)), lit(num_bins - 1)))
        .groupBy(week_start(col("received_at")).alias("week_start"))
        .agg(row_count.alias("transactions"), array(*shares).alias("shares"))
    )
    with_baseline = histograms.withColumn(
        "first", histograms.select(min_by("shares", "week_start")).scalar()
    )
    terms = zip_with(
        "shares",
        "first",
        lambda actual, expected: (actual - expected) * log(actual / expected),
    )
    psi = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    return with_baseline.select("week_start", "transactions", psi.alias("psi"))


def draw_audit_sample(
    payments: DataFrame,
    tier_weights: Mapping[str, int] = AUDIT_SAMPLE_ONE_IN,
    seed: int = 0,
    policy: ScreeningPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Sample payments stratified by risk tier; ``weight`` is the inverse of the sampling probability.

    Sampling hashes the transaction id, so it is deterministic regardless of row order or retries.
    """
    weight_map = create_map(
        *[lit(value) for entry in tier_weights.items() for value in entry]
    )
    return (
        payments.select("transaction_id", policy.tier().alias("risk_tier"), "amount")
        .withColumn("weight", weight_map[col("risk_tier")])
        .filter(pmod(xxhash64("transaction_id", lit(seed)), col("weight")) == 0)
    )
