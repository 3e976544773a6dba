"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Implements Learn then Test (Angelopoulos, Bates, Candès, Jordan and Lei, 2021) per stratum:

1. Hold out most labelled documents. Estimate each signal's median and spread from all other documents, and use
   them to build a sequence of candidate cutoffs from lenient to strict.
2. Compute an exact binomial upper bound on each candidate's false rejection rate from the good documents in the
   holdout. Certify candidates in order until a bound exceeds the allowed risk. Fixed-sequence testing needs no
   multiple-testing correction; the error probability is split equally across strata (Bonferroni).
3. Select the certified candidate with the fewest holdout errors, breaking ties in favour of the most lenient.

If the held-out texts are a random sample of their strata, then with the stated confidence the cutoffs reject
at most ``max_false_rejection`` of the good texts that pass the base rules, in all strata simultaneously.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count_if,
    expr,
    get,
    greatest,
    lit,
    percentile,
    pmod,
    rint,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from riskframe.folders import materialize
from riskframe.llm.batches import vectorize_row_function, with_batch_columns
from riskframe.llm.binomial import clopper_pearson_upper_bound
from riskframe.llm.expressions import columns_except
from riskframe.llm.tables import broadcast_if_small, saved_steps
from riskframe.llm.text_signals import with_text_counts
from riskframe.operators.joins import lookup_join

# Each rule's signal expression (0 to 1, higher is worse) and the minimum spread to use for it.
RULES = {
    "symbols": ("n_symbols / greatest(word_chars, 1)", 0.01),
    "non_letters": ("1 - n_letters / greatest(word_chars, 1)", 0.05),
    "capitals": ("n_capitals / greatest(n_letters, 1)", 0.05),
    "duplicate_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.1),
    "short_words": ("n_words / greatest(word_chars, 1)", 0.03),
    "long_words": ("1 - n_words / greatest(word_chars, 1)", 0.02),
}

# Each candidate cutoff is the signal's median plus one of these multiples of its spread (interquartile range).
CUTOFF_MULTIPLIERS = (32.0, 24.0, 16.0, 12.0, 8.0, 6.0, 5.0, 4.0, 3.0, 2.0)


@dataclass(frozen=True)
class QualityPolicy:
    """Settings for the fixed base rules, the stratification column and the false rejection guarantee."""

    min_words: int = 10
    max_repeat_percent: int = 20
    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    holdout_percent: int = 80


def measure(docs: DataFrame, policy: QualityPolicy = QualityPolicy()) -> DataFrame:
    """Add the ``with_text_counts`` columns, ``text_hash`` and a ``base_failed`` flag for short or repetitive texts.

    Null and empty texts count as too short. Existing columns are preserved unless they share a name with an
    output column.
    """
    too_short = col("n_words") < policy.min_words
    too_repetitive = 100 * col("n_repeat_words") > policy.max_repeat_percent * col(
        "n_words"
    )
    return with_text_counts(docs).withColumns(
        {"text_hash": xxhash64("text"), "base_failed": too_short | too_repetitive}
    )


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Calibrate each stratum's ``cutoffs``, in rule order, from ``labels`` (doc_id, quality 0 or 1).

    Each ``stratum`` row also has the number of good holdout texts (``n_good``), how many of them the cutoffs reject
    (``false_rejections``) and the certified ``risk_bound``. If there are too few labels to certify any candidate,
    the cutoffs are null or the stratum has no row. Null is treated as a separate stratum. Null labels are ignored,
    a document with conflicting labels counts as good, and duplicate texts count as one trial.
    """
    doc_labels = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))
    base_passed = metrics.filter(~col("base_failed"))
    signals = base_passed.select(
        "doc_id",
        "text_hash",
        col(policy.stratum).alias("stratum"),
        _signals().alias("signals"),
    )
    is_holdout = col("good").isNotNull() & (
        pmod("text_hash", lit(100)) < policy.holdout_percent
    )

    with saved_steps(metrics.sparkSession, "quality") as save:
        signals_with_labels = save(lookup_join(signals, doc_labels, ["doc_id"]))
        candidates = save(_candidate_cutoffs(signals_with_labels.filter(~is_holdout)))
        rejection_counts = save(
            _count_rejections_per_candidate(
                signals_with_labels.filter(is_holdout), candidates
            )
        )
        alpha = (1 - policy.confidence) / max(rejection_counts.count(), 1)
        max_risk = policy.max_false_rejection
        selected = with_batch_columns(
            rejection_counts,
            "step INT, false_rejections BIGINT, risk_bound DOUBLE",
            lambda: vectorize_row_function(
                lambda _, *counts: select_cutoff_index(*counts, max_risk, alpha)
            ),
            col("stratum").cast("string"),
            *map(col, ["n_good", "good_rejected", "bad_rejected"]),
        )
        cutoffs = lookup_join(
            selected, candidates, ["stratum"], match_nulls=True
        ).select(
            "stratum",
            get("ladder", "step").alias("cutoffs"),
            "n_good",
            "false_rejections",
            "risk_bound",
        )
        return materialize(cutoffs, "quality-cutoffs")


def select_cutoff_index(
    n_good: int,
    good_rejected: Sequence[int],
    bad_rejected: Sequence[int],
    max_risk: float,
    alpha: float,
) -> tuple[int | None, int, float]:
    """Return the best certified candidate's index, false rejection count and risk bound.

    If none is certified, return ``(None, 0, 0.0)``: without a cutoff there is no risk of false rejection.
    """
    certified = []
    for i, false_rejections in enumerate(good_rejected):
        bound = clopper_pearson_upper_bound(false_rejections, n_good, alpha)
        if bound > max_risk:
            break
        certified.append((i, false_rejections, bound))
    return min(
        certified,
        key=lambda candidate: candidate[1] - bad_rejected[candidate[0]],
        default=(None, 0, 0.0),
    )


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Add ``failed_rules`` (rules whose cutoff is exceeded) and ``kept`` (all cutoffs and base rules passed).

    A signal equal to its cutoff passes. In a stratum without cutoffs, only the base rules apply. Rows are evaluated
    independently, including duplicates. Existing columns are preserved unless they share a name with an output column.
    """
    row = struct(*columns_except(metrics, ["failed_rules", "kept"]))
    rows = metrics.select(
        row.alias("row"),
        col(policy.stratum).alias("stratum"),
        _signals().alias("signals"),
    )
    cutoff_lookup = broadcast_if_small(cutoffs.select("stratum", "cutoffs"))
    failed_rules = [
        when(col("signals")[i] > col("cutoffs")[i], lit(rule))
        for i, rule in enumerate(RULES)
    ]
    return (
        lookup_join(rows, cutoff_lookup, ["stratum"], match_nulls=True)
        .select("row.*", array_compact(array(*failed_rules)).alias("failed_rules"))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )


def _signals() -> Column:
    return array(*[expr(signal) for signal, _ in RULES.values()])


def _candidate_cutoffs(signals: DataFrame) -> DataFrame:
    """Compute candidate cutoffs per stratum. Rounding caps the exact percentile's histogram at 1,001 values."""
    signal_stats = []
    for i, (_, min_spread) in enumerate(RULES.values()):
        quartiles = percentile(rint(col("signals")[i] * 1000) / 1000, [0.25, 0.5, 0.75])
        spread = greatest(quartiles[2] - quartiles[0], lit(min_spread))
        signal_stats.append(
            struct(quartiles[1].alias("median"), spread.alias("spread"))
        )
    candidates = transform(
        lit(list(CUTOFF_MULTIPLIERS)),
        lambda multiplier: transform(
            "norms", lambda stats: stats.median + multiplier * stats.spread
        ),
    )
    return (
        signals.groupBy("stratum")
        .agg(array(*signal_stats).alias("norms"))
        .select("stratum", candidates.alias("ladder"))
    )


def _count_rejections_per_candidate(
    holdout: DataFrame, candidates: DataFrame
) -> DataFrame:
    def exceeds_any_cutoff(cutoffs: Column) -> Column:
        return array_contains(
            zip_with("signals", cutoffs, lambda signal, cutoff: signal > cutoff), True
        )

    def count_rejections(condition: Column) -> Column:
        return array(
            *[
                count_if(condition & col("rejected")[i])
                for i in range(len(CUTOFF_MULTIPLIERS))
            ]
        )

    is_good = col("good")
    distinct_texts = holdout.groupBy("stratum", "text_hash", "signals").agg(
        F.max(is_good).alias("good")
    )
    return (
        lookup_join(distinct_texts, candidates, ["stratum"], "inner", match_nulls=True)
        .withColumn("rejected", transform("ladder", exceeds_any_cutoff))
        .groupBy("stratum")
        .agg(
            count_if(is_good).alias("n_good"),
            count_rejections(is_good).alias("good_rejected"),
            count_rejections(~is_good).alias("bad_rejected"),
        )
    )
