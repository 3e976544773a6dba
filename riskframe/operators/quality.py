"""Data quality rules for ledger entries, with violation counts, pass/fail verdicts and column profiling."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    format_string,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    size,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType

from riskframe.functions.arrays import matching_labels
from riskframe.functions.numbers import sum_or_zero
from riskframe.operators.keyed import flag_duplicates

PASSED = "quality_passed"
FAILED = "quality_failed"


@dataclass(frozen=True)
class QualityRule:
    """A data quality rule with its check category, issue description and violation condition.

    ``breaks`` is a SQL predicate that is true for violating rows. Table-level rules omit it and count
    duplicates in the ``unique`` column instead; each null in that column counts as one violation.
    """

    name: str
    check: str
    found: str
    breaks: str | None = None
    unique: str | None = None

    def count(self) -> Column:
        """Return an aggregate expression that counts the rule's violations."""
        return (
            count_if(expr(self.breaks))
            if self.breaks
            else F.count("*") - count_distinct(self.unique)
        )

    def issue(self) -> Column:
        """Return the issue message for a ``count_rule_violations`` row, or null if the rule passed."""
        count = col(self.name)
        return when(count > 0, format_string("Found %d %s", count, lit(self.found)))


# Rules and their issue descriptions, in reporting order.
QUALITY_RULES = (
    QualityRule(
        "null_user", "completeness", "transactions with NULL user_id", "user_id IS NULL"
    ),
    QualityRule(
        "null_score",
        "completeness",
        "transactions with NULL risk_score",
        "risk_score IS NULL",
    ),
    QualityRule(
        "null_amount", "completeness", "transactions with NULL amount", "amount IS NULL"
    ),
    QualityRule(
        "negative_amount",
        "validity",
        "transactions with negative amounts",
        "amount < 0",
    ),
    QualityRule(
        "bad_score",
        "validity",
        "transactions with risk_score outside 0-1 range",
        "risk_score NOT BETWEEN 0 AND 1",
    ),
    QualityRule(
        "bad_status",
        "validity",
        "transactions with invalid status",
        "status NOT IN ('approved', 'flagged', 'blocked')",
    ),
    QualityRule(
        "duplicate_ids",
        "uniqueness",
        "duplicate transaction IDs",
        unique="transaction_id",
    ),
)


def filter_by_id_token(
    entries: DataFrame, include_bad_data: bool = True, token: str = "VALID"
) -> DataFrame:
    """If ``include_bad_data`` is false, keep only entries whose transaction id contains ``token``.

    ``VALID`` is a substring of ``INVALID``; pass ``_VALID_`` to distinguish the two.
    """
    return (
        entries
        if include_bad_data
        else entries.filter(col("transaction_id").contains(token))
    )


def fails_check(check: str, rules: Sequence[QualityRule] = QUALITY_RULES) -> Column:
    """Return whether a row violates any row-level rule of the given check."""
    return reduce(
        or_,
        [
            expr(rule.breaks)
            for rule in _group_rules_by_check(rules)[check]
            if rule.breaks
        ],
        lit(False),
    )


def count_rule_violations(
    entries: DataFrame,
    by: Sequence[str] = (),
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Compute ``row_count``, violations per rule and the ``verdict`` in a single scan, overall or per group."""
    counts = entries.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        *[rule.count().alias(rule.name) for rule in rules],
    )
    return counts.withColumn(
        "verdict", when(_total_violations(rules) == 0, PASSED).otherwise(FAILED)
    )


def build_gate_summary(
    counts: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Summarize ``count_rule_violations`` output as a pass flag per check, total violations and failed rule count."""
    return counts.select(
        col("row_count").alias("loaded_rows"),
        *[
            (_total_violations(check_rules) == 0).alias(f"{check}_passed")
            for check, check_rules in _group_rules_by_check(rules).items()
        ],
        _total_violations(rules).alias("violations"),
        size(_issue_messages(rules)).alias("issue_count"),
        "verdict",
    )


def check_results(
    counts: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Convert ``count_rule_violations`` output to one row per check, with its issue messages."""
    results = [
        struct(
            lit(check).alias("check_name"),
            (_total_violations(check_rules) == 0).alias("passed"),
            _issue_messages(check_rules).alias("issues"),
        )
        for check, check_rules in _group_rules_by_check(rules).items()
    ]
    return counts.select(inline(array(*results)))


def build_issue_report(
    counts: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Convert ``count_rule_violations`` output to one numbered row per failed rule."""
    rule_results = [
        struct(
            lit(rule.check).alias("check_name"),
            col(rule.name).alias("violations"),
            rule.issue().alias("issue"),
        )
        for rule in rules
    ]
    failed_rules = F.filter(
        array(*rule_results), lambda result: result["violations"] > 0
    )
    return counts.select(posexplode(failed_rules)).select(
        (col("pos") + 1).alias("issue_no"), "col.*"
    )


def with_failure_reasons(
    entries: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Add a ``reasons`` array listing each violated row-level rule, followed by any null or duplicate id."""
    conditions = {rule.name: expr(rule.breaks) for rule in rules if rule.breaks}
    conditions |= {
        "null_id": isnull("transaction_id"),
        "duplicate_id": col("is_repeat"),
    }
    flagged = flag_duplicates(entries, "transaction_id", "entry_id")
    return flagged.withColumn("reasons", matching_labels(conditions)).drop("is_repeat")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, top value frequency and string length stats.

    All columns are unpivoted and aggregated together, so any number of them takes one scan and one large shuffle.
    """
    value, frequency = col("value"), col("copies")
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    is_string = col("column_name").isin(string_columns)

    as_strings = df.select(*[col(name).cast("string") for name in df.columns])
    frequencies = (
        as_strings.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("copies"))
    )
    all_columns = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    return (
        frequencies.unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            sum_or_zero(when(value.isNull(), frequency)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            zeroifnull(F.max(when(value.isNotNull(), frequency))).alias("top_count"),
            when(is_string, sum_or_zero(when(value == "", frequency))).alias(
                "empty_count"
            ),
            when(is_string, F.max(length(value))).alias("max_length"),
        )
    )


def _group_rules_by_check(rules: Sequence[QualityRule]) -> dict[str, list[QualityRule]]:
    return {
        rule.check: [other for other in rules if other.check == rule.check]
        for rule in rules
    }


def _total_violations(rules: Sequence[QualityRule]) -> Column:
    return reduce(add, [col(rule.name) for rule in rules])


def _issue_messages(rules: Sequence[QualityRule]) -> Column:
    return array_compact(array(*[rule.issue() for rule in rules]))
