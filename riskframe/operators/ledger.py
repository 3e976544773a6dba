"""Ledger reports and reconciliation against the feed and the external processor's records."""

from dataclasses import dataclass
from datetime import time, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    isnull,
    lit,
    struct,
    when,
)

from riskframe.functions.arrays import first_matching_label
from riskframe.functions.numbers import exact_mean
from riskframe.functions.text import fill_template, format_money
from riskframe.operators.joins import lookup_join
from riskframe.operators.keyed import Order, first_per_key, latest_per_key, nulls_last
from riskframe.operators.ordered import SplitWindow

# Matches the tags that analysts manually add to transaction ids.
MANUAL_TAG_PATTERN = "(?i)_(in)?valid_"


@dataclass(frozen=True)
class EntryListSpec:
    """Filter and output columns for a list of entries whose ``measure`` exceeds a threshold, highest first."""

    measure: str
    above: Decimal | int
    columns: tuple[str, ...]

    def applies(self) -> Column:
        """Return the predicate that selects entries above the threshold."""
        return col(self.measure) > self.above

    def sorted(self, entries: DataFrame) -> DataFrame:
        """Return the matching entries in descending order of ``measure``."""
        return self._rows(entries).orderBy(*self._order())

    def numbered(self, entries: DataFrame) -> DataFrame:
        """Return the matching entries with a 1-based ``position``, avoiding a single-partition sort."""
        filtered = self._rows(entries)
        numbered = SplitWindow.fit(filtered, [], self._order()).row_number(
            filtered, "position"
        )
        return numbered.select("position", *filtered.columns)

    def _rows(self, entries: DataFrame) -> DataFrame:
        return entries.filter(self.applies()).select(
            "entry_id", "transaction_id", *self.columns
        )

    def _order(self) -> Order:
        return [-col(self.measure), *nulls_last("transaction_id"), "entry_id"]


HIGH_RISK_LIST = EntryListSpec(
    "risk_score", Decimal("0.80"), ("amount", "risk_score", "status")
)
HIGH_VALUE_LIST = EntryListSpec("amount", 5000, ("amount", "user_id", "risk_score"))


def with_value_line(entries: DataFrame) -> DataFrame:
    """Add a ``line`` column that formats each entry as ``TXN_1: $12,500.00 by USER7 (Risk: 0.50)``."""
    fields = [
        col("transaction_id"),
        format_money(col("amount")),
        col("user_id"),
        col("risk_score"),
    ]
    return entries.withColumn(
        "line", fill_template("{}: ${} by {} (Risk: {})", *fields, null_as="None")
    )


def status_breakdown(
    entries: DataFrame,
    high_risk: EntryListSpec = HIGH_RISK_LIST,
    high_value: EntryListSpec = HIGH_VALUE_LIST,
) -> DataFrame:
    """Return the entry count, mean risk score, and high-risk and high-value counts per status."""
    return entries.groupBy("status").agg(
        count("*").alias("transactions"),
        exact_mean(col("risk_score")).alias("avg_risk"),
        count_if(high_risk.applies()).alias("high_risk"),
        count_if(high_value.applies()).alias("high_value"),
    )


def daily_report_with_fallback(
    external: DataFrame,
    entries: DataFrame,
    start: time = time(6),
    wait_seconds: float = 30,
    high_risk: EntryListSpec = HIGH_RISK_LIST,
) -> DataFrame:
    """Count daily payments from the external processor's on-time rows, falling back to the ledger if there are none.

    Each day's run begins at ``start`` on the next day and waits ``wait_seconds``. Each day uses a single source.
    """
    grace_period = timedelta(
        days=1,
        hours=start.hour,
        minutes=start.minute,
        seconds=start.second + wait_seconds,
    )
    is_on_time = col("delivered_at") <= col("report_day").cast("timestamp_ntz") + lit(
        grace_period
    )

    def summarize_source(source: str, condition: Column) -> Column:
        summary = struct(
            lit(source).alias("data_source"),
            count_if(condition).alias("transactions"),
            count_if(condition & high_risk.applies()).alias("high_risk"),
        )
        return when(count_if(condition) > 0, summary).alias(source)

    external_counts = external.groupBy("report_day").agg(
        summarize_source("external", is_on_time)
    )
    ledger_counts = (
        entries.dropna(subset=["booked_at"])
        .groupBy(col("booked_at").cast("date").alias("report_day"))
        .agg(summarize_source("internal", lit(True)))
    )
    report = external_counts.join(ledger_counts, "report_day", "full").withColumn(
        "used", coalesce("external", "internal")
    )
    return report.select("report_day", "used.*").fillna(
        {"data_source": "none", "transactions": 0, "high_risk": 0}
    )


def reconcile(entries: DataFrame, external: DataFrame) -> DataFrame:
    """Return transactions whose first ledger entry does not match the processor's latest record.

    A ledger-only transaction is reported only if the processor has at least one record for its booking day.
    """
    join_keys = ["transaction_id"]
    ledger_records = entries.dropna(subset=join_keys).select(
        *join_keys,
        "entry_id",
        col("amount").alias("ledger_amount"),
        col("status").alias("ledger_status"),
        col("booked_at").cast("date").alias("report_day"),
    )
    external_records = external.dropna(subset=join_keys).select(
        *join_keys,
        "delivered_at",
        col("amount").alias("external_amount"),
        col("status").alias("external_status"),
    )
    joined = first_per_key(ledger_records, join_keys, ["entry_id"]).join(
        latest_per_key(
            external_records,
            join_keys,
            ["delivered_at", "external_amount", "external_status"],
        ),
        join_keys,
        "full",
    )
    finding = first_matching_label(
        {
            "only_external": isnull("entry_id"),
            "only_ledger": isnull("delivered_at"),
            "amount_differs": ~equal_null("ledger_amount", "external_amount"),
            "status_differs": ~equal_null("ledger_status", "external_status"),
        }
    )
    findings = joined.withColumn("finding", finding).dropna(subset=["finding"])
    reported_days = (
        external.select("report_day").distinct().withColumn("day_reported", lit(True))
    )
    return (
        lookup_join(findings, reported_days, ["report_day"])
        .filter((col("finding") != "only_ledger") | col("day_reported"))
        .select(
            *join_keys,
            "finding",
            "ledger_amount",
            "external_amount",
            "ledger_status",
            "external_status",
        )
    )


def find_ledger_feed_mismatches(entries: DataFrame, feed: DataFrame) -> DataFrame:
    """Return transactions whose first ledger entry does not match the latest feed message, with a ``finding``.

    ``not_in_feed``, ``user_differs`` and ``amount_differs`` mean that no message has the booked user and amount, so
    the payment was never screened as booked. ``corrected_later`` means an earlier message matched. ``tagged_id``
    means the id was edited manually, so it cannot be in the feed. Feed amounts are whole units, so differences of
    less than one unit are ignored.
    """
    join_keys = ["transaction_id"]
    ledger_records = entries.dropna(subset=join_keys).select(
        *join_keys,
        "entry_id",
        col("user_id").alias("ledger_user"),
        col("amount").alias("ledger_amount"),
    )
    messages = feed.withColumnsRenamed(
        {"user_id": "feed_user", "amount": "feed_amount"}
    )
    same_user = equal_null("ledger_user", "feed_user")
    within_tolerance = F.abs(col("ledger_amount") - col("feed_amount")) < 1
    is_match = same_user & coalesce(
        within_tolerance, equal_null("ledger_amount", "feed_amount")
    )

    first_entries = first_per_key(ledger_records, join_keys, ["entry_id"])
    latest = F.max(struct("message_id", "feed_user", "feed_amount")).alias("newest")
    compared = (
        lookup_join(messages, first_entries, join_keys, "inner")
        .groupBy(*join_keys)
        .agg(latest, F.max(is_match).alias("ever_agreed"))
    )
    finding = first_matching_label(
        {
            "tagged_id": isnull("message_id")
            & col("transaction_id").rlike(MANUAL_TAG_PATTERN),
            "not_in_feed": isnull("message_id"),
            "corrected_later": ~is_match & col("ever_agreed"),
            "user_differs": ~same_user,
            "amount_differs": ~is_match,
        }
    )
    joined = first_entries.join(
        compared.select(*join_keys, "newest.*", "ever_agreed"), join_keys, "left"
    )
    return (
        joined.withColumn("finding", finding)
        .dropna(subset=["finding"])
        .drop("ever_agreed")
    )
