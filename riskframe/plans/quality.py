"""Data quality gates that block invalid ledger entries at the table, day or row level."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from riskframe.operators import quality
from riskframe.operators.constraints import GATED_TABLE
from riskframe.operators.joins import lookup_join
from riskframe.operators.keyed import first_per_key
from riskframe.schemas import TABLES
from riskframe.session import run_concurrently
from riskframe.sinks.catalog import publish_view
from riskframe.sinks.files import write_side_table, write_table
from riskframe.sinks.tables import StoredTable

GATED_COLUMNS = (
    "entry_id",
    "transaction_id",
    "user_id",
    "amount",
    "risk_score",
    "status",
)


def run_quality_gate(
    entries: DataFrame,
    target: str,
    include_bad_data: bool = True,
    on_pass: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Load each transaction's first entry into a new table, apply the quality rules and return the gate summary.

    ``on_pass`` is a downstream callback that receives the checked table only if every rule passes. A failed
    verdict is returned, not raised. Writes ``checked``, ``rejected``, ``counts`` and ``alert`` (the numbered
    issue report, which is empty if the gate passes).
    """
    accepted, rejected = GATED_TABLE.split(
        quality.filter_by_id_token(entries, include_bad_data)
    )
    deduplicated = first_per_key(
        accepted.select(*GATED_COLUMNS), ["transaction_id"], ["entry_id"]
    )
    checked, _ = run_concurrently(
        entries.sparkSession,
        partial(write_table, deduplicated, f"{target}/checked"),
        partial(write_side_table, rejected, f"{target}/rejected"),
    )
    counts = write_table(quality.count_rule_violations(checked), f"{target}/counts")
    issues = write_table(quality.build_issue_report(counts), f"{target}/alert")
    if on_pass and issues.isEmpty():
        on_pass(checked)
    return quality.build_gate_summary(counts)


def daily_verdict_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the table of violation counts and verdicts per booking day, from the latest run covering each day."""
    count_columns_ddl = ", ".join(
        f"{rule.name} BIGINT" for rule in quality.QUALITY_RULES
    )
    schema = f"booked_day DATE, row_count BIGINT, {count_columns_ddl}, verdict STRING"
    return StoredTable(spark, f"{target}/verdicts", schema, keys=["booked_day"])


def run_daily_quality_gate(
    entries: DataFrame, target: str, name: str | None = None
) -> DataFrame:
    """Validate each booking day, publishing the days that pass and withholding the days that fail.

    Each input day overwrites the data stored for it, regardless of its previous verdict; other days are unchanged.
    Writes ``daily_verdict_table`` and ``days``, which backs ``read_published_entries`` and ``read_held_entries``.
    Pass ``name`` to expose a catalog view of the published rows, excluding any that were replaced or withdrawn.
    """
    entries_table = _gated_entries_table(entries.sparkSession, target)
    dated = entries.withColumn("booked_day", col("booked_at").cast("date"))
    verdicts = daily_verdict_table(entries.sparkSession, target).append(
        quality.count_rule_violations(dated, ["booked_day"])
    )
    labelled = lookup_join(
        dated,
        verdicts.select("booked_day", "verdict"),
        ["booked_day"],
        match_nulls=True,
    )
    # Rebalance so that small daily partitions are written as one file and large ones are split across tasks.
    entries_table.append(labelled.hint("rebalance", "booked_day"))
    if name:
        publish_view(entries_table, name, where=f"verdict = '{quality.PASSED}'")
    return verdicts


def read_published_entries(spark: SparkSession, target: str) -> DataFrame:
    """Read entries from days that passed the quality gate. Filtering on ``booked_day`` prunes partitions."""
    return (
        _gated_entries_table(spark, target)
        .read()
        .filter(col("verdict") == quality.PASSED)
        .drop("verdict")
    )


def read_held_entries(spark: SparkSession, target: str) -> DataFrame:
    """Read entries from days that failed the quality gate."""
    return (
        _gated_entries_table(spark, target)
        .read()
        .filter(col("verdict") == quality.FAILED)
        .drop("verdict")
    )


def run_quarantine(entries: DataFrame, target: str) -> DataFrame:
    """Split entries into clean and quarantined partitions in a single write, and return the quarantined rows.

    Writes full rows with their ``reasons`` to ``entries/outcome=clean`` and ``entries/outcome=quarantined``.
    """
    outcome = when(size("reasons") > 0, "quarantined").otherwise("clean")
    labelled = quality.with_failure_reasons(entries).withColumn("outcome", outcome)
    stored = write_table(labelled, f"{target}/entries", ["outcome"])
    return stored.filter(col("outcome") == "quarantined").drop("outcome")


def _gated_entries_table(spark: SparkSession, target: str) -> StoredTable:
    schema = f"{TABLES['ledger_entries']}, verdict STRING, booked_day DATE"
    return StoredTable(
        spark,
        f"{target}/days",
        schema,
        ["booked_day"],
        partition_by=["verdict", "booked_day"],
    )
