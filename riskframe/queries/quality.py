"""Data quality checks on the raw ledger entries."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.folders import resolve_output_dir
from riskframe.operators import quality
from riskframe.operators.constraints import LEDGER_TABLE
from riskframe.plans import quality as jobs
from riskframe.sources.tables import read_table


def quality_gate_job(
    spark: SparkSession, data_dir: str, target: str | None = None, **options
) -> DataFrame:
    """Load the entries into a new table and gate downstream processing on seven quality rules."""
    entries = read_table(spark, data_dir, "ledger_entries")
    return jobs.run_quality_gate(entries, resolve_output_dir(spark, target), **options)


def daily_quality_gate(
    spark: SparkSession, data_dir: str, target: str | None = None, **options
) -> DataFrame:
    """Validate each booking day against the quality rules and publish only the days that pass."""
    entries = read_table(spark, data_dir, "ledger_entries")
    return jobs.run_daily_quality_gate(
        entries, resolve_output_dir(spark, target), **options
    )


def ledger_quarantine_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine invalid entries and return them with every rule they violate."""
    quarantined = jobs.run_quarantine(
        read_table(spark, data_dir, "ledger_entries"), resolve_output_dir(spark, target)
    )
    return quarantined.select("entry_id", "transaction_id", "reasons")


def ledger_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each ledger table constraint in the raw entries."""
    return LEDGER_TABLE.violations(read_table(spark, data_dir, "ledger_entries"))


def quality_check_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw entries for completeness, validity and uniqueness, listing each check's issues."""
    return quality.check_results(
        quality.count_rule_violations(read_table(spark, data_dir, "ledger_entries"))
    )


def quality_issue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a numbered list of the quality rules that the raw entries violate."""
    return quality.build_issue_report(
        quality.count_rule_violations(read_table(spark, data_dir, "ledger_entries"))
    )


def ledger_id_token_filter(
    spark: SparkSession, data_dir: str, include_bad_data: bool = False, **options
) -> DataFrame:
    """Apply the quality gate's ID token filter to the entries, unless ``include_bad_data`` is set."""
    entries = read_table(spark, data_dir, "ledger_entries")
    return quality.filter_by_id_token(entries, include_bad_data, **options).select(
        *jobs.GATED_COLUMNS
    )


def ledger_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, distinct counts, skew and lengths for every column of the raw entries."""
    return quality.profile_columns(read_table(spark, data_dir, "ledger_entries"))
