"""Queries over user service records, user activity and stored risk scores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskframe.folders import resolve_output_dir
from riskframe.functions.times import utc_now
from riskframe.operators import users
from riskframe.plans import users as jobs
from riskframe.sources.responses import read_posts, read_user_details, read_users
from riskframe.sources.tables import read_table, read_text_table


def user_risk_refresh_job(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    now: datetime | None = None,
    **options
) -> DataFrame:
    """Refresh the user risk table from the API responses and summarize it by status."""
    responses = read_text_table(spark, data_dir, "api_responses")
    seed = read_table(spark, data_dir, "user_risk_store")
    return jobs.run_user_risk_refresh(
        responses, resolve_output_dir(spark, target), now or utc_now(), seed, **options
    )


def user_risk_audit_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    now: datetime = datetime(2025, 4, 28),
    **options
) -> DataFrame:
    """Upsert user risk records at time ``now`` and return the full table with its audit timestamps."""
    responses = read_text_table(spark, data_dir, "api_responses")
    seed = read_table(spark, data_dir, "user_risk_store")
    return jobs.run_user_risk_upsert(
        responses, resolve_output_dir(spark, target), now, seed, **options
    ).select("user_id", *[column for column in seed.columns if column != "user_id"])


def activity_screen_job(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first: int = 5,
    **options
) -> DataFrame:
    """Count users, posts and users with suspiciously high post counts."""
    responses = read_text_table(spark, data_dir, "api_responses")
    counts = jobs.run_activity_screen(
        responses, resolve_output_dir(spark, target), first, **options
    )
    return (
        counts.withColumnRenamed("suspicious_first", "suspicious_first_five")
        if first == 5
        else counts
    )


def api_user_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse user list responses into typed records, including each user's position in the response."""
    records = jobs.run_user_extract(
        read_text_table(spark, data_dir, "api_responses"),
        resolve_output_dir(spark, target),
    )
    return records.select(
        "response_id", "pos", "id", "name", "username", "email", "company_name"
    )


def user_detail_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name, email and company from each single-user response."""
    return read_user_details(read_text_table(spark, data_dir, "api_responses"))


def post_counts_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per author."""
    return users.count_posts_by_author(
        read_posts(read_text_table(spark, data_dir, "api_responses"))
    )


def suspicious_users(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return users with suspiciously high post counts, each with a risk score and reason."""
    responses = read_text_table(spark, data_dir, "api_responses")
    return users.find_suspicious_users(
        users.get_latest_user_records(read_users(responses), "name"),
        read_posts(responses),
        **options
    )


def top_risk_users(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the ten stored users with the highest risk scores."""
    return users.get_top_risk_users(
        read_table(spark, data_dir, "user_risk_store"), **options
    )


def user_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stored user counts and score ranges per status and overall, with formatted report lines."""
    return users.build_status_report(read_table(spark, data_dir, "user_risk_store"))


def user_status_transitions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Preview a refresh by counting the users who would make each status transition."""
    responses = read_text_table(spark, data_dir, "api_responses")
    risk_records = users.build_risk_records(
        read_users(responses), read_posts(responses), **options
    )
    return users.count_status_transitions(
        read_table(spark, data_dir, "user_risk_store"), risk_records
    )
