"""User risk scoring based on posting activity. Scores range from 0 to 1.

``users`` and ``posts`` are the records parsed by ``riskframe.sources.responses``.
"""

from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    row_number,
    substr,
    upper,
    when,
)

from riskframe.functions.numbers import clip_upper, exact_mean, round_to_cents
from riskframe.functions.text import fill_template, pad_left, pad_right, prefixed_id
from riskframe.functions.times import time_literal
from riskframe.operators.joins import lookup_join
from riskframe.operators.keyed import first_per_key, latest_per_key
from riskframe.operators.merge import upsert, with_surrogate_ids

# Prefixes that the risk table and the payment feed add to the user service's numeric id.
STORE_PREFIX = "API_USER_"
FEED_PREFIX = "USER"

LISTING_ORDER = ("response_id", "pos")


@dataclass(frozen=True)
class UserRiskPolicy:
    """Scaling factors and thresholds for the activity screening score and the stored risk score."""

    screen_posts: float = 20.0
    suspicious_above: float = 0.5
    activity_posts: float = 15.0
    activity_cap: float = 0.6
    score_cap: float = 0.99
    blocked_from: float = 0.8
    flagged_from: float = 0.5

    def screen_score(self, posts: Column) -> Column:
        """Return a risk score based only on the post count."""
        return clip_upper(posts / self.screen_posts, self.score_cap)

    def score(self, posts: Column, behavioral_risk: Column) -> Column:
        """Return the capped activity score plus the user service's behavioral risk, up to ``score_cap``."""
        return clip_upper(
            clip_upper(posts / self.activity_posts, self.activity_cap)
            + behavioral_risk,
            self.score_cap,
        )

    def status(self, score: Column) -> Column:
        """Return the status for an unrounded score: 0.797 is stored as 0.80 but is flagged, not blocked."""
        return (
            when(score >= self.blocked_from, "blocked")
            .when(score >= self.flagged_from, "flagged")
            .when(score.isNotNull(), "approved")
        )


DEFAULT_USER_POLICY = UserRiskPolicy()


def count_posts_by_author(posts: DataFrame) -> DataFrame:
    """Count posts per author. Posts with a null author form one group."""
    return posts.groupBy("user_id").agg(F.count("*").alias("post_count"))


def with_post_count(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Add ``post_count``, defaulting to 0. The join is null-safe, so a null id matches posts with a null author."""
    counts = count_posts_by_author(posts).withColumnRenamed("user_id", "id")
    return lookup_join(users, counts, ["id"], match_nulls=True).fillna(
        {"post_count": 0}
    )


def get_latest_user_records(users: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest record for each ``id``, according to API response order."""
    records = users.select("id", *LISTING_ORDER, *columns)
    return latest_per_key(records, ["id"], LISTING_ORDER).drop(*LISTING_ORDER)


def get_first_users(users: DataFrame, count: int | None) -> DataFrame:
    """Return the first ``count`` users in API response order, or all users if ``count`` is ``None``."""
    return users if count is None else users.orderBy(*LISTING_ORDER).limit(count)


def find_suspicious_users(
    users: DataFrame, posts: DataFrame, policy: UserRiskPolicy = DEFAULT_USER_POLICY
) -> DataFrame:
    """Return users who are suspicious based on post count alone, with their score and the reason."""
    post_count = col("post_count")
    return (
        with_post_count(users, posts)
        .select(
            col("id").alias("user_id"),
            "name",
            policy.screen_score(post_count).alias("risk_score"),
            fill_template("{} posts (high activity)", post_count).alias("reason"),
        )
        .filter(col("risk_score") > policy.suspicious_above)
    )


def is_scorable() -> Column:
    """Return whether a user record has a non-null ``id`` and ``behavioral_risk``."""
    return isnotnull("id") & isnotnull("behavioral_risk")


def build_risk_records(
    users: DataFrame, posts: DataFrame, policy: UserRiskPolicy = DEFAULT_USER_POLICY
) -> DataFrame:
    """Build a risk record for each scorable user record, keeping the ``LISTING_ORDER`` columns.

    ``risk_score`` is null when the rounded score overflows the risk table's ``decimal(3,2)`` type.
    """
    score = policy.score(col("post_count"), col("behavioral_risk"))
    return with_post_count(users.filter(is_scorable()), posts).select(
        *LISTING_ORDER,
        prefixed_id(STORE_PREFIX, col("id")).alias("user_id"),
        coalesce("username", lit("unknown")).alias("username"),
        coalesce("email", lit("unknown")).alias("email"),
        col("post_count").cast("int").alias("activity_count"),
        round_to_cents(when(F.abs(score) < 10, score))
        .try_cast("decimal(3,2)")
        .alias("risk_score"),
        policy.status(score).alias("status"),
        coalesce("company_name", lit("Unknown")).alias("company"),
    )


def merge_risk_records(
    risk_table: DataFrame, updates: DataFrame, now: datetime
) -> DataFrame:
    """Upsert ``updates`` into the risk table and return the result.

    Existing users get the new activity count, score, status and ``updated_at``, even if nothing changed.
    Their id, contact details and ``created_at`` are preserved.
    """
    timestamped = updates.withColumns(
        {
            "id": lit(None).cast("long"),
            "created_at": time_literal(now),
            "updated_at": time_literal(now),
        }
    )
    update_columns = ["activity_count", "risk_score", "status", "updated_at"]
    return with_surrogate_ids(
        upsert(risk_table, timestamped, ["user_id"], update_columns, LISTING_ORDER),
        risk_table,
    )


def count_status_transitions(risk_table: DataFrame, updates: DataFrame) -> DataFrame:
    """Count users by the status transition that ``updates`` would cause. Each user is counted once."""
    existing = first_per_key(
        risk_table.select("user_id", "id", "status"), ["user_id"], ["id"]
    )
    old_statuses = existing.select(
        "user_id", col("status").alias("old_status"), lit(True).alias("is_stored")
    )
    new_statuses = updates.select(
        "user_id", *LISTING_ORDER, col("status").alias("new_status")
    )
    presence = (
        when(col("is_stored").isNull(), "new_only")
        .when(col("response_id").isNull(), "stored_only")
        .otherwise("both")
    )
    return (
        old_statuses.join(
            latest_per_key(new_statuses, ["user_id"], LISTING_ORDER), "user_id", "full"
        )
        .groupBy(presence.alias("presence"), "old_status", "new_status")
        .agg(F.count("*").alias("users"))
    )


def build_user_profiles(users: DataFrame) -> DataFrame:
    """Return each user's latest home country and devices, keyed by the payment feed's user id."""
    latest_users = get_latest_user_records(
        users.dropna(subset=["id"]), "home_country", "devices"
    )
    user_id = prefixed_id(FEED_PREFIX, col("id"))
    devices = array_compact("devices")
    return latest_users.select(
        user_id.alias("user_id"), "home_country", devices.alias("devices")
    )


def get_blocked_users(risk_table: DataFrame) -> DataFrame:
    """Return each blocked user's ``user_risk``, keyed by the payment feed's user id."""
    stored_id = col("user_id")
    return risk_table.filter(
        (col("status") == "blocked") & stored_id.startswith(STORE_PREFIX)
    ).select(
        prefixed_id(FEED_PREFIX, substr(stored_id, lit(len(STORE_PREFIX) + 1))).alias(
            "user_id"
        ),
        col("risk_score").alias("user_risk"),
    )


def get_top_risk_users(
    risk_table: DataFrame, threshold: Decimal = Decimal("0.70"), count: int = 10
) -> DataFrame:
    """Return the top ``count`` users scoring above ``threshold``, ranked from 1. Ties are broken by ``user_id``."""
    order_by = [desc("risk_score"), "user_id"]
    top_users = (
        risk_table.filter(col("risk_score") > threshold).orderBy(*order_by).limit(count)
    )
    position = row_number().over(Window.orderBy(*order_by)).alias("position")
    return top_users.select(
        position,
        "user_id",
        "username",
        "email",
        "risk_score",
        "status",
        "activity_count",
    )


def summarize_scores(risk_table: DataFrame, *by: str) -> DataFrame:
    """Return the user count and the mean, minimum and maximum score, overall or per group."""
    score = col("risk_score")
    return risk_table.groupBy(*by).agg(
        F.count("*").alias("users"),
        exact_mean(score).alias("avg_risk"),
        round_to_cents(F.min(score)).alias("min_risk"),
        round_to_cents(F.max(score)).alias("max_risk"),
    )


def build_status_report(risk_table: DataFrame) -> DataFrame:
    """Return ``summarize_scores`` per status plus a total row, each with a formatted report ``line``."""
    user_count = col("users")
    avg_risk = col("avg_risk")
    status_line = fill_template(
        "{} | Count: {} | Avg: {} | Range: {}-{}",
        pad_right(upper("status"), 10),
        pad_left(user_count, 3),
        avg_risk,
        col("min_risk"),
        col("max_risk"),
    )
    total_line = fill_template(
        "TOTAL USERS: {} | AVERAGE RISK: {}", user_count, avg_risk
    )
    by_status = summarize_scores(risk_table, "status").withColumn("line", status_line)
    total = summarize_scores(risk_table).withColumns(
        {"is_total": lit(True), "line": total_line}
    )
    return by_status.select(lit(False).alias("is_total"), "*").unionByName(
        total, allowMissingColumns=True
    )
