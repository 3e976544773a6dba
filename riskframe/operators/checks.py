"""Payment checks that depend on external service responses or user profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    explode,
    floor,
    lit,
    max_by,
    size,
    upper,
    when,
)

from riskframe.functions.arrays import matching_labels
from riskframe.functions.times import epoch_seconds, seconds_interval
from riskframe.operators.joins import lookup_join
from riskframe.operators.screening import ALERT_THRESHOLD, with_final_flag

# External checks that a large payment must pass, in reporting order.
REQUIRED_CHECKS = ("amount", "location", "velocity")
RESPONSE_TIMEOUT_SECONDS = 120


def roll_up_check_outcomes(
    results: DataFrame, checks: Sequence[str] = REQUIRED_CHECKS
) -> DataFrame:
    """Aggregate the latest response to each check per transaction. A missing response counts as a failure.

    ``report`` is true if any check passed, and ``alert`` is true if any check failed.
    """
    check_name = col("check_name")
    passed = col("outcome").eqNullSafe("pass")
    failure_conditions = {
        check: ~max_by(passed, when(check_name == check, col("result_id"))).eqNullSafe(
            True
        )
        for check in checks
    }
    failure_count = size("failed_checks")
    return (
        results.filter(col("transaction_id").isNotNull() & check_name.isin(*checks))
        .groupBy("transaction_id")
        .agg(matching_labels(failure_conditions).alias("failed_checks"))
        .select(
            "transaction_id",
            (len(checks) - failure_count).alias("passed_count"),
            "failed_checks",
            (failure_count < len(checks)).alias("report"),
            (failure_count > 0).alias("alert"),
        )
    )


def pair_check_results(results: DataFrame) -> DataFrame:
    """Join each velocity result to its transaction's latest merchant result and derive the final flag.

    ``matched`` is false for a velocity result with no merchant result.
    """
    check_name = col("check_name")
    failed = when(col("outcome") == "fail", True).when(col("outcome") == "pass", False)
    velocity_results = results.filter(check_name == "velocity").select(
        "result_id", "transaction_id", failed.alias("velocity_flag")
    )
    merchant_results = (
        results.filter(check_name == "merchant")
        .groupBy("transaction_id")
        .agg(
            max_by(failed, "result_id").alias("merchant_blacklisted"),
            lit(True).alias("matched"),
        )
    )
    paired = with_final_flag(
        lookup_join(velocity_results, merchant_results, ["transaction_id"])
    )
    return paired.fillna({"matched": False})


def check_against_profiles(
    payments: DataFrame, profiles: DataFrame, max_amount: int = ALERT_THRESHOLD
) -> DataFrame:
    """Block payments that exceed ``max_amount`` or whose country or device does not match the user's profile.

    A check with a missing input evaluates to null and does not block the payment.
    """
    failure_conditions = {
        "amount": col("amount") > max_amount,
        "location": upper("country") != upper("home_country"),
        "device": ~array_contains("devices", col("device_id")),
    }
    return (
        lookup_join(payments, profiles, ["user_id"])
        .withColumns(
            {
                f"{check}_failed": condition
                for check, condition in failure_conditions.items()
            }
        )
        .withColumn(
            "failed_checks",
            matching_labels(
                {check: col(f"{check}_failed") for check in failure_conditions}
            ),
        )
        .withColumn("blocked", size("failed_checks") > 0)
        .drop("home_country", "devices")
    )


def with_time_slot(
    payments: DataFrame, timeout: int = RESPONSE_TIMEOUT_SECONDS
) -> DataFrame:
    """Add ``slot``, the index of the ``timeout``-second time bucket that contains ``received_at``."""
    return payments.withColumn(
        "slot", floor(epoch_seconds(col("received_at")) / timeout)
    )


def aggregate_responses_by_slot(
    results: DataFrame,
    timeout: int = RESPONSE_TIMEOUT_SECONDS,
    checks: Sequence[str] = REQUIRED_CHECKS,
) -> DataFrame:
    """Aggregate check response timestamps by transaction and ``timeout``-second time slot.

    A payment's timeout window spans the rest of its own slot and the start of the next. For each check and for
    failures, only the slot's last response (``last_*``) and the next slot's first (``next_*``) are therefore
    needed. This avoids a many-to-many join between a transaction's payments and responses.
    """
    check_name = col("check_name")
    checked_at = col("checked_at")
    offset = col("ahead")
    filters = {check: check_name == check for check in checks} | {
        "failure": ~col("outcome").eqNullSafe("pass")
    }
    return (
        results.filter(col("transaction_id").isNotNull() & check_name.isin(*checks))
        .withColumn("ahead", explode(lit([0, 1])))
        .groupBy(
            "transaction_id",
            (floor(epoch_seconds(checked_at) / timeout) - offset).alias("slot"),
        )
        .agg(
            *[
                F.max(when(cond & (offset == 0), checked_at)).alias(f"last_{kind}")
                for kind, cond in filters.items()
            ],
            *[
                F.min(when(cond & (offset == 1), checked_at)).alias(f"next_{kind}")
                for kind, cond in filters.items()
            ],
        )
    )


def decide_within_timeout(
    payments: DataFrame,
    slot_responses: DataFrame,
    timeout: int = RESPONSE_TIMEOUT_SECONDS,
    checks: Sequence[str] = REQUIRED_CHECKS,
) -> DataFrame:
    """Derive each payment's decision from the responses received within ``timeout`` seconds of its arrival.

    ``payments`` must have a ``slot`` column. ``slot_responses`` may be a union of several
    ``aggregate_responses_by_slot`` outputs. The decision is ``alert`` if any on-time response is not a pass,
    ``cleared`` if every check responded, and ``timed_out`` otherwise.
    """
    join_keys = ["transaction_id", "slot"]
    kinds = [*checks, "failure"]
    received_at = col("received_at")
    response_times = slot_responses.groupBy(*join_keys).agg(
        *[F.max(f"last_{kind}").alias(f"last_{kind}") for kind in kinds],
        *[F.min(f"next_{kind}").alias(f"next_{kind}") for kind in kinds],
    )
    on_time = {
        kind: (col(f"last_{kind}") >= received_at)
        | (col(f"next_{kind}") <= received_at + seconds_interval(timeout))
        for kind in kinds
    }
    answered_count = sum(when(on_time[check], 1).otherwise(0) for check in checks)
    decision = when(on_time["failure"], "alert").when(
        answered_count == len(checks), "cleared"
    )
    return lookup_join(payments, response_times, join_keys).select(
        "message_id",
        "transaction_id",
        answered_count.alias("answered"),
        decision.otherwise("timed_out").alias("decision"),
    )
