"""Risk and volume metrics per merchant. The merchant registry is joined as a table, so it may be of any size."""

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    create_map,
    datediff,
    explode,
    expr,
    inline,
    isnotnull,
    levenshtein,
    lit,
    lower,
    pmod,
    sequence,
    struct,
    transform,
    trim,
    try_divide,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from riskframe.folders import materialize
from riskframe.functions.numbers import sum_or_zero
from riskframe.functions.times import seconds_interval, week_start
from riskframe.operators.feed import get_latest_transactions, with_received_day
from riskframe.operators.joins import lookup_join
from riskframe.operators.keyed import first_per_key, nulls_last
from riskframe.operators.ordered import SplitWindow, exact_median
from riskframe.operators.screening import DEFAULT_POLICY, ScreeningPolicy
from riskframe.session import rows_per_task, tasks_sized_for

# Default merchant fraud rate, used when no better estimate is available.
ASSUMED_FRAUD_RATE = Decimal("0.05")

_MAX_HOT_USERS = 1000


def deduplicate_by_name(merchants: DataFrame) -> DataFrame:
    """Deduplicate merchants by name, the feed's only merchant key, preferring the earliest blacklisted row."""
    return first_per_key(
        merchants, ["merchant"], [*nulls_last("blacklisted_from"), "merchant_id"]
    )


def expected_fraud(
    merchants: DataFrame, entries: DataFrame, rate: Decimal = ASSUMED_FRAUD_RATE
) -> DataFrame:
    """Return the distinct ledger transaction count and expected fraud per registered merchant, plus a total row."""
    counts = (
        entries.dropna(subset=["merchant_id", "transaction_id"])
        .groupBy("merchant_id")
        .agg(count_distinct("transaction_id").alias("txn_count"))
    )
    per_merchant = (
        merchants.select("merchant_id")
        .join(counts, "merchant_id", "left")
        .fillna({"txn_count": 0})
    )
    total = per_merchant.agg(
        lit(True).alias("is_total"), sum_or_zero("txn_count").alias("txn_count")
    )
    return (
        per_merchant.select(lit(False).alias("is_total"), "*")
        .unionByName(total, allowMissingColumns=True)
        .withColumn(
            "expected_fraud",
            (col("txn_count") * Decimal(str(rate))).cast("decimal(20,2)"),
        )
    )


def banned_merchant_hits(feed: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return transactions received at or after the time their merchant was blacklisted."""
    payments = get_latest_transactions(feed, "merchant", "amount", "received_at")
    return (
        lookup_join(payments, deduplicate_by_name(merchants), ["merchant"], "inner")
        .filter(col("blacklisted_from") <= col("received_at"))
        .select(
            "transaction_id", "merchant_id", "amount", "received_at", "blacklisted_from"
        )
    )


def merchant_scorecard(
    feed: DataFrame,
    merchants: DataFrame,
    labels: DataFrame,
    policy: ScreeningPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return volume, users, exact median amount, high-risk count and confirmed fraud per registered merchant."""
    labelled = get_latest_transactions(feed, "merchant", "user_id", "amount").join(
        labels, "transaction_id", "left"
    )
    payments = materialize(
        labelled.select("merchant", "user_id", "amount", "is_fraud"),
        "labelled-payments",
    )
    totals = payments.groupBy("merchant").agg(
        F.count("*").alias("transactions"),
        count_distinct("user_id").alias("users"),
        F.sum("amount").alias("total_amount"),
        count_if(policy.is_high_risk()).alias("high_risk"),
        F.count("is_fraud").alias("labelled"),
        count_if("is_fraud").alias("confirmed"),
    )
    medians = exact_median(payments, ["merchant"], "amount", "median_amount")
    return (
        merchants.join(totals, "merchant", "left")
        .join(medians, "merchant", "left")
        .select(
            "merchant_id",
            *[
                zeroifnull(name).alias(name)
                for name in ("transactions", "users", "total_amount")
            ],
            "median_amount",
            *[
                zeroifnull(name).alias(name)
                for name in ("high_risk", "labelled", "confirmed")
            ],
            try_divide("confirmed", "labelled").alias("fraud_rate"),
        )
    )


def tier_cube(
    feed: DataFrame, merchants: DataFrame, policy: ScreeningPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build a cube of transaction counts, amounts and exact distinct users by day, merchant category and tier.

    ``rolled_up`` is a grouping bitmask (day = 4, category = 2, tier = 1) that distinguishes subtotals from real nulls.
    The cube is eagerly materialized to temporary storage, with parallelism based on the feed's row count.
    """
    spark, user = feed.sparkSession, col("user_id")
    dimensions = {"received_day": 4, "category": 2, "risk_tier": 1}
    totals = [
        F.sum("transactions").alias("transactions"),
        sum_or_zero("total_amount").alias("total_amount"),
    ]
    payments = get_latest_transactions(
        with_received_day(feed), "received_day", "merchant", "user_id", "amount"
    )
    enriched = lookup_join(
        payments, deduplicate_by_name(merchants), ["merchant"]
    ).withColumn("risk_tier", policy.tier())

    # Each payment yields up to eight groups, so partitions get half the usual rows and salt buckets half of that.
    rows_per_partition = rows_per_task(spark) / 2
    row_count, hot_user_salts = _count_rows_and_hot_user_salts(
        feed, lane_rows=rows_per_partition / 2
    )
    num_partitions = max(
        math.ceil(row_count / rows_per_partition), spark.sparkContext.defaultParallelism
    )
    is_hot = user.isin(list(hot_user_salts))
    salts_by_user = create_map(
        *[lit(value) for entry in hot_user_salts.items() for value in entry]
    )
    num_salts = (
        when(user.isNull(), num_partitions)
        .when(is_hot, salts_by_user.cast("MAP<STRING, INT>")[user])
        .otherwise(1)
    )
    partition_id = pmod(
        F.hash(user) + pmod(xxhash64("transaction_id"), num_salts), lit(num_partitions)
    ).cast("int")

    # ``cube`` with a distinct count would shuffle every user's cells once for each of the eight grouping sets.
    # Partitioning by user lets each grouping set be aggregated per user locally, so only totals are shuffled.
    # Hot users are salted across partitions, so they stay in the grouping key until their partial results are merged.
    subtotals = {
        name: when(col("rolled_up").bitwiseAND(bit) == 0, col(name))
        for name, bit in dimensions.items()
    }
    cube = (
        enriched.select(*dimensions, "user_id", "amount", partition_id.alias("task"))
        .repartitionById(num_partitions, "task")
        .withColumn("rolled_up", explode(lit(list(range(8)))))
        .withColumns(subtotals)
        .groupBy("task", "user_id", "rolled_up", *dimensions)
        .agg(F.count("*").alias("transactions"), F.sum("amount").alias("total_amount"))
        .groupBy("rolled_up", *dimensions, when(is_hot, user).alias("busy_user"))
        .agg(*totals, F.count(when(~is_hot, user)).alias("other_users"))
        .groupBy("rolled_up", *dimensions)
        .agg(*totals, (F.count("busy_user") + F.sum("other_users")).alias("users"))
    )
    with tasks_sized_for(spark, row_count):
        return materialize(cube, "tier-cube")


def _count_rows_and_hot_user_salts(
    feed: DataFrame, lane_rows: float
) -> tuple[int, dict[str, int]]:
    """Return the feed's row count and each hot user's number of salt buckets of ``lane_rows`` rows, in one scan.

    Bucket counts are estimated with a fixed-size sketch. They affect only load balancing, never the result.
    """
    sketch = expr(f"approx_top_k(user_id, {_MAX_HOT_USERS}, {3 * _MAX_HOT_USERS})")
    row_count, top_users = feed.agg(F.count("*"), sketch).first()
    salt_counts = {
        user: math.ceil(count / lane_rows)
        for user, count in top_users
        if user is not None and count > lane_rows
    }
    return row_count, salt_counts


def volume_spikes(
    feed: DataFrame, factor: int = 3, volume_threshold: int = 3
) -> DataFrame:
    """Return the days on which a merchant's volume exceeds ``factor`` times its mean over the previous seven days.

    Volume must also exceed ``volume_threshold``. The feed's first seven days lack a full baseline and are excluded.
    """
    payments = get_latest_transactions(
        with_received_day(feed), "merchant", "received_day"
    )
    daily_counts = payments.groupBy("merchant", "received_day").agg(
        F.count("*").alias("transactions")
    )
    first_day = payments.select(F.min("received_day")).scalar()
    volume = col("transactions")
    prior_week_window = (
        Window.partitionBy("merchant")
        .orderBy(unix_date("received_day"))
        .rangeBetween(-7, -1)
    )
    return (
        daily_counts.dropna(subset=["merchant"])
        .withColumn("prior_week", zeroifnull(F.sum(volume).over(prior_week_window)))
        .filter((volume > volume_threshold) & (7 * volume > factor * col("prior_week")))
        .filter(datediff("received_day", first_day) >= 7)
    )


def fraud_rate_as_of(
    feed: DataFrame, labels: DataFrame, default: Decimal = ASSUMED_FRAUD_RATE
) -> DataFrame:
    """Compute each transaction's point-in-time merchant fraud rate from the labels known before it arrived.

    Labels and transactions form one event timeline per merchant, which avoids a range join.
    """
    feed = feed.withColumnRenamed("received_at", "at")
    labelled = (
        get_latest_transactions(feed, "merchant", "at")
        .dropna()
        .join(labels, "transaction_id", "left")
    )
    payment_event = struct("at", lit(0).alias("verdicts"), lit(0).alias("fraud"))
    label_event = struct(
        col("decided_at").alias("at"),
        lit(1).alias("verdicts"),
        col("is_fraud").cast("int").alias("fraud"),
    )
    exploded = labelled.select(
        "transaction_id", "merchant", inline(array(payment_event, label_event))
    )
    events = materialize(exploded.dropna(subset=["at"]), "merchant-timeline")
    # Payments sort first on ties, so a label with the same timestamp does not leak into the rate.
    timeline = SplitWindow.fit(
        events, ["merchant"], ["at", "verdicts", "transaction_id"]
    ).preceding(
        events, sums={"known_labels": col("verdicts"), "known_fraud": col("fraud")}
    )
    rate = coalesce(try_divide("known_fraud", "known_labels"), lit(float(default)))
    return timeline.filter(col("verdicts") == 0).select(
        "transaction_id",
        "merchant",
        "known_labels",
        "known_fraud",
        rate.alias("fraud_rate"),
    )


def common_points_of_purchase(
    feed: DataFrame, labels: DataFrame, within_hours: int = 336
) -> DataFrame:
    """Count users per merchant and week, and those whose first confirmed fraud came within ``within_hours`` of a visit.

    A merchant that leaked card details has a high ``lift``: its victim rate divided by the rate across all merchants
    that week. Payments at or after a user's first fraud do not count as visits.
    """
    payments = get_latest_transactions(
        feed, "user_id", "merchant", "received_at"
    ).dropna(subset=["user_id"])
    fraud_payments = payments.join(
        labels.filter("is_fraud"), "transaction_id", "left_semi"
    )
    first_fraud_times = fraud_payments.groupBy("user_id").agg(
        F.min("received_at").alias("onset")
    )
    time_to_fraud = col("onset") - col("received_at")
    is_visit = isnotnull("merchant") & (
        time_to_fraud.isNull() | (time_to_fraud > seconds_interval(0))
    )
    visits = lookup_join(payments, first_fraud_times, ["user_id"]).filter(is_visit)
    per_user = visits.groupBy(
        "merchant", week_start(col("received_at")).alias("week_start"), "user_id"
    )
    visitors = materialize(
        per_user.agg(
            F.max(time_to_fraud <= seconds_interval(3600 * within_hours)).alias(
                "victim"
            )
        ),
        "visitors",
    )

    victim_rate = count_if("victim") / F.count("*")
    weekly_users = visitors.groupBy("week_start", "user_id").agg(
        F.max("victim").alias("victim")
    )
    baseline = weekly_users.groupBy("week_start").agg(victim_rate.alias("usual_share"))
    merchant_stats = visitors.groupBy("merchant", "week_start").agg(
        F.count("*").alias("users"),
        count_if("victim").alias("victims"),
        victim_rate.alias("share"),
    )
    lift = try_divide("share", "usual_share").alias("lift")
    return lookup_join(merchant_stats, baseline, ["week_start"]).select(
        "merchant", "week_start", "users", "victims", lift
    )


def fuzzy_match_merchants(
    feed: DataFrame,
    merchants: DataFrame,
    max_distance: int = 2,
    names_per_block: int = 1000,
) -> DataFrame:
    """Find the closest registered merchant by edit distance for each unregistered name in the feed.

    Names are trimmed and lowercased before comparison; ties go to the lowest id. The closest match may be at any
    distance, so each distinct unmatched name is compared with the entire registry, one block at a time.
    """
    normalized_name = lower(trim("merchant")).alias("spelling")
    name_counts = (
        get_latest_transactions(feed, "merchant")
        .dropna()
        .groupBy("merchant")
        .agg(F.count("*").alias("transactions"))
    )
    unmatched = name_counts.join(merchants, "merchant", "left_anti")

    num_blocks = max(1, math.ceil(merchants.count() / names_per_block))
    block_id = pmod(F.hash("merchant_id"), lit(num_blocks)).alias("block")
    blocks = merchants.groupBy(block_id).agg(
        collect_list(struct(normalized_name, "merchant_id")).alias("register")
    )
    replicated = unmatched.select(
        "*",
        normalized_name,
        explode(sequence(lit(0), lit(num_blocks - 1))).alias("block"),
    )
    distances = transform(
        "register",
        lambda row: struct(
            levenshtein("spelling", row.spelling).alias("distance"), row.merchant_id
        ),
    )
    return (
        lookup_join(replicated, blocks, ["block"])
        .groupBy("merchant", "transactions")
        .agg(F.min(array_min(distances)).alias("nearest"))
        .select("merchant", "transactions", "nearest.merchant_id", "nearest.distance")
        .withColumn("matched", (col("distance") <= max_distance).eqNullSafe(True))
    )
