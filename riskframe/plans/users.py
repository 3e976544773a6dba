"""User service jobs: fetch and parse API responses, screen users and refresh risk scores."""

import math
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, isnull, length, lit, pmod, xxhash64

from riskframe.folders import new_scratch_dir
from riskframe.operators import users as user_risk
from riskframe.operators.keyed import latest_per_key, flag_duplicates
from riskframe.operators.monitoring import combine_summaries
from riskframe.operators.users import DEFAULT_USER_POLICY, UserRiskPolicy
from riskframe.schemas import TABLES
from riskframe.session import run_concurrently
from riskframe.sinks.catalog import publish_view
from riskframe.sinks.files import write_side_table, write_table
from riskframe.sinks.tables import StoredTable
from riskframe.sources import responses as pages
from riskframe.sources.http import FETCH_RESULT_SCHEMA, Transport, fetch, http_get


def fetch_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the table holding the latest fetch result per URL. Only successful fetches have a ``body``."""
    return StoredTable(spark, f"{target}/fetched", FETCH_RESULT_SCHEMA, keys=["url"])


def run_fetch(
    requests: DataFrame,
    target: str,
    transport: Transport = http_get,
    retries: int = 2,
    retry_delay_seconds: float = 10,
    urls_per_instalment: int = 100_000,
    tasks: int | None = None,
) -> DataFrame:
    """Fetch each distinct ``url`` with no successful result yet, and return the status of every URL in the table.

    Writes ``fetch_table`` and ``alerts`` (the URLs that still fail). Responses are committed in batches of about
    ``urls_per_instalment`` URLs, so an interrupted run loses only the current batch.
    """
    if urls_per_instalment < 1:
        raise ValueError("urls_per_instalment must be at least 1")
    spark = requests.sparkSession
    table = fetch_table(spark, target)
    unique_requests = requests.dropna(subset=["url"]).dropDuplicates(["url"])
    pending = unique_requests.join(table.read().filter("succeeded"), "url", "left_anti")
    batches = [pending]
    num_batches = math.ceil(pending.count() / urls_per_instalment)
    if num_batches > 1:
        # Split each batch into one partition per core, so that each task writes a single file.
        num_partitions = num_batches * spark.sparkContext.defaultParallelism
        partition_id = pmod(xxhash64("url"), lit(num_partitions)).cast("int")
        partitioned = pending.repartitionById(num_partitions, partition_id).withColumn(
            "_turn", partition_id % num_batches
        )
        staged = write_table(partitioned, new_scratch_dir(spark, "requests"), ["_turn"])
        batches = (
            staged.filter(col("_turn") == batch_id).drop("_turn")
            for batch_id in range(num_batches)
        )
    for batch in batches:
        table.append(fetch(batch, transport, retries, retry_delay_seconds, tasks))
    results = table.read().select(
        "url",
        "attempts",
        "succeeded",
        "http_status",
        length("body").alias("body_chars"),
    )
    write_table(
        results.filter(~col("succeeded")).drop("succeeded", "body_chars"),
        f"{target}/alerts",
    )
    return results


def run_user_extract(responses: DataFrame, target: str) -> DataFrame:
    """Parse the user listings into typed records. Writes ``user_pages`` and ``unreadable``."""
    parsed = write_table(pages.parse_user_pages(responses), f"{target}/user_pages")
    write_side_table(pages.get_unparseable_bodies(parsed), f"{target}/unreadable")
    return pages.extract_user_records(parsed)


def run_activity_screen(
    responses: DataFrame,
    target: str,
    first: int | None = 5,
    policy: UserRiskPolicy = DEFAULT_USER_POLICY,
) -> DataFrame:
    """Count users, posts, suspicious users, and suspicious users among the ``first`` listed, including duplicates.

    Writes ``user_pages``, ``post_pages``, ``unreadable`` and ``suspects``.
    """
    users, posts, unparseable = _stage_pages(responses, target)
    suspicious_users, _ = run_concurrently(
        responses.sparkSession,
        partial(
            write_table,
            user_risk.find_suspicious_users(users, posts, policy),
            f"{target}/suspects",
        ),
        partial(write_side_table, unparseable, f"{target}/unreadable"),
    )
    dfs_by_metric = {
        "users": users,
        "posts": posts,
        "suspicious": suspicious_users,
        "suspicious_first": user_risk.find_suspicious_users(
            user_risk.get_first_users(users, first), posts, policy
        ),
    }
    return combine_summaries(
        *[df.agg(count("*").alias(name)) for name, df in dfs_by_metric.items()]
    )


def user_risk_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the user risk table, which accumulates records across runs."""
    return StoredTable(spark, f"{target}/user_risk", TABLES["user_risk_store"])


def run_user_risk_upsert(
    responses: DataFrame,
    target: str,
    now: datetime,
    seed: DataFrame | None = None,
    policy: UserRiskPolicy = DEFAULT_USER_POLICY,
    last_listing_only: bool = False,
) -> DataFrame:
    """Score the listed users, upsert them into ``user_risk_table`` and return that table.

    Listings are applied in order, so a new user's contact details come from their first listing unless
    ``last_listing_only`` is set. The first run starts from ``seed``, deduplicated to the lowest id per user. The
    service returns nearly every user each time, so the table is fully rewritten unless there is nothing to upsert.

    Also writes ``user_pages``, ``post_pages`` and ``ratings``, and quarantines rejected rows in ``unreadable``,
    ``skipped_users``, ``unstorable`` (out-of-range scores) and ``surplus_rows`` (seed duplicates).
    """
    spark = responses.sparkSession
    table = user_risk_table(spark, target)
    load_existing = (
        table.read
        if seed is None or table.exists()
        else partial(_deduplicate_seed, seed, target)
    )
    (users, posts, unparseable), existing = run_concurrently(
        spark, partial(_stage_pages, responses, target), load_existing
    )
    records = user_risk.build_risk_records(users, posts, policy)
    if last_listing_only:
        records = latest_per_key(records, ["user_id"], user_risk.LISTING_ORDER)
    skipped = users.filter(~user_risk.is_scorable()).withColumn(
        "reason", lit("no id or no behavioralRisk")
    )
    ratings, *_ = run_concurrently(
        spark,
        partial(write_table, records, f"{target}/ratings"),
        partial(write_side_table, unparseable, f"{target}/unreadable"),
        partial(write_side_table, skipped, f"{target}/skipped_users"),
    )
    valid_ratings = ratings.dropna(subset=["risk_score"])
    invalid_ratings = ratings.filter(isnull("risk_score")).withColumn(
        "reason", lit("numeric_range: risk_score")
    )

    def upsert() -> DataFrame:
        if valid_ratings.isEmpty():
            return existing if seed is None else table.create_if_absent(existing)
        return table.replace(user_risk.merge_risk_records(existing, valid_ratings, now))

    merged, _ = run_concurrently(
        spark,
        upsert,
        partial(write_side_table, invalid_ratings, f"{target}/unstorable"),
    )
    return merged


def run_user_risk_refresh(
    responses: DataFrame,
    target: str,
    now: datetime,
    seed: DataFrame | None = None,
    policy: UserRiskPolicy = DEFAULT_USER_POLICY,
    name: str | None = None,
) -> DataFrame:
    """Upsert each user's latest listing, write ``top_users`` and ``overall``, and return a summary by status.

    See ``run_user_risk_upsert`` for upsert semantics. If ``name`` is given, the table is published as a catalog view.
    """
    spark = responses.sparkSession
    merged = run_user_risk_upsert(
        responses, target, now, seed, policy, last_listing_only=True
    )
    run_concurrently(
        spark,
        partial(
            write_table, user_risk.get_top_risk_users(merged), f"{target}/top_users"
        ),
        partial(write_table, user_risk.summarize_scores(merged), f"{target}/overall"),
    )
    if name:
        publish_view(user_risk_table(spark, target), name)
    return user_risk.summarize_scores(merged, "status").orderBy(
        desc("avg_risk"), "status"
    )


def run_fetch_and_refresh(
    requests: DataFrame,
    target: str,
    now: datetime,
    seed: DataFrame | None = None,
    policy: UserRiskPolicy = DEFAULT_USER_POLICY,
    name: str | None = None,
    **fetch_options,
) -> DataFrame:
    """Fetch the pages given by ``url`` and ``endpoint``, refresh ``user_risk_table`` from them and return it.

    ``fetch_options`` are passed to ``run_fetch``, which writes its tables under ``fetches/<now>``. A rerun with
    the same ``now`` therefore skips URLs that already succeeded, while a later run fetches everything again.
    Writes the outputs of ``run_user_risk_refresh``, plus its summary as ``by_status``.
    """
    spark = requests.sparkSession
    landing_dir = f"{target}/fetches/{now:%Y%m%dT%H%M%S}"
    run_fetch(requests, landing_dir, **fetch_options)
    endpoints = requests.select("url", "endpoint").distinct()
    responses = (
        fetch_table(spark, landing_dir)
        .read()
        .filter("succeeded")
        .join(endpoints, "url")
    )
    write_table(
        run_user_risk_refresh(responses, target, now, seed, policy, name),
        f"{target}/by_status",
    )
    return user_risk_table(spark, target).read()


def _deduplicate_seed(seed: DataFrame, target: str) -> DataFrame:
    """Return the row with the lowest id for each user, and write the duplicates to ``surplus_rows``."""
    duplicates = (
        flag_duplicates(seed, "user_id", "id").filter("is_repeat").drop("is_repeat")
    )
    rejected = write_side_table(
        duplicates.withColumn("reason", lit("unique: user_id")),
        f"{target}/surplus_rows",
    )
    return seed.join(rejected, "id", "left_anti")


def _stage_pages(
    responses: DataFrame, target: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse and stage each page once, and return the users, posts and unparseable response bodies."""
    user_pages, post_pages = run_concurrently(
        responses.sparkSession,
        partial(write_table, pages.parse_user_pages(responses), f"{target}/user_pages"),
        partial(write_table, pages.parse_post_pages(responses), f"{target}/post_pages"),
    )
    unparseable = pages.get_unparseable_bodies(user_pages).unionByName(
        pages.get_unparseable_bodies(post_pages)
    )
    return (
        pages.extract_user_records(user_pages),
        pages.extract_post_records(post_pages),
        unparseable,
    )
