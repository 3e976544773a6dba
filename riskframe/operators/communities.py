"""Community detection on the graph of users, devices and merchants.

The graph is bipartite: users link only to hubs (devices and merchants), never to each other, so the cost of a
high-degree hub is linear in its number of links.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log,
    max_by,
    rint,
    split,
    stack,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from riskframe.folders import materialize, temporary_tables
from riskframe.functions.numbers import sum_or_zero
from riskframe.operators.graph import connected_components, relabel
from riskframe.operators.joins import lookup_join
from riskframe.session import run_concurrently

# A shared device is stronger evidence that two users are related than a shared merchant.
HUB_WEIGHTS = {"device": 4.0, "merchant": 1.0}


def find_communities(
    feed: DataFrame, passes: int = 2, resolution: float = 3, merge_ratio: float = 1 / 3
) -> DataFrame:
    """Assign each linked user, device and merchant to one community and add community statistics.

    Each user starts in the community of their highest-weight hub. Hubs and users then alternately move to the
    community with the largest bipartite modularity gain (Barber, 2007). Only one side moves at a time, so all its
    nodes can be updated in parallel. A higher ``resolution`` gives smaller communities. These moves fragment
    device chains, so a final step merges a community with any neighbour whose edge weight is at least
    ``merge_ratio`` of both the community's total external weight and its mean link weight per user.

    A community's ID is its minimum user ID. ``cohesion`` is the fraction of its users' link weight that is
    internal to the community. Large communities with cohesion near 1 should be investigated first.
    """
    spark = feed.sparkSession
    with temporary_tables(spark, "communities") as save:
        links = save(_with_link_weights(save(_message_counts(feed))))
        users, hubs, totals = run_concurrently(
            spark,
            partial(
                save,
                links.groupBy("user").agg(
                    _argmax("hub", "weight"), *_weight_sums_by_kind()
                ),
            ),
            partial(save, links.groupBy("hub").agg(*_weight_sums_by_kind())),
            links.agg(*_weight_sums_by_kind()).first,
        )
        null_model_factors = {
            kind: resolution / (totals[kind] or 1.0) for kind in HUB_WEIGHTS
        }
        hubs = save(
            _reassign_communities(links, "hub", hubs, "user", users, null_model_factors)
        )
        for _ in range(passes):
            users = save(
                _reassign_communities(
                    links, "user", users, "hub", hubs, null_model_factors
                )
            )
            hubs = save(
                _reassign_communities(
                    links, "hub", hubs, "user", users, null_model_factors
                )
            )

        merge_mapping = connected_components(
            _find_merge_edges(links, users, hubs, merge_ratio)
        )
        users, hubs = (
            relabel(nodes, "community", merge_mapping) for nodes in (users, hubs)
        )
        return _with_community_stats(
            materialize(_build_memberships(links, users, hubs), "community-members")
        )


def _message_counts(feed: DataFrame) -> DataFrame:
    """Count distinct messages per ``user`` and ``hub``, both formatted as ``<kind>:<id>``."""
    hubs = array(
        concat(lit("device:"), "device_id"), concat(lit("merchant:"), "merchant")
    )
    return (
        feed.select("message_id", "user_id", "device_id", "merchant")
        .distinct()
        .select(
            concat(lit("user:"), "user_id").alias("user"), explode(hubs).alias("hub")
        )
        .dropna()
        .groupBy("user", "hub")
        .agg(count("*").alias("messages"))
    )


def _with_link_weights(links: DataFrame) -> DataFrame:
    """Weight each link by hub kind and log-scaled message count, divided by the hub's number of other users.

    A single-user hub connects no users to each other, so its link has zero ``weight``.
    """
    other_user_counts = links.groupBy("hub").agg((count("*") - 1).alias("others"))
    kind_weight = coalesce(
        *[
            when(col("hub").startswith(kind), value)
            for kind, value in HUB_WEIGHTS.items()
        ]
    )
    weight = zeroifnull(try_divide(kind_weight * (1 + log("messages")), "others"))
    return lookup_join(links, other_user_counts, ["hub"]).select(
        "user", "hub", weight.alias("weight")
    )


def _weight_sums_by_kind() -> list[Column]:
    """Return aggregate expressions that sum link weight per hub kind, each aliased to its kind."""
    return [
        sum_or_zero(when(col("hub").startswith(kind), col("weight"))).alias(kind)
        for kind in HUB_WEIGHTS
    ]


def _argmax(candidate_col: str, score_col: str) -> Column:
    """Return an aggregate expression that selects the highest-scoring candidate.

    Scores are rounded so that floating-point summation order does not affect tie-breaking.
    """
    return max_by(
        candidate_col, struct(rint(col(score_col) * 1e9), candidate_col)
    ).alias("community")


def _reassign_communities(
    links: DataFrame,
    node_col: str,
    nodes: DataFrame,
    fixed_col: str,
    fixed: DataFrame,
    factors: dict[str, float],
) -> DataFrame:
    """Move each of ``nodes`` to the community with the largest modularity gain, holding the other side fixed.

    The gain is the observed link weight minus the weight expected under the null model. Expected weight is
    computed separately per hub kind. Otherwise all users who share no device would appear related just because
    all their links go to merchants.
    """
    grouped = lookup_join(
        links, fixed.select(fixed_col, "community"), [fixed_col]
    ).groupBy(node_col, "community")
    communities = fixed.groupBy("community").agg(
        struct(*[F.sum(kind).alias(kind) for kind in factors]).alias("all")
    )
    expected_weight = sum(
        factor * col(kind) * col("all")[kind] for kind, factor in factors.items()
    )
    candidates = lookup_join(
        grouped.agg(F.sum("weight").alias("pull")), communities, ["community"]
    )
    return (
        lookup_join(candidates, nodes.drop("community"), [node_col])
        .withColumn("gain", col("pull") - expected_weight)
        .groupBy(node_col, *factors)
        .agg(_argmax("community", "gain"))
    )


def _find_merge_edges(
    links: DataFrame, users: DataFrame, hubs: DataFrame, merge_ratio: float
) -> DataFrame:
    """Return edges from each community ``a`` to the neighbouring communities ``b`` it should merge with."""
    joined = lookup_join(
        links, users.select("user", col("community").alias("a")), ["user"]
    )
    joined = lookup_join(
        joined, hubs.select("hub", col("community").alias("b")), ["hub"]
    )
    cross_edges = (
        joined.filter(col("a") != col("b"))
        .select("weight", stack(lit(2), "a", "b", "b", "a").alias("a", "b"))
        .groupBy("a", "b")
        .agg(F.round(F.sum("weight"), 9).alias("weight"))
    )
    external_weights = cross_edges.groupBy("a").agg(F.sum("weight").alias("outside"))
    per_user = users.groupBy(col("community").alias("a")).agg(
        avg(sum(map(col, HUB_WEIGHTS))).alias("per_user")
    )
    should_merge = col("weight") >= merge_ratio * greatest("outside", "per_user")
    return (
        lookup_join(cross_edges, external_weights.join(per_user, "a"), ["a"])
        .filter(should_merge)
        .select("a", "b")
    )


def _build_memberships(
    links: DataFrame, users: DataFrame, hubs: DataFrame
) -> DataFrame:
    """Return each node's community, plus total and intra-community link weight for user nodes."""
    joined = lookup_join(
        links, hubs.select("hub", col("community").alias("of_hub")), ["hub"]
    )
    internal_weight = when(col("community") == col("of_hub"), col("weight"))
    user_weights = (
        lookup_join(joined, users.select("user", "community"), ["user"])
        .groupBy(col("user").alias("node"), "community")
        .agg(F.sum("weight").alias("weight"), F.sum(internal_weight).alias("inside"))
    )
    return user_weights.unionByName(
        hubs.select(col("hub").alias("node"), "community"), allowMissingColumns=True
    )


def _with_community_stats(members: DataFrame) -> DataFrame:
    kind, node_id = (split("node", ":", 2)[index] for index in (0, 1))
    community_stats = members.groupBy("community").agg(
        F.min(when(kind == "user", node_id)).alias("community_id"),
        *[count_if(kind == name).alias(f"{name}s") for name in ("user", *HUB_WEIGHTS)],
        F.round(try_divide(sum_or_zero("inside"), F.sum("weight")), 6).alias(
            "cohesion"
        ),
    )
    nodes = members.select(
        kind.alias("node_kind"), node_id.alias("node_id"), "community"
    )
    return lookup_join(nodes, community_stats, ["community"]).drop("community")
