"""Tests for device rings, shortest paths and community detection on synthetic graphs with known results."""

import random
from collections import defaultdict
from datetime import datetime

from riskframe.operators import graph
from riskframe.operators.communities import find_communities
from riskframe.queries.network import collusion_communities
from tests.support import make_df, collect_sorted_rows

EDGE_SCHEMA = "user_id STRING, device_id STRING"


def make_chain_edges(users):
    return [
        (user, f"{left} and {right}")
        for left, right in zip(users, users[1:])
        for user in (left, right)
    ]


def test_long_chain_and_shared_terminal_each_form_one_ring(spark):
    chain_users = random.Random(2).sample([f"c{i:04}" for i in range(500)], 500)
    terminal_edges = [(f"t{i:04}", "terminal") for i in range(2000)]
    edges_df = make_df(
        spark,
        EDGE_SCHEMA,
        [
            *make_chain_edges(chain_users),
            *terminal_edges,
            ("t0001", "own"),
            ("alone", "c0001"),
        ],
    )
    rings_df = (
        graph.find_device_rings(edges_df)
        .groupBy("ring_id", "ring_users", "ring_devices")
        .count()
    )
    assert collect_sorted_rows(rings_df) == [
        ("c0000", 500, 499, 500),
        ("t0000", 2000, 2, 2000),
    ]


def test_shortest_hops_selects_nearest_source_and_breaks_ties_by_smallest_id(spark):
    edges_df = make_df(
        spark,
        EDGE_SCHEMA,
        [*make_chain_edges("zbcda"), *make_chain_edges("cef"), *make_chain_edges("xy")],
    )
    sources_df = make_df(
        spark, "user_id STRING", [("z",), ("a",), ("without a device",)]
    )
    assert collect_sorted_rows(graph.shortest_hops_from(sources_df, edges_df)) == [
        ("a", 0, "a"),
        ("b", 1, "z"),
        ("c", 2, "a"),
        ("d", 1, "a"),
        ("e", 3, "a"),
        ("f", 4, "a"),
        ("without a device", 0, "without a device"),
        ("z", 0, "z"),
    ]


def test_shortest_hops_fully_traverses_long_chains(spark):
    long_chain = [f"t{i:03}" for i in range(201)]
    hub_chain = [f"c{i:02}" for i in range(11)]
    terminal_edges = [
        (user, "terminal") for user in ["c10", *[f"crowd {i}" for i in range(500)]]
    ]
    edges_df = make_df(
        spark,
        EDGE_SCHEMA,
        [
            *make_chain_edges(long_chain),
            *make_chain_edges(hub_chain),
            *terminal_edges,
            *make_chain_edges("xyz"),
        ],
    )
    sources_df = make_df(spark, "user_id STRING", [("t200",), ("t000",), ("c00",)])
    expected = [
        *[
            (user, *min((position, "t000"), (200 - position, "t200")))
            for position, user in enumerate(long_chain)
        ],
        *[(user, position, "c00") for position, user in enumerate(hub_chain)],
        *[(user, 11, "c00") for user, _ in terminal_edges[1:]],
    ]
    assert collect_sorted_rows(
        graph.shortest_hops_from(sources_df, edges_df)
    ) == sorted(expected)


def test_detects_planted_communities_despite_shared_merchant_and_terminal(spark):
    rng, payments = random.Random(4), []
    for group in range(12):
        for member in range(6):
            user = f"{group}/user {member}"
            payments += [
                (user, f"{group}/device {member + offset}", f"{group}/shop")
                for offset in (0, 1)
            ] * 2
            payments += [
                (user, f"{group}/own {member}", "everybody's shop"),
                (user, "terminal", None),
            ]
            payments += [(user, None, f"{rng.randrange(12)}/shop")]
    payments += [("alone/user", "alone/device", None), (None, "orphan", "orphan")]
    rows = [
        {
            "message_id": n,
            "user_id": user,
            "device_id": device,
            "merchant": merchant,
            "received_at": datetime(2025, 3, 3),
        }
        for n, (user, device, merchant) in enumerate(payments)
    ]

    members = find_communities(make_df(spark, "card_transactions", rows)).collect()
    communities_by_group = defaultdict(set)
    for member in members:
        if "/" in member.node_id:
            communities_by_group[member.node_id.partition("/")[0]].add(
                (member.community_id, member.users)
            )
    assert communities_by_group == {
        **{str(group): {(f"{group}/user 0", 6)} for group in range(12)},
        "alone": {("alone/user", 1)},
    }
    assert (
        len(members)
        == len({(member.node_kind, member.node_id) for member in members})
        == 12 * 20 + 4
    )
    assert all(
        member.cohesion > 0.95 if member.users > 1 else member.cohesion is None
        for member in members
    )


def test_loosely_connected_users_do_not_merge_into_one_community(spark, data_dir):
    sizes = dict(
        collect_sorted_rows(
            collusion_communities(spark, data_dir), "community_id", "users"
        )
    ).values()
    assert max(sizes) < 0.05 * sum(sizes)


def test_empty_feed_has_no_communities(spark):
    assert (
        collect_sorted_rows(find_communities(make_df(spark, "card_transactions", [])))
        == []
    )
