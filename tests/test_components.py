"""Test connected components against a brute-force reference implementation."""

import random
from unittest.mock import Mock

import pytest

from riskmart.frames import create_literal_df
from riskmart.operators import components
from riskmart.operators.components import connected_components
from tests.support import assert_same_rows, settings


def compute_reference_components(memberships):
    groups = []
    for member, hub in memberships:
        if member is not None and hub is not None:
            nodes = {("member", member), ("hub", hub)}
            overlapping = [group for group in groups if group & nodes]
            groups = [group for group in groups if not group & nodes] + [
                nodes.union(*overlapping)
            ]
    members = [[name for kind, name in group if kind == "member"] for group in groups]
    return [
        (name, min(group), len(group))
        for group in members
        if len(group) > 1
        for name in group
    ]


def make_complex_memberships():
    rng = random.Random(0)
    names = [f"m{n}" for n in rng.sample(range(1000), 400)]
    chain = [(names[n + step], f"link{n}") for n in range(150) for step in (0, 1)]
    hot_hub = [(name, "shared by many") for name in names[200:300]]
    hot_member = [
        (name, f"own{n}") for n in range(300, 330) for name in (names[n], "zz")
    ]
    random_edges = [
        (rng.choice(names[330:]), f"h{rng.randrange(70)}") for _ in range(80)
    ]
    edge_cases = [
        (None, "link1"),
        ("lost", None),
        ("lost too", None),
        ("", "link7"),
        ("alone", "m5"),
    ]
    return chain + hot_hub * 2 + hot_member + random_edges + edge_cases


@pytest.mark.parametrize("broadcast_limit", ["10mb", "-1"], ids=["broadcast", "salted"])
def test_matches_reference_on_chains_hot_keys_and_edge_cases(spark, broadcast_limit):
    edges_df = create_literal_df(
        spark, make_complex_memberships(), "who string, what string"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        groups = connected_components(edges_df, "who", "what", rows_per_task=10)
        assert_same_rows(
            groups, compute_reference_components(make_complex_memberships())
        )


def test_giant_component_converges_in_few_iterations(spark, monkeypatch):
    large_star_spy = Mock(wraps=components._large_star)
    monkeypatch.setattr(components, "_large_star", large_star_spy)
    # Each member links to the highest ID through its own hub, so none starts near the lowest ID.
    edges_df = spark.range(50_000).selectExpr(
        "explode(array(id, 50000)) AS who", "id AS what"
    )
    groups = (
        connected_components(edges_df, "who", "what")
        .groupBy("group_id")
        .count()
        .collect()
    )
    assert groups == [(0, 50_001)] and large_star_spy.call_count <= 2


def test_returns_no_components_without_shared_hubs(spark):
    edges_df = create_literal_df(
        spark, [("a", "x"), ("a", "y"), ("b", "z")], "who string, what string"
    )
    assert connected_components(edges_df, "who", "what").collect() == []
