"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration shortens
paths by a factor, so a path of a million members needs about twenty. A single hub may cover much of
the graph, so minima are aggregated before the shuffle and joined back with a salted join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.operators.skew import (
    HotKeys,
    balanced_rows_per_task,
    find_hot_keys,
    left_join_all,
)
from riskmart.sources.workspace import materialize


def _with_min_member(pairs: DataFrame, hot: HotKeys | None) -> DataFrame:
    """Add the hub's minimum member, as ``smallest``, to each (``hub``, ``member``) pair."""
    min_members = pairs.groupBy("hub").agg(F.min("member").alias("smallest"))
    return left_join_all(pairs, [min_members], ["hub"], hot, spread_by=["member"])


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.toDF("hub", "member").union(links.select("low", "high"))


def _large_star(links: DataFrame, hot: HotKeys | None) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger = _with_min_member(_symmetrize_edges(links), hot).filter(
        F.col("member") > F.col("hub")
    )
    return larger.select("member", F.least("hub", "smallest")).toDF("high", "low")


def _small_star(links: DataFrame, hot: HotKeys | None) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    member = F.col("member")
    smallest = F.col("smallest")
    node = F.when(member == smallest, F.col("hub")).otherwise(member)
    pairs_with_min = _with_min_member(links.toDF("hub", "member"), hot)
    return pairs_with_min.select(node, smallest).toDF("high", "low")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf attached to exactly one root."""
    endpoints = links.select(
        F.posexplode(F.array("low", "high")).alias("hangs", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("hangs").alias("hangs"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("hangs") > 0) & (F.col("links") > 1)).isEmpty()


def connected_components(
    memberships: DataFrame, member: str, hub: str, rows_per_task: int | None = None
) -> DataFrame:
    """Group members that share a hub, directly or transitively through other members.

    Returns ``member``, ``group_id`` (the group's smallest member) and ``group_size``, for groups
    of two or more. Hubs are used in the first step only, and only hot ones are materialized. A hub
    is hot if it has more than ``rows_per_task`` members, by default the balanced rows per task.
    """

    def find_hot_hubs(pairs: DataFrame) -> HotKeys | None:
        return find_hot_keys([pairs], ["hub"], rows_per_task)

    pairs = memberships.select(hub, member).toDF("hub", "member").dropna()
    rows_per_task = rows_per_task or balanced_rows_per_task(pairs)
    non_min_members = _with_min_member(pairs, find_hot_hubs(pairs)).filter(
        "member != smallest"
    )
    links = materialize(
        non_min_members.select("member", "smallest").toDF("high", "low").distinct()
    )
    while not _is_star_forest(links):
        # Large-star never increases a node's smaller-neighbour count, so both steps share hot keys.
        hot = find_hot_hubs(_symmetrize_edges(links))
        links = materialize(_small_star(_large_star(links, hot), hot).distinct())

    # With both sides materialized, Spark can broadcast the sizes or split a skewed group.
    sizes = materialize(links.groupBy("low").agg((F.count("*") + 1).alias("size")))
    roots = sizes.select("low", "low", "size")
    members = links.join(sizes, "low").select("high", "low", "size").union(roots)
    return members.toDF(member, "group_id", "group_size")
