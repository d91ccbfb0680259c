"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from linkmill.operators.skew import join_aggregates
from linkmill.sources import scratch

# Initial levels pick the lowest node as leader; two contract any star graph. Later levels use hashed priorities.
ORDERED_LEVELS = 2


def _select_leaders(edges: DataFrame, level: int) -> DataFrame:
    """Select a ``leader`` per ``node``: itself or a neighbour, whichever has the lowest priority value at this level."""
    endpoints = edges.selectExpr("explode(array(a, b)) AS node", "a", "b")
    leader = expr(
        f"min(least({_node_priority_sql('a', level)}, {_node_priority_sql('b', level)})).node AS leader"
    )
    return endpoints.groupBy("node").agg(leader)


def _node_priority_sql(node_col: str, level: int) -> str:
    priority = "0" if level < ORDERED_LEVELS else f"xxhash64({level}, {node_col})"
    return f"struct({priority} AS lot, {node_col} AS node)"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``, identified by a member node.

    ``edges`` has two columns of the same type. Each level contracts every node into its leader and keeps the
    edges between different leaders. Pseudorandom priorities remove a constant fraction of the nodes regardless
    of topology, so long chains take a logarithmic number of levels. No step collects a node's adjacency list.
    """
    leaders_by_level = []
    edges = edges.toDF("a", "b")
    while True:
        distinct_edges = (
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges, edge_count = scratch.materialize_with_count(distinct_edges)
        if not edge_count:
            break
        leaders = _select_leaders(edges, len(leaders_by_level))
        leaders_by_level.append(leaders)
        edges = join_aggregates(edges, leaders.toDF("a", "leader_a"), "a")
        edges = join_aggregates(edges, leaders.toDF("b", "leader_b"), "b").selectExpr(
            "leader_a AS a", "leader_b AS b"
        )

    labels = (leaders_by_level.pop() if leaders_by_level else edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leaders_by_level):
        joined = join_aggregates(
            leaders, labels.toDF("leader", "component"), "leader", "left"
        )
        labels = joined.selectExpr("node", "coalesce(component, leader) AS component")
    return labels


def clusters(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's lowest node (``cluster_id``) and size (``cluster_size``).

    ``nodes`` has a single column of distinct nodes. An isolated node forms a singleton cluster.
    """
    labels = scratch.checkpoint(connected_components(edges))
    component_stats = labels.groupBy("component").agg(
        F.min("node").alias("lowest"), count("*").alias("size")
    )
    return (
        nodes.toDF("node")
        .join(join_aggregates(labels, component_stats, "component"), "node", "left")
        .selectExpr(
            "node",
            "coalesce(lowest, node) AS cluster_id",
            "coalesce(size, 1L) AS cluster_size",
        )
    )
