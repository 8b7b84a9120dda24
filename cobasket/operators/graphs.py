"""Graph algorithms on baskets: connected components of items and the bipartite key-item core."""

from itertools import count, cycle, permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.execution.joins import lookup
from cobasket.execution.lineage import MaterializedFrame, save, save_as_table
from cobasket.mining.baskets import Baskets


def item_families(pairs: DataFrame) -> DataFrame:
    """Find the connected components of the distinct edges ``(item_a, item_b)``.

    Returns one row per connected ``item``, with its ``family`` (the component's smallest item), the
    ``family_size`` and the item's degree (``n_links``).
    """
    edges = save(
        pairs.selectExpr(
            "stack(2, item_a, item_b, item_b, item_a) AS (node, neighbour)"
        )
    )
    degrees = edges.frame.groupBy("node").agg(F.count("*").alias("n_links"))
    nodes = save(degrees.join(connected_components(edges), "node"))
    components = nodes.frame.groupBy("leader").agg(
        F.min("node").alias("family"), F.count("*").alias("family_size")
    )
    labelled = lookup(nodes.frame, nodes.reduced_to(components), "leader")
    return labelled.selectExpr("node AS item", "family", "family_size", "n_links")


def connected_components(edges: MaterializedFrame) -> DataFrame:
    """Map each ``node`` of a symmetric edge list to its component's representative (``leader``).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node
    with the smallest hash among itself and its neighbours. The graph shrinks by an expected
    constant factor per iteration, regardless of topology.
    """
    mappings = []
    for seed in count():
        leaders = save(_select_leaders(edges.frame, seed))
        mappings.append(leaders)
        contracted = edges.frame
        for endpoint in ("node", "neighbour"):
            mapping = leaders.renamed(endpoint, "leader")
            contracted = (
                lookup(contracted, mapping, endpoint)
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        edges = save_as_table(contracted.where("node != neighbour").distinct())
        if not edges.n_rows:
            break
    components = mappings.pop()
    for leaders in reversed(mappings):
        final_leaders = components.renamed("leader", "final_leader")
        resolved = lookup(leaders.frame, final_leaders, "leader", "left")
        components = save(
            resolved.selectExpr("node", "coalesce(final_leader, leader) AS leader")
        )
    return components.frame


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node_col: str) -> str:
        return f"named_struct('rank', xxhash64({seed}, {node_col}), 'name', {node_col})"

    min_key = f"least(min({sort_key('neighbour')}), {sort_key('node')})"
    return edges.groupBy("node").agg(F.expr(f"{min_key}.name AS leader"))


def dense_core(baskets: Baskets, min_items: int, min_keys: int) -> Baskets:
    """Return the largest subgraph with at least ``min_items`` per key and ``min_keys`` per item.

    Keys and items below their minimum degree are pruned iteratively, since each removal can push
    others below the threshold. Degrees are computed once, then updated incrementally by subtracting
    only the edges of the nodes just removed.
    """
    edges = save_as_table(baskets.members().drop("n_rows")).frame
    min_degree = {"basket_id": min_items, "item": min_keys}

    def count_edges(df: DataFrame, side: str, output_col: str) -> DataFrame:
        return df.groupBy(side).agg(F.count("*").alias(output_col))

    def save_degrees(degrees: DataFrame, side: str) -> MaterializedFrame:
        return save_as_table(degrees, n_short=f"count_if(degree < {min_degree[side]})")

    def filter_by_degree(side: str) -> MaterializedFrame:
        return degrees[side].where(F.col("degree") >= min_degree[side])

    degrees = {
        side: save_degrees(count_edges(edges, side, "degree"), side)
        for side in min_degree
    }
    for side, other in cycle(permutations(min_degree)):
        pruned = degrees[side].where(F.col("degree") < min_degree[side])
        decrements = count_edges(
            lookup(edges, pruned.select(side), side, "semi"), other, "lost"
        )
        updated = degrees[other].frame.join(decrements, other, "left")
        updated = updated.selectExpr(other, "degree - coalesce(lost, 0) AS degree")
        degrees[side], degrees[other] = filter_by_degree(side), save_degrees(
            updated, other
        )
        if not degrees[other].metrics["n_short"]:
            break
    for side in min_degree:
        edges = lookup(edges, degrees[side].select(side), side, "semi")
    return Baskets(edges).saved()
