"""Connected components of a graph given as a table of edges.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of edges never grows, and in practice the
number of iterations is logarithmic in the length of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.skew import is_broadcastable, join_salted
from lotledger.sources.scratch import IterationState


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, root)`` for the nodes in ``src_col`` and ``dst_col``.

    The root is the smallest node in the component. Nodes that are their own root are omitted.
    """
    state = IterationState()
    large_star_state = IterationState()
    current_edges = state.replace(
        edges.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )
    while True:
        # Neither step adds edges, so the size of ``current_edges`` bounds both lookup tables.
        can_broadcast = is_broadcastable(current_edges)
        large_star_edges = _large_star(current_edges, can_broadcast)
        next_edges = state.replace(
            _small_star(
                (
                    large_star_edges
                    if can_broadcast
                    else large_star_state.replace(large_star_edges)
                ),
                can_broadcast,
            )
        )
        current_edges = next_edges.drop("moved")
        if next_edges.filter("moved").isEmpty():
            return current_edges


def _large_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest neighbour, if smaller."""
    return _with_smallest_neighbour(edges, "root", can_broadcast).selectExpr(
        "node", "coalesce(smallest, root) AS root", "smallest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    rewired = _with_smallest_neighbour(edges, "node", can_broadcast).selectExpr(
        "if(root = smallest, node, root) AS node",
        "smallest AS root",
        "moved OR root <> smallest AS moved",
    )
    return rewired.groupBy("node", "root").agg(F.bool_or("moved").alias("moved"))


def _with_smallest_neighbour(
    edges: DataFrame, join_key: str, can_broadcast: bool
) -> DataFrame:
    lookup = edges.groupBy("node").agg(F.min("root")).toDF(join_key, "smallest")
    if can_broadcast:
        return edges.join(F.broadcast(lookup), join_key, "left")
    return join_salted(edges, lookup, [join_key], "left")
