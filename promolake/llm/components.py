"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Both steps preserve connectivity and never increase the edge count. Together they turn each
component into a star centred on its smallest node, in O(log^2 n) iterations in the worst case.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.llm.groups import with_group_aggregates
from promolake.session import checkpoint_reliably


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, the smallest reachable node id. Root nodes are omitted.

    `pairs_df` is an undirected edge list with two columns of node ids. Duplicate edges, self-loops
    and edges with a null endpoint are ignored. Every step is checkpointed to the shared directory.
    """
    id_cols = pairs_df.columns
    edges = pairs_df.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("other")
    ).filter("node > other")
    while True:
        edges = checkpoint_reliably(edges.distinct())
        large_star_edges = checkpoint_reliably(_large_star(edges))
        if large_star_edges.filter("unsettled").isEmpty():
            return edges.toDF("node", "component")
        edges = _small_star(
            large_star_edges.filter("node IS NOT NULL").drop("unsettled")
        )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself.

    `unsettled` flags a node with a smaller neighbour and at least one other, which cannot occur after convergence.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (centre, neighbour)"
    )
    edges_with_min = with_group_aggregates(
        symmetric_edges, "centre", {"lowest": F.min("neighbour")}
    )
    return edges_with_min.selectExpr(
        "if(neighbour > centre, neighbour, NULL) AS node",
        "least(centre, lowest) AS other",
        "lowest < centre AND neighbour != lowest AS unsettled",
    ).filter("node IS NOT NULL OR unsettled")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest among them."""
    edges_with_min = with_group_aggregates(edges, "node", {"lowest": F.min("other")})
    return edges_with_min.selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    )
