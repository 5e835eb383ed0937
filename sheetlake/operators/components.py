"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. Even long chains converge in few
iterations, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, some

from sheetlake.operators.relational import lookup_join
from sheetlake.sources.scratch import ScratchSpace


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Rewrite edges (`high`, `low`) until every node points directly to the minimum node of its component.

    Every edge must have `high` > `low`. The result is valid only for the lifetime of the scratch space.
    """
    edges = scratch.keep(edges)
    while not _has_converged(edges):
        edges = scratch.keep(_small_star(_large_star(edges)))
    return edges


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge appears in exactly one edge."""
    endpoints_df = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points)"
    )
    is_unresolved = some("points") & (count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(is_unresolved.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's smallest lower neighbour, if it has one."""
    joined_df = lookup_join(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return joined_df.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other lower neighbours to that minimum."""
    joined_df = lookup_join(edges, _min_neighbours(edges), ["high"], "inner")
    return joined_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()
