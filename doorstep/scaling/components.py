"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import DataFrame

from doorstep.functions.sql import exprs
from doorstep.scaling.joins import lookup
from doorstep.scaling.staging import Sized, stage, stage_table

_BIDIRECTIONAL_EDGES = (
    "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for every node that an edge (`a`, `b`) links to another node.

    The component id is an arbitrary member node. In each iteration, every node merges into the
    first-ranked of itself and its neighbours. With a random ranking, this removes a constant fraction of
    the nodes regardless of graph shape, so even a long chain converges in O(log n) iterations.
    """
    remaining_edges = stage_table(_normalize_edges(edges))
    labels = remaining_edges.frame.selectExpr("a AS node", "a AS component")
    iteration = 0
    while remaining_edges.rows:
        iteration += 1
        merge_targets = stage(_find_merge_targets(remaining_edges.frame, iteration))
        labels = (
            merge_targets.frame.toDF("node", "component")
            if iteration == 1
            else _relabel_nodes(labels, "component", "node", merge_targets)
        )
        if not merge_targets.is_small:
            labels = stage_table(labels).frame
        remaining_edges = stage_table(
            _normalize_edges(
                _relabel_nodes(
                    _relabel_nodes(remaining_edges.frame, "a", "b", merge_targets),
                    "b",
                    "a",
                    merge_targets,
                )
            )
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each node's merge target: the first-ranked of itself and its neighbours.

    The first ranking is by node id, which collapses a star around its smallest node in one iteration.
    Each ranking is used for two iterations, because the nodes it ranked first have become hubs.
    """
    seed = (iteration - 1) // 2
    node_rank, neighbour_rank = (
        f"struct({f'xxhash64({seed}, {endpoint})' if seed else 0}, {endpoint} AS id)"
        for endpoint in ("node", "other")
    )
    return (
        edges.selectExpr(_BIDIRECTIONAL_EDGES)
        .groupBy("node")
        .agg(*exprs(f"min(least({node_rank}, {neighbour_rank})).id AS merged"))
    )


def _relabel_nodes(
    df: DataFrame, column: str, other_column: str, merge_targets: Sized
) -> DataFrame:
    """Replace each node in `column` with its merge target."""
    joined_df = lookup(
        df,
        merge_targets.narrowed(merge_targets.frame.toDF(column, "merged")),
        [column],
        [other_column],
    )
    return joined_df.selectExpr(other_column, f"coalesce(merged, {column}) AS {column}")
