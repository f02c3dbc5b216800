"""A spatial index for radius searches that avoids all-pairs comparisons in dense areas.

Points (x, y, z) are bucketed into cubic root cells twice as wide as the search radius. Dense cells are
subdivided, and every cell stores aggregates of its points. A search traverses the tree with equi-joins:
it accepts cells fully inside the radius, prunes those outside, and expands only those on the boundary.
The cost per query therefore scales with the circle's perimeter rather than its area, and on sparse data
the tree reduces to a plain grid join. Cell ids are 64-bit hashes, which keeps the joins cheap.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame

from doorstep.functions.geo import AXES, chord_distance
from doorstep.functions.sql import assign, double, exprs, struct_of
from doorstep.scaling.joins import lookup
from doorstep.scaling.series import SkewAwareWindow
from doorstep.scaling.staging import Sized, size_aggregates, stage

# Each level divides a cell's edges by four; ten levels fill the 60 bits of a Z-order path.
TREE_LEVELS = 10

# A cell with more points than this is subdivided.
MAX_LEAF_SIZE = 32

# Added to cell radii, in coordinate units, so that floating-point error never misclassifies a cell.
_DISTANCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Grid:
    """Hierarchical grid for searches up to radius `reach` among points with equal values in the `keys` columns."""

    reach: float
    keys: Sequence[str] = ()

    def cell(self, level: str = "0") -> str:
        """Return SQL for the row's cell id at `level`. Below the root, a cell's points are all within `reach` of each other."""
        return self._id(level, [self._index(axis, level) for axis in AXES])

    def roots_within(self, radius: str) -> str:
        """Return SQL for the ids of the root cells (at most eight) that overlap a ball around the row's point."""
        index_bounds = [
            [self._index(f"({axis} {sign} {radius})", "0") for sign in "-+"]
            for axis in AXES
        ]
        return f"array_distinct(array({', '.join(self._id('0', corner) for corner in product(*index_bounds))}))"

    def place(
        self,
        points: DataFrame,
        rows: int | None = None,
        tie: Sequence[str] = (),
        **window_columns: Callable[[str], str],
    ) -> DataFrame:
        """Add each point's `depth`: the level of its leaf cell.

        A cell's points are contiguous in Z-order, so a point's cell is over capacity at every level that it
        shares with the point `MAX_LEAF_SIZE` rows away. Any depths give a correct tree; these keep it
        balanced. `tie` lists tiebreaker columns for identical points. Each of `window_columns` builds an extra
        column over the same window, in which adjacent rows tend to be spatially close.
        """
        indexed_df = points.selectExpr(
            "*", f"{self.cell()} AS _root", f"{self._path()} AS _path"
        )
        sliced_df, window = SkewAwareWindow(
            indexed_df, ["_root"], ["_path", *tie], rows, min_rows=8 * MAX_LEAF_SIZE
        ).sliced(indexed_df)
        differing_bits = (
            f"length(bin(_path ^ {offset_fn}(_path, {MAX_LEAF_SIZE}) OVER ({window})))"
            for offset_fn in ("lag", "lead")
        )
        depth_expr = f"coalesce(cast(({6 * TREE_LEVELS} - least({', '.join(differing_bits)})) DIV 6 + 1 AS int), 0)"
        with_depth_df = assign(
            sliced_df,
            depth=depth_expr,
            **{name: build_expr(window) for name, build_expr in window_columns.items()},
        )
        return with_depth_df.drop("_root", "_path", "_slice")

    def members(self, points: DataFrame) -> DataFrame:
        """Explode the output of `place` to one row per point and `node_id`: its non-root cells, then the point itself."""
        levels_df = points.selectExpr("*", "explode(sequence(0, depth)) AS level")
        node_id_expr = f"if(level < depth, {self.cell('level + 1')}, xxhash64({self.cell('level')}, x, y, z))"
        return levels_df.selectExpr(
            "*", f"{self.cell('level')} AS parent_id", f"{node_id_expr} AS node_id"
        )

    def _index(self, coordinate: str, level: str) -> str:
        return f"floor({coordinate} / {double(2 * (self.reach + _DISTANCE_TOLERANCE))} * shiftleft(1, 2 * ({level})))"

    def _id(self, level: str, indexes: Sequence[str]) -> str:
        return f"xxhash64({', '.join([*self.keys, level, *indexes])})"

    def _path(self) -> str:
        """Return SQL for the Z-order code within the root cell. Parsing binary as octal spaces the bits three apart."""
        spread_bits = (
            f"cast(conv(bin({self._index(axis, str(TREE_LEVELS))} & {4**TREE_LEVELS - 1}), 8, 10) AS bigint)"
            for axis in AXES
        )
        return " + ".join(
            f"shiftleft({bits}, {shift})" for shift, bits in enumerate(spread_bits)
        )


class PointTree:
    """Spatial tree built from `Grid.members`. Each node has a bounding sphere and the given `aggregates`."""

    def __init__(self, grid: Grid, members: DataFrame, /, **aggregates: str):
        self.grid = grid
        centre = [f"(min({axis}) + max({axis})) / 2 AS {axis}" for axis in AXES]
        half_diagonal = f"sqrt({' + '.join(f'pow(max({axis}) - min({axis}), 2)' for axis in AXES)}) / 2"
        extent = f"{half_diagonal} + sign({half_diagonal}) * {double(_DISTANCE_TOLERANCE)} AS extent"
        node_struct = struct_of(
            [
                "node_id AS id",
                *centre,
                extent,
                *(f"{sql} AS {name}" for name, sql in aggregates.items()),
            ]
        )
        nodes_df = (
            members.groupBy("level", "parent_id", "node_id")
            .agg(*exprs(f"{node_struct} AS node"))
            .drop("node_id")
        )
        is_cell = "node.extent > 0"
        cell_size_aggs = {
            f"cell_{name}": sql
            for name, sql in size_aggregates(nodes_df, is_cell).items()
        }
        self._nodes = stage(
            nodes_df,
            levels=f"coalesce(max(if({is_cell}, level + 1, 0)), 0)",
            **cell_size_aggs,
        )
        self._cells = Sized(
            self._nodes.frame.filter(is_cell),
            *(self._nodes.totals[name] for name in cell_size_aggs),
        )

    def cover(
        self, query_points: DataFrame, radius: str, whole: str | None = None
    ) -> DataFrame:
        """Return one row per query point and `node`, such that the nodes cover each point within `radius` exactly once.

        `gap` is the distance to the node's centre. A cell is accepted without expansion if it lies inside the
        radius or, when `whole` is given, if that predicate holds instead. Only the cells to expand are shuffled;
        the output of the final join is pipelined directly into the caller's partial aggregation.
        """
        is_accepted = (
            f"(node.extent = 0 OR {whole or f'gap + node.extent <= {radius}'})"
        )
        frontiers = [
            query_points.selectExpr(
                "*", f"explode({self.grid.roots_within(radius)}) AS parent_id"
            )
        ]
        for _ in range(self._nodes.totals["levels"]):
            boundary_cells = _children_within_radius(
                frontiers[-1], self._cells, radius
            ).filter(f"NOT {is_accepted}")
            next_frontier = boundary_cells.selectExpr(
                *query_points.columns, "node.id AS parent_id"
            )
            frontiers.append(
                next_frontier if self._cells.is_small else stage(next_frontier).frame
            )
        candidates_df = _children_within_radius(
            reduce(DataFrame.unionByName, frontiers), self._nodes, radius
        )
        return candidates_df.filter(is_accepted).selectExpr(
            *query_points.columns, "node", "gap"
        )

    def closest(
        self, query_points: DataFrame, k: int, tolerance: float = 0
    ) -> DataFrame:
        """Return the `k` nearest zero-extent `node`s per distinct query point, plus any up to `tolerance` farther.

        Uses branch and bound. Every node contains at least one point, so the `k`-th smallest maximum distance
        to a node is an upper bound on the search radius, and each level tightens that bound.
        """
        max_radius = double(self.grid.reach)
        is_point = "node.extent = 0"
        max_distance = "gap + node.extent"
        by_max_distance = f"ORDER BY {max_distance} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        upper_bound = f"nth_value({max_distance}, {k}) OVER (PARTITION BY x, y, z {by_max_distance}) + {double(tolerance)}"

        def prune(*dfs: DataFrame) -> DataFrame:
            nodes_df = reduce(
                DataFrame.unionByName,
                (df.selectExpr(*AXES, "node", "gap") for df in dfs),
            )
            return stage(
                assign(nodes_df, radius=f"least({upper_bound}, {max_radius})").filter(
                    "gap - node.extent <= radius"
                )
            ).frame

        roots_df = query_points.selectExpr(
            *AXES, f"explode({self.grid.roots_within(max_radius)}) AS parent_id"
        )
        candidates_df = prune(
            _children_within_radius(roots_df, self._nodes, max_radius)
        )
        for _ in range(self._nodes.totals["levels"]):
            frontier = candidates_df.filter(f"NOT {is_point}").selectExpr(
                *AXES, "radius", "node.id AS parent_id"
            )
            candidates_df = prune(
                candidates_df.filter(is_point),
                _children_within_radius(frontier, self._nodes, "radius"),
            )
        return candidates_df.drop("radius")


def _children_within_radius(
    frontier: DataFrame, nodes: Sized, radius: str
) -> DataFrame:
    children_df = lookup(frontier, nodes, ["parent_id"], AXES, "inner")
    return children_df.selectExpr("*", f"{chord_distance('node')} AS gap").filter(
        f"gap - node.extent <= {radius}"
    )
