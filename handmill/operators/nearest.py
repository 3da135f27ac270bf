"""Exact k-nearest-neighbour search on a small integer grid, without a cross join.

Nearby points on the Z-order curve give each point a search radius guaranteed to contain its
nearest neighbours. A single equi-join on grid cells about as wide as that radius then finds them.
Dense regions get small radii and cells, so the work per point stays roughly constant.
(M. Connor and P. Kumar, "Fast construction of k-nearest neighbor graphs for point clouds", 2010.)
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from handmill.functions.columns import named_exprs, struct_of
from handmill.operators.ranking import top_per_group
from handmill.operators.salting import salted_join
from handmill.session import get_shuffle_partitions
from handmill.storage.scratch import materialize

GRID_BITS = 10
_GRID_MAX = (1 << GRID_BITS) - 1

# Cells are 2^level wide. The maximum level bounds the number of distinct locations per join key.
_LEVELS = range(1, 7)

# The Z-order curve has discontinuities; shifting the grid moves them to different locations.
_CURVE_SHIFTS = (0, _GRID_MAX // 3)


def nearest_neighbours(
    points: DataFrame, id_col: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Return each point's `k` nearest neighbours: neighbour_rank, neighbour_id, squared_distance.

    Coordinates are integers from 0 to 2^GRID_BITS - 1. Ties are broken by the smaller id.
    """
    points = materialize(points.select(id_col, *axes))
    # Among points with identical coordinates, only the k + 1 smallest ids can be neighbours.
    eligible_points = materialize(
        top_per_group(points, axes, [id_col], k + 1, "rank_in_place")
    )
    grid_index = eligible_points.selectExpr(
        f"{id_col} AS neighbour_id",
        f"{struct_of(axes)} AS other",
        f"explode(sequence({_LEVELS[0]}, {_LEVELS[-1]})) AS level",
    ).select(
        "*",
        *named_exprs(
            **{f"cell_{axis}": f"shiftright(other.{axis}, level)" for axis in axes}
        ),
    )

    # Spark's size estimates ignore the fan-out of `explode` on both sides. By default it would
    # broadcast one side and run the whole join in a single task.
    num_tasks = get_shuffle_partitions(points.sparkSession)
    join_keys = ["level", *(f"cell_{a}" for a in axes)]
    candidates = (
        _cells_within_radius(_compute_search_radii(eligible_points, axes, k), axes)
        .repartition(num_tasks, *join_keys)
        .join(grid_index.repartition(num_tasks, *join_keys).hint("merge"), join_keys)
        .selectExpr("*", f"bigint({_squared_distance(axes)}) AS squared_distance")
        .where("squared_distance <= squared_radius")
    )
    order_by = ["squared_distance", "neighbour_id"]
    nearest_by_location = materialize(
        top_per_group(candidates, axes, order_by, k + 1, "rank")
        .groupBy(*axes)
        .agg(*named_exprs(nearest=f"sort_array(collect_list({struct_of(order_by)}))"))
    )
    neighbours_expr = f"slice(filter(nearest, n -> n.neighbour_id <> {id_col}), 1, {k})"
    return (
        salted_join(points, nearest_by_location, axes, [id_col])
        .selectExpr(id_col, f"posexplode({neighbours_expr}) AS (place, n)")
        .selectExpr(
            id_col,
            "place + 1 AS neighbour_rank",
            "n.neighbour_id",
            "n.squared_distance",
        )
    )


def _squared_distance(axes: Sequence[str]) -> str:
    return " + ".join(
        f"({axis} - other.{axis}) * ({axis} - other.{axis})" for axis in axes
    )


def _compute_search_radii(
    eligible_points: DataFrame, axes: Sequence[str], k: int
) -> DataFrame:
    """Return a `squared_radius` per location that covers k + 1 points, or else the whole grid."""
    z_order = " | ".join(
        f"shiftleft(bigint(({axis} + shift) & {1 << bit}), {bit * (len(axes) - 1) + i})"
        for bit in range(GRID_BITS + 1)
        for i, axis in enumerate(axes)
    )
    window_spec = f"""
        PARTITION BY shift, stretch ORDER BY z_order ROWS BETWEEN {k} PRECEDING AND {k} FOLLOWING"""
    distances = f"sort_array(transform(close_by, other -> {_squared_distance(axes)}))"
    return (
        eligible_points.selectExpr("*", f"explode(array{_CURVE_SHIFTS}) AS shift")
        .selectExpr("*", f"{z_order} AS z_order")
        .repartitionByRange("shift", "z_order")
        .selectExpr("*", "spark_partition_id() AS stretch")
        .selectExpr(
            "*", f"collect_list({struct_of(axes)}) OVER ({window_spec}) AS close_by"
        )
        .where("rank_in_place = 1")
        .selectExpr(*axes, f"get({distances}, {k}) AS bound")
        .repartition(get_shuffle_partitions(eligible_points.sparkSession), *axes)
        .groupBy(*axes)
        .agg(
            *named_exprs(
                squared_radius=f"coalesce(min(bound), {len(axes) * _GRID_MAX**2})"
            )
        )
    )


def _cells_within_radius(locations: DataFrame, axes: Sequence[str]) -> DataFrame:
    level = f"int(least(ceil(log2(greatest(reach, {2 ** _LEVELS[0]}))), {_LEVELS[-1]}))"
    cells = locations.selectExpr(
        "*", "int(sqrt(squared_radius)) AS reach", f"{level} AS level"
    )
    for axis in axes:
        min_cell = f"shiftright(greatest({axis} - reach, 0), level)"
        max_cell = f"shiftright(least({axis} + reach, {_GRID_MAX}), level)"
        cells = cells.selectExpr(
            "*", f"explode(sequence({min_cell}, {max_cell})) AS cell_{axis}"
        )
    return cells
