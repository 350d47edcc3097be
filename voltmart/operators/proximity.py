"""Exact 2D neighbour counts and nearest-neighbour search, without pairwise comparisons in dense areas.

Points with the same coordinates are grouped into one site. Each site probes the surrounding grid cells. Sites in a
sparse cell are compared individually. A dense cell is checked by its bounding box: it is counted in full if the box
lies within the radius, pruned if it lies outside, and otherwise split into quadrants and probed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number

from voltmart.operators.joins import broadcast_if_small, lookup_join
from voltmart.operators.reshape import union_by_name
from voltmart.operators.skew import split_by_keys
from voltmart.scratch import ScratchDir

MAX_SITES_COMPARED = 128

_POSITION_COLUMNS = ["plane", "x", "y"]
_CELL_KEY = ["plane", "cell_x", "cell_y"]


def find_neighbours_within_radius(
    points_df: DataFrame, radius: int, max_cell_sites: int = MAX_SITES_COMPARED
) -> DataFrame:
    """For each point, count the other points in the same plane at most ``radius`` away and find the nearest.

    ``points_df`` has a unique ``id``, a ``plane``, and integer ``x`` and ``y``, so distances compare exactly.
    Returns ``id``, ``plane``, the number of ``neighbours``, and the ``nearest_id`` (the smallest on a tie)
    with its ``squared_distance``.
    """
    if radius <= 0 or radius**2 * max(max_cell_sites, MAX_SITES_COMPARED) >= 2**62:
        raise ValueError(
            "the radius must be positive, and small enough for multiples of its square to fit 64 bits"
        )
    scratch = ScratchDir(points_df.sparkSession, "neighbours")
    points_df = scratch.store(points_df.select("id", *_POSITION_COLUMNS))
    sites_df = scratch.store(
        points_df.groupBy(*_POSITION_COLUMNS).agg(
            F.min("id").alias("site"), count("*").alias("weight")
        )
    )

    point_sites_df = lookup_join(points_df, sites_df, _POSITION_COLUMNS, "inner")
    second_ids_df = (
        point_sites_df.filter("id != site")
        .groupBy("site")
        .agg(F.min("id").alias("runner_up"))
    )
    neighbours_df = _search(sites_df, radius, max_cell_sites, scratch).join(
        second_ids_df, "site", "left"
    )
    return lookup_join(point_sites_df, neighbours_df, "site").selectExpr(
        "id",
        "plane",
        "reached - 1 as neighbours",
        "case when weight = 1 then nearest.id when id = site then runner_up else site end as nearest_id",
        "if(weight = 1, nearest.squared, 0) as squared_distance",
    )


def _search(
    sites_df: DataFrame, radius: int, max_cell_sites: int, scratch: ScratchDir
) -> DataFrame:
    """Return each site's count of points in range (``reached``, including its own) and its ``nearest`` other site."""
    cell_bits = radius.bit_length()
    radius_sq = radius**2
    # "counted" is set once an enclosing cell is counted in full; "bound" caps the nearest squared distance.
    probes_df = _assign_grid_cells(sites_df, cell_bits).selectExpr(
        "site", "x", "y", *_CELL_KEY, "false as counted", f"{radius_sq}L as bound"
    )
    probes_df = _replicate_to_cells(probes_df, scale=1, offsets=(-1, 0, 1))
    partial_dfs = []
    while True:
        cell_sites_df = _assign_grid_cells(sites_df, cell_bits)
        dense_cells_df = broadcast_if_small(
            _bounding_boxes(cell_sites_df).filter(col("sites") > max_cell_sites),
            scratch=scratch,
        )
        if dense_cells_df.isEmpty():
            partial_dfs.append(
                _match_within_cells(probes_df, cell_sites_df, radius_sq, max_cell_sites)
            )
            break
        sparse_sites_df, dense_sites_df = split_by_keys(
            cell_sites_df, dense_cells_df.select(*_CELL_KEY)
        )
        checked_df = scratch.store(
            _check_bounding_boxes(probes_df, dense_cells_df, radius_sq)
        )
        partial_dfs.append(
            _match_within_cells(probes_df, sparse_sites_df, radius_sq, max_cell_sites)
        )
        partial_dfs.append(
            checked_df.filter("inside and not counted").selectExpr(
                "site", "points as reached"
            )
        )

        unresolved_df = checked_df.filter("not inside or may_be_nearest").withColumn(
            "counted", col("inside")
        )
        probes_df = _replicate_to_cells(
            unresolved_df.select(*probes_df.columns), scale=2, offsets=(0, 1)
        )
        sites_df = scratch.store(dense_sites_df.select(*sites_df.columns))
        cell_bits = cell_bits - 1
    return (
        union_by_name(partial_dfs)
        .groupBy("site")
        .agg(F.sum("reached").alias("reached"), F.min("nearest").alias("nearest"))
    )


def _assign_grid_cells(sites_df: DataFrame, cell_bits: int) -> DataFrame:
    return sites_df.selectExpr(
        "*",
        f"shiftright(x, {cell_bits}) as cell_x",
        f"shiftright(y, {cell_bits}) as cell_y",
    )


def _replicate_to_cells(
    probes_df: DataFrame, scale: int, offsets: tuple[int, ...]
) -> DataFrame:
    """Multiply each probe's cell coordinates by ``scale`` and replicate it at ``offsets`` along both axes."""
    for axis in ("cell_x", "cell_y"):
        cells_sql = ", ".join(f"{axis} * {scale} + {offset}" for offset in offsets)
        probes_df = probes_df.withColumn(axis, expr(f"explode(array({cells_sql}))"))
    return probes_df


def _bounding_boxes(cell_sites_df: DataFrame) -> DataFrame:
    bbox_exprs = (
        "min(x) as west",
        "max(x) as east",
        "min(y) as south",
        "max(y) as north",
    )
    return cell_sites_df.groupBy(*_CELL_KEY).agg(
        *map(expr, ("count(*) as sites", "sum(weight) as points", *bbox_exprs))
    )


def _squared_distance_sql(dx: str, dy: str) -> str:
    return f"({dx}) * ({dx}) + ({dy}) * ({dy})"


def _match_within_cells(
    probes_df: DataFrame, cell_sites_df: DataFrame, radius_sq: int, max_cell_sites: int
) -> DataFrame:
    """Return each probe's count of points in range and nearest site in its cell of at most ``max_cell_sites`` sites.

    Distance and rank within the cell are packed into one integer, so matches are aggregated as they are produced,
    without a sort.
    """
    rank = row_number().over(Window.partitionBy(*_CELL_KEY).orderBy("other")) - 1
    candidates_df = cell_sites_df.selectExpr(
        *_CELL_KEY, "site as other", "x as other_x", "y as other_y", "weight"
    )
    distance_sq = _squared_distance_sql("x - other_x", "y - other_y")
    in_range = expr(f"{distance_sq} <= if(counted, bound, {radius_sq})")
    # Force a sort-merge join: probes compress so well that Spark would broadcast them and run all comparisons
    # in the few tasks that read the sites.
    matches_df = lookup_join(
        probes_df,
        candidates_df.withColumn("rank", rank).hint("merge"),
        _CELL_KEY,
        "inner",
        where=in_range,
    )
    sort_key = f"if(other != site, ({distance_sq}) * {max_cell_sites} + rank, null)"
    cell_results_df = matches_df.groupBy("site", "cell_x", "cell_y").agg(
        expr("sum(if(counted, 0, weight)) as reached"),
        expr(f"min({sort_key}) div {max_cell_sites} as squared"),
        expr(f"min_by(other, {sort_key}) as id"),
    )
    return cell_results_df.selectExpr(
        "site", "reached", "if(id is null, null, struct(squared, id)) as nearest"
    )


def _check_bounding_boxes(
    probes_df: DataFrame, dense_cells_df: DataFrame, radius_sq: int
) -> DataFrame:
    """Join probes to dense cells in range, flagging boxes that lie inside the radius or may hold the nearest site."""
    min_distance_sq = _squared_distance_sql(
        "greatest(west - x, x - east, 0)", "greatest(south - y, y - north, 0)"
    )
    max_distance_sq = _squared_distance_sql(
        "greatest(x - west, east - x)", "greatest(y - south, north - y)"
    )
    in_range_df = lookup_join(
        probes_df,
        dense_cells_df,
        _CELL_KEY,
        "inner",
        where=expr(f"{min_distance_sq} <= {radius_sq}"),
    )
    # A dense cell always contains another site, so its farthest corner is an upper bound on the nearest distance.
    upper_bound = F.min(expr(f"least(bound, {max_distance_sq})")).over(
        Window.partitionBy("site")
    )
    return in_range_df.withColumn("bound", upper_bound).selectExpr(
        *probes_df.columns,
        "points",
        f"{max_distance_sq} <= {radius_sq} as inside",
        f"{min_distance_sq} <= bound as may_be_nearest",
    )
