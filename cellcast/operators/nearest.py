"""Exact nearest-neighbour search over grid cells, at any distance, without a full cross join.

The known cells form a geohash prefix tree, searched by branch and bound one level at a time. Each
area has a bounding box, which gives a lower bound on the distance to its cells, and a
representative cell, which gives an upper bound on the nearest distance. An area is pruned only when
its lower bound exceeds the best upper bound, so only a few candidates per query remain at each
level and the true nearest cell is never discarded.

Locations are unit vectors. Euclidean (chord) distance between them gives the same ordering as
great-circle distance, with no special case at the antimeridian or the poles.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    broadcast,
    col,
    collect_list,
    cos,
    explode,
    expr,
    inline,
    least,
    length,
    lit,
    min_by,
    radians,
    sin,
    sqrt,
    struct,
    substring,
)

from cellcast.functions import geohash
from cellcast.operators.joins import lookup_join
from cellcast.operators.sizing import fits_broadcast
from cellcast.storage import materialize

EARTH_RADIUS_KM = 6371.0

# Distances within a millimetre of each other are ties, broken by the smallest geohash.
TIE_TOLERANCE_KM = 1e-6

_AXES = ("x", "y", "z")


def with_nearest_cell(cells_df: DataFrame, known_cells_df: DataFrame) -> DataFrame:
    """Add the `nearest_cell` in `known_cells_df` and its `distance_km` to each distinct `grid_cell`.

    Both are null if `known_cells_df` is empty.
    """
    queries_df = materialize(_with_unit_vector(cells_df))
    areas_df = materialize(_compute_area_bounds(_with_unit_vector(known_cells_df)))

    # The top level has one area per geohash character, so it is always small enough to broadcast.
    top_level_df = queries_df.withColumn("area", explode(lit(list(geohash.ALPHABET))))
    frontier_df = _prune_candidates(
        top_level_df.join(broadcast(areas_df.filter(length("area") == 1)), "area")
    )
    for precision in range(2, geohash.GRID_PRECISION + 1):
        frontier_df = _prune_candidates(
            _descend(frontier_df, _group_areas_by_parent(areas_df, precision))
        )

    distance_km = asin(least(col("reach") / 2, lit(1.0))) * (2 * EARTH_RADIUS_KM)
    min_distance_km = F.min(distance_km).over(Window.partitionBy("grid_cell"))
    nearest_df = (
        frontier_df.withColumns({"distance_km": distance_km, "least": min_distance_km})
        .filter(col("distance_km") <= col("least") + TIE_TOLERANCE_KM)
        .groupBy("grid_cell")
        .agg(
            F.min("area").alias("nearest_cell"),
            min_by("distance_km", "area").alias("distance_km"),
        )
    )
    return queries_df.drop(*_AXES).join(nearest_df, "grid_cell", "left")


def _with_unit_vector(cells_df: DataFrame) -> DataFrame:
    centre = geohash.decode("grid_cell")
    radians_df = cells_df.withColumns(
        {"_lat": radians(centre["latitude"]), "_lon": radians(centre["longitude"])}
    )
    vector = {
        "x": cos("_lat") * cos("_lon"),
        "y": cos("_lat") * sin("_lon"),
        "z": sin("_lat"),
    }
    return radians_df.withColumns(vector).drop("_lat", "_lon")


def _compute_area_bounds(known_cells_df: DataFrame) -> DataFrame:
    """Compute each non-empty area's bounding box and the coordinates of its first cell."""
    bounds = [
        bound
        for axis in _AXES
        for bound in (
            F.min(axis).alias(f"low_{axis}"),
            F.max(axis).alias(f"high_{axis}"),
            min_by(axis, "grid_cell").alias(f"cell_{axis}"),
        )
    ]
    prefixes_df = known_cells_df.withColumn(
        "area", explode(geohash.geohash_prefixes("grid_cell"))
    )
    return prefixes_df.groupBy("area").agg(*bounds)


def _group_areas_by_parent(areas_df: DataFrame, precision: int) -> DataFrame:
    """Group the areas at `precision` by parent prefix. A parent has at most 32 children."""
    level_df = areas_df.filter(length("area") == precision)
    by_parent = level_df.groupBy(substring("area", 1, precision - 1).alias("parent"))
    return by_parent.agg(collect_list(struct(*areas_df.columns)).alias("children"))


def _euclidean_norm(offsets: list[Column]) -> Column:
    x, y, z = offsets
    return sqrt(x * x + y * y + z * z)


def _descend(frontier_df: DataFrame, children_df: DataFrame) -> DataFrame:
    """Replace each query's candidate areas with their children."""
    parents_df = frontier_df.select("grid_cell", *_AXES, col("area").alias("parent"))
    if not fits_broadcast(children_df):
        # A shuffled lookup join reads its input twice; materialize to avoid recomputing prior levels.
        parents_df = materialize(parents_df)
        children_df = materialize(children_df)
    joined_df = lookup_join(
        parents_df, children_df, ["parent"], spread_by=["grid_cell"], how="inner"
    )
    return joined_df.select("grid_cell", *_AXES, inline("children"))


def _prune_candidates(candidates_df: DataFrame) -> DataFrame:
    """Keep areas that may hold the nearest cell. `reach` is the distance to an area's first cell."""
    box_offsets = [
        expr(f"greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0d)")
        for axis in _AXES
    ]
    cell_offsets = [expr(f"cell_{axis} - {axis}") for axis in _AXES]
    distances_df = candidates_df.select(
        "grid_cell",
        *_AXES,
        "area",
        _euclidean_norm(box_offsets).alias("floor"),
        _euclidean_norm(cell_offsets).alias("reach"),
    )
    best_upper_bound = F.min("reach").over(Window.partitionBy("grid_cell"))
    tolerance = 2 * TIE_TOLERANCE_KM / EARTH_RADIUS_KM
    return distances_df.withColumn("best", best_upper_bound).filter(
        col("floor") <= col("best") + tolerance
    )
