"""Connected components (regions) of adjacent grid cells, computed in a fixed number of passes.

The grid is partitioned into tiles, and cells are merged within each tile. Later passes use larger
tiles and process only the edges that cross the smaller tiles' borders. Tile geometry bounds the
size of every task regardless of the data: 16,384 cells in the first pass and about 1.6 million
border edges in the last. The number of passes does not depend on a region's diameter or shape.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    lit,
    when,
)

from cellcast.functions.geohash import GRID_BITS
from cellcast.functions.numbers import double
from cellcast.operators.grid import touching_cells
from cellcast.operators.joins import lookup_join
from cellcast.storage import materialize

# Log2 of the tile side length in each pass. The last tile covers the whole grid.
TILE_BITS = (7, 12, GRID_BITS)


def with_regions(cells_df: DataFrame) -> DataFrame:
    """Add `region`: the smallest `grid_cell` in each cell's connected component."""
    edges_df = materialize(_build_adjacency_edges(cells_df.select("grid_cell")))
    tile_levels = sorted(
        row.tile_bits for row in edges_df.select("tile_bits").distinct().collect()
    )

    label_mappings: list[DataFrame] = []
    for tile_bits in tile_levels:
        level_edges_df = edges_df.where(col("tile_bits") == tile_bits)
        for endpoint in ("left", "right"):
            level_edges_df = _apply_label_merges(
                level_edges_df, endpoint, label_mappings
            )
        label_mappings.append(materialize(_merge_within_tiles(level_edges_df)))
    return _apply_label_merges(
        cells_df.withColumn("region", col("grid_cell")), "region", label_mappings
    )


def hotspot_regions(cells_df: DataFrame) -> DataFrame:
    """Group the `grid_demand` cells with above-average demand into connected regions.

    Each row also includes its region's cell count and unweighted mean demand.
    """
    avg_demand, min_demand = cells_df.agg(
        avg("mean_demand"), F.min("mean_demand")
    ).first()
    # Rounding can put the average of equal values just below them; no cell is a hotspot then.
    hotspots_df = cells_df.where(
        col("mean_demand") > greatest(double(avg_demand), double(min_demand))
    )
    region_cells_df = materialize(
        with_regions(hotspots_df.select("grid_cell", "mean_demand"))
    )
    region_stats_df = region_cells_df.groupBy("region").agg(
        count("*").alias("region_cells"), avg("mean_demand").alias("region_demand")
    )
    joined_df = lookup_join(
        region_cells_df, region_stats_df, ["region"], spread_by=["grid_cell"]
    )
    return joined_df.select(
        "grid_cell", "mean_demand", "region", "region_cells", "region_demand"
    )


def _build_adjacency_edges(cells_df: DataFrame) -> DataFrame:
    """Return one edge per pair of adjacent cells, with the smallest tile that contains both."""

    def tile_id(x: str, y: str, bits: int | Column) -> Column:
        tile_coords = (
            call_function("shiftright", col(axis), lit(bits)) for axis in (x, y)
        )
        return concat_ws(",", *tile_coords)

    shared_tile_bits = [
        when(
            tile_id("x", "y", bits) == tile_id("neighbour.x", "neighbour.y", bits), bits
        )
        for bits in TILE_BITS
    ]
    pairs_df = touching_cells(cells_df).where(
        col("grid_cell") < col("neighbour.grid_cell")
    )
    return pairs_df.withColumn("tile_bits", coalesce(*shared_tile_bits)).select(
        "grid_cell",
        "tile_bits",
        tile_id("x", "y", col("tile_bits")).alias("tile"),
        col("grid_cell").alias("left"),
        col("neighbour.grid_cell").alias("right"),
    )


def _apply_label_merges(
    df: DataFrame, column: str, label_mappings: list[DataFrame]
) -> DataFrame:
    """Relabel `column` by applying each pass's label-to-root mapping in order."""
    for mapping_df in label_mappings:
        roots_df = mapping_df.withColumnRenamed("label", column)
        df = lookup_join(df, roots_df, [column], spread_by=["grid_cell"])
        df = df.withColumn(column, coalesce("root", column)).drop("root")
    return df


def _merge_within_tiles(edges_df: DataFrame) -> DataFrame:
    """Map each non-root `label` to `root`, the smallest label connected to it within its tile."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def union_find(tile_pdf: pd.DataFrame) -> pd.DataFrame:
        endpoints, labels = pd.factorize(
            pd.concat([tile_pdf["left"], tile_pdf["right"]]), sort=True
        )
        left, right = endpoints.reshape(2, -1)
        root = np.arange(len(labels))
        while (root[left] != root[right]).any():
            left_root, right_root = root[left], root[right]
            np.minimum.at(
                root,
                np.maximum(left_root, right_root),
                np.minimum(left_root, right_root),
            )
            while (root[root] != root).any():
                root = root[root]
        is_relabelled = root != np.arange(len(labels))
        return pd.DataFrame(
            {"label": labels[is_relabelled], "root": labels[root[is_relabelled]]}
        )

    edges_by_tile = edges_df.select("tile", "left", "right").distinct().groupBy("tile")
    return edges_by_tile.applyInPandas(union_find, "label string, root string")
