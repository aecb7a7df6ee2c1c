"""Spatial demand queries: area rollups, neighbours, hotspot regions and zones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from cellcast.models.zones import assign_zones
from cellcast.operators import areas, grid, regions
from cellcast.operators.joins import lookup_join
from cellcast.operators.nearest import with_nearest_cell
from cellcast.sources.tables import read_splits, read_train


def area_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up demand and peak hour by geohash prefixes of length 3 to 6, for zoomable maps."""
    return areas.area_rollup(read_train(spark, data_dir))


def neighbour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean demand of each grid cell and of its up to eight neighbours."""
    return grid.with_neighbour_demand(grid.grid_demand(read_train(spark, data_dir)))


def nearest_known_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unseen test grid cell, return the nearest cell with history and its mean demand."""
    train_df, test_df = read_splits(spark, data_dir)
    known_cells_df = grid.grid_demand(train_df)
    test_cells_df = grid.with_grid_cell(test_df).select("grid_cell").distinct()
    # A left join runs after the `distinct`, whereas an anti-join would be pushed down to raw rows.
    unseen_cells_df = test_cells_df.join(known_cells_df, "grid_cell", "left").filter(
        isnull("row_count")
    )
    nearest_df = with_nearest_cell(unseen_cells_df.select("grid_cell"), known_cells_df)
    demand_df = known_cells_df.select(
        col("grid_cell").alias("nearest_cell"), "mean_demand"
    )
    joined_df = lookup_join(
        nearest_df, demand_df, ["nearest_cell"], spread_by=["grid_cell"]
    )
    return joined_df.select("grid_cell", "nearest_cell", "distance_km", "mean_demand")


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group grid cells with above-average demand into contiguous regions, such as town centres."""
    return regions.hotspot_regions(grid.grid_demand(read_train(spark, data_dir)))


def spatial_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the grid cells into 16 compact zones, for use as a coarse location feature."""
    return assign_zones(grid.grid_demand(read_train(spark, data_dir)))
