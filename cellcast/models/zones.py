"""Cluster grid cells into compact geographic zones using k-means on the cell centres."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    broadcast,
    col,
    hypot,
    lit,
    transform,
)

from cellcast.functions import geohash
from cellcast.models.examples import place_rows
from cellcast.operators.folds import SEED
from cellcast.storage import literal_table

ZONES = 16

_MAX_ITERATIONS = 300
_MAX_STARTS = 10

# Centroids have converged once they move less than this fraction of the minimum zone radius.
# A step of that size changes the clustering cost by less than 0.1%.
_CONVERGENCE_TOLERANCE = 0.03

_CELL_AREA = (360 / geohash.GRID_SIDE) * (180 / geohash.GRID_SIDE)
_COORDINATE_COLUMNS = ("latitude", "longitude")
_ZONE_SCHEMA = (
    "zone int, zone_latitude double, zone_longitude double, zone_demand double"
)


def assign_zones(
    cells_df: DataFrame, num_zones: int = ZONES, seed: int = SEED
) -> DataFrame:
    """Assign each cell from `grid_demand` a `zone`, with the zone's centroid and mean demand.

    Cells are weighted equally for clustering, while `zone_demand` is averaged over observations.
    If there are too few cells, each becomes its own zone. If k-means leaves a zone empty, it is
    restarted with a new seed.
    """
    coordinates_df = cells_df.withColumns(geohash.decode("grid_cell"))
    mean_demand = F.sum(col("mean_demand") * col("row_count")) / F.sum("row_count")
    for attempt in range(_MAX_STARTS):
        centroids = _fit_centroids(coordinates_df, num_zones, seed + attempt)
        assignments_df = _with_nearest_centroid(coordinates_df, centroids)
        zone_demands = assignments_df.groupBy("zone").agg(mean_demand).collect()
        if len(zone_demands) == len(centroids):
            records = [(zone, *centroids[zone], mean) for zone, mean in zone_demands]
            zones_df = literal_table(cells_df.sparkSession, records, _ZONE_SCHEMA)
            joined_df = assignments_df.join(broadcast(zones_df), "zone")
            return joined_df.select(
                "grid_cell", *_COORDINATE_COLUMNS, *zones_df.columns
            )
    raise RuntimeError(f"K-means left a zone empty in each of {_MAX_STARTS} starts.")


def _fit_centroids(
    coordinates_df: DataFrame, num_zones: int, seed: int
) -> list[list[float]]:
    num_cells = coordinates_df.count()
    if num_cells <= num_zones:
        return sorted(map(list, coordinates_df.select(*_COORDINATE_COLUMNS).collect()))
    min_radius = math.sqrt(num_cells / num_zones * _CELL_AREA / math.tau)
    kmeans = KMeans(
        k=num_zones,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE * min_radius,
    )
    features = array_to_vector(array(*_COORDINATE_COLUMNS)).alias("features")
    model = kmeans.fit(place_rows(coordinates_df, ["grid_cell"]).select(features))
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    # If k-means finds too few centroids, pad with duplicates so the missing zones count as empty.
    return centroids + centroids[:1] * (num_zones - len(centroids))


def _with_nearest_centroid(
    coordinates_df: DataFrame, centroids: list[list[float]]
) -> DataFrame:
    distances = transform(
        lit(centroids).cast("array<array<double>>"),
        lambda centroid: hypot(
            centroid[0] - col("latitude"), centroid[1] - col("longitude")
        ),
    )
    nearest_index = array_position("distances", array_min("distances")) - 1
    return coordinates_df.withColumn("distances", distances).withColumn(
        "zone", nearest_index.cast("int")
    )
