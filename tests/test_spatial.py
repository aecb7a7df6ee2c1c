"""Tests for nearest cells, regions and zones against brute-force results on spatial edge cases."""

import random

import numpy as np
import pytest

from cellcast.functions.geohash import GRID_SIDE
from cellcast.models.zones import ZONES
from cellcast.operators.nearest import with_nearest_cell
from cellcast.operators.regions import hotspot_regions, with_regions
from cellcast.plans import sql
from cellcast.plans.spatial import spatial_zones
from cellcast.storage import literal_table
from tests.builders import cell_at
from tests.support import assert_same_rows, run_sql_to_pandas

MAX_GRID_INDEX = GRID_SIDE - 1


def cells(spark, positions):
    return literal_table(
        spark, [(cell_at(x, y),) for x, y in positions], "grid_cell string"
    )


def great_circle_km(origin, destinations):
    def to_radians(x, y):
        return np.radians((y + 0.5) * 180 / GRID_SIDE - 90), np.radians(
            (x + 0.5) * 360 / GRID_SIDE
        )

    (lat, lon), (lats, lons) = to_radians(*origin), to_radians(
        *np.array(destinations).T
    )
    lat_term = np.sin((lats - lat) / 2) ** 2
    lon_term = np.sin((lons - lon) / 2) ** 2
    haversine = lat_term + np.cos(lat) * np.cos(lats) * lon_term
    return 2 * 6371 * np.arcsin(np.sqrt(haversine))


def scatter(rng, count, x, y, radius):
    offsets = (
        (rng.randint(-radius, radius), rng.randint(-radius, radius))
        for _ in range(count)
    )
    return {
        ((x + dx) % GRID_SIDE, min(max(y + dy, 0), MAX_GRID_INDEX))
        for dx, dy in offsets
    }


@pytest.mark.parametrize("known_everywhere", [True, False])
def test_nearest_cell_matches_brute_force(spark, known_everywhere):
    rng = random.Random(0)
    town = (16384, 8192, 30)
    date_line = (0, 20000, 20)
    pole = (9000, MAX_GRID_INDEX, 400)
    globe = (0, 16384, 16384)
    areas = [town, date_line, pole, globe]
    covered_areas = areas if known_everywhere else [town]
    candidates = sorted(
        set().union(*(scatter(rng, 150, *area) for area in covered_areas))
    )
    query_points = set().union(*(scatter(rng, 60, *area) for area in areas))

    expected = []
    for position in query_points:
        distances = great_circle_km(position, candidates)
        tied_indices = np.flatnonzero(distances <= distances.min() + 1e-6)
        nearest = min(
            (cell_at(*candidates[i]), float(distances[i])) for i in tied_indices
        )
        expected.append((cell_at(*position), *nearest))
    assert_same_rows(
        with_nearest_cell(cells(spark, query_points), cells(spark, candidates)),
        expected,
    )


def test_nearest_cell_is_null_without_candidates(spark):
    nearest_df = with_nearest_cell(cells(spark, [(1, 1)]), cells(spark, []))
    assert_same_rows(nearest_df, [(cell_at(1, 1), None, None)])


def flood_fill(positions):
    unvisited, labelled = set(positions), []
    while unvisited:
        region = [unvisited.pop()]
        for x, y in region:
            neighbours = {
                ((x + dx) % GRID_SIDE, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)
            }
            region.extend(neighbours & unvisited)
            unvisited -= neighbours
        geohashes = [cell_at(*position) for position in region]
        region_id = min(geohashes)
        labelled.extend((geohash, region_id) for geohash in geohashes)
    return labelled


def test_regions_match_flood_fill(spark):
    rng = random.Random(0)
    long_zigzag = {(x % GRID_SIDE, 4095 + x % 2) for x in range(-300, 9000)}
    tile_corner_clusters = scatter(rng, 1900, 8192, 12288, 30)
    polar_positions = {
        (5, MAX_GRID_INDEX),
        (5 + GRID_SIDE // 2, MAX_GRID_INDEX),
        (5, 0),
    }
    positions = long_zigzag | tile_corner_clusters | polar_positions
    regions_df = with_regions(cells(spark, positions)).select("grid_cell", "region")
    assert_same_rows(regions_df, flood_fill(positions))


def test_zone_clustering_converges_to_compact_clusters(spark, medium_data):
    zones = spatial_zones(spark, medium_data).toPandas()
    grid = run_sql_to_pandas(medium_data, sql.load_statement("grid"))
    zones = zones.merge(grid, on=["grid_cell", "latitude", "longitude"], validate="1:1")
    assert len(zones) == len(grid)
    assert sorted(zones.zone.unique()) == list(range(ZONES))

    points = zones[["latitude", "longitude"]]
    centroids = (
        zones.groupby("zone")[["zone_latitude", "zone_longitude"]].first().to_numpy()
    )
    sq_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(zones)), zones.zone]
    assert assigned_sq_distances == pytest.approx(
        sq_distances.min(axis=1), rel=1e-12, abs=0
    )
    min_inertia = (
        ((points - points.groupby(zones.zone).transform("mean")) ** 2).sum().sum()
    )
    assert min_inertia >= 0.99 * assigned_sq_distances.sum()
    assert (
        assigned_sq_distances.sum()
        <= 0.15 * ((points - points.mean()) ** 2).sum().sum()
    )

    by_zone = zones.assign(total=zones.mean_demand * zones.row_count).groupby("zone")
    expected = by_zone.total.transform("sum") / by_zone.row_count.transform("sum")
    assert zones.zone_demand.to_numpy() == pytest.approx(expected.to_numpy())
