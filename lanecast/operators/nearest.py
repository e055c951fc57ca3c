"""Exact geospatial nearest-neighbour search without a cross join.

Sites are points on the unit sphere, indexed by a hierarchical grid of cubic cells. The search
descends one level per equi-join, pruning cells that are farther from the query point than the
nearest site found so far. This leaves a few cells per point, regardless of site density or
distance.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanecast.operators.ranking import first_per_key
from lanecast.operators.skew import lookup
from lanecast.sources.storage import materialize

EARTH_RADIUS_KM = 6371.0

_AXES = "xyz"
# Each level divides the cell edge by this factor. The finest cells are a few centimetres wide.
_BRANCHING_FACTOR = 4
_LEVELS = 15
# Floating-point tolerance in Earth radii, so that equidistant sites all survive pruning.
_TOLERANCE = 1e-12


def great_circle_km(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Return the haversine distance in kilometres between two points given in degrees."""
    sin_half_dlat, sin_half_dlon = (
        F.sin(F.radians(delta) / 2) for delta in (other_lat - lat, other_lon - lon)
    )
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def _to_cartesian() -> Column:
    lat, lon = F.radians("lat"), F.radians("lon")
    coords = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return F.struct(
        *(coord.alias(axis) for coord, axis in zip(coords, _AXES, strict=True))
    )


def _grid_cell(level: Column | int, point_col: str = "site_point") -> Column:
    """Return the grid cell containing a point. Level 0 is a single cell enclosing the sphere."""
    cells_per_unit = F.pow(F.lit(_BRANCHING_FACTOR), level) / 3
    return F.array(
        *(F.floor((F.col(point_col)[axis] + 1.5) * cells_per_unit) for axis in _AXES)
    )


def _euclidean_norm(components: list[Column]) -> Column:
    return F.sqrt(sum(component**2 for component in components))


def _select_grid_levels(sites: DataFrame, fan_out: int) -> range:
    """Return the range of grid levels to search.

    It runs from the deepest level with at most ``fan_out`` occupied cells to the first level with
    at most ``fan_out`` sites per cell.
    """
    site_levels = sites.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(_LEVELS)))
    )
    cell_sizes = site_levels.groupBy("level", _grid_cell(F.col("level"))).count()
    stats = cell_sizes.groupBy("level").agg(F.count("*"), F.max("count")).collect()
    last = min(
        (level for level, _, max_sites in stats if max_sites <= fan_out),
        default=_LEVELS,
    )
    first = max(
        (level for level, num_cells, _ in stats if num_cells <= fan_out), default=last
    )
    return range(min(first, last), last + 1)


def _descend(
    frontier: DataFrame, sites: DataFrame, parent_level: int, level: int
) -> DataFrame:
    """Replace each query point's cells with the child cells that could contain its nearest site."""

    def bbox_corner(agg_func) -> Column:
        return F.struct(*(agg_func(f"site_point.{axis}").alias(axis) for axis in _AXES))

    child_cells = sites.groupBy(
        _grid_cell(parent_level).alias("cube"), _grid_cell(level).alias("child")
    ).agg(
        bbox_corner(F.min).alias("low"),
        bbox_corner(F.max).alias("high"),
        F.min("site_point").alias("sample"),
    )
    point, low, high, sample = map(F.col, ("point", "low", "high", "sample"))
    bbox_distance = _euclidean_norm(
        [F.greatest(low[a] - point[a], point[a] - high[a], F.lit(0)) for a in _AXES]
    )
    sample_distance = _euclidean_norm([point[axis] - sample[axis] for axis in _AXES])
    return materialize(
        lookup(frontier, child_cells, ["cube"])
        .withColumn(
            "reached", F.min(sample_distance).over(Window.partitionBy("lat", "lon"))
        )
        .filter(bbox_distance <= F.col("reached") + _TOLERANCE)
        .select("lat", "lon", "point", F.col("child").alias("cube"))
    )


def nearest_sites(
    locations: DataFrame, sites: DataFrame, fan_out: int = 64
) -> DataFrame:
    """Find the nearest ``site`` and its ``distance_km`` for each distinct ``lat`` and ``lon``.

    Ties are broken by site name ascending. The result is empty if there are no sites. ``fan_out``
    is the maximum number of sites per cell to compare by brute force.
    """
    unique_sites = sites.groupBy("lat", "lon").agg(F.min("site").alias("site"))
    sites = unique_sites.select("site", "lat", "lon", _to_cartesian())
    sites = materialize(sites.toDF("site", "site_lat", "site_lon", "site_point"))
    query_points = (
        locations.select("lat", "lon").distinct().withColumn("point", _to_cartesian())
    )
    frontier = query_points.withColumn("cube", _grid_cell(0, "point"))
    frontier_level = 0
    for level in _select_grid_levels(sites, fan_out):
        frontier = _descend(frontier, sites, frontier_level, level)
        frontier_level = level

    distance = great_circle_km(*map(F.col, ("lat", "lon", "site_lat", "site_lon")))
    candidates = lookup(
        frontier, sites.withColumn("cube", _grid_cell(frontier_level)), ["cube"]
    )
    with_distance = candidates.select(
        "lat", "lon", "site", distance.alias("distance_km")
    )
    return first_per_key(
        with_distance, ["lat", "lon"], [F.round("distance_km", 9), "site"]
    )
