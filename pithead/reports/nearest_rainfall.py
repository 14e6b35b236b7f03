"""Impute missing rainfall for production days from the nearest site with an observation on the same date.

A cross join would be quadratic in the number of sites, so the nearest-neighbour search uses a hierarchical grid
of each date's observations. At each level, it prunes cells that cannot contain the nearest site and descends into
the rest. Child cells are collected into one array per parent, so most candidates are pruned before being shuffled.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    atan2,
    col,
    collect_list,
    cos,
    greatest,
    inline,
    least,
    lit,
    pmod,
    radians,
    shiftleft,
    shiftright,
    sin,
    sqrt,
    struct,
    transform,
)

from pithead.operators.frames import with_column_evaluated_once
from pithead.operators.joins import hint_shuffle_if_large
from pithead.plans.daily import daily_rainfall
from pithead.schemas import SITE_DAY_KEY
from pithead.storage import materialize

EARTH_RADIUS_KM = 6371.0
STEPS_PER_DEGREE = 10_000
AXES = ("x", "y", "z")
PARENT_CELL_KEY = ["date", "parent"]

# Log2 of the cell side length in coordinate steps at each grid level, from the whole globe down to a single point.
CELL_BITS = (22, 18, 15, 12, 9, 6, 3, 0)

# Distances are compared in whole metres, so a site in a slightly more distant cell can still win the tie-break.
TIE_TOLERANCE_KM = 0.002


def impute_rainfall_from_nearest_site(
    logs: DataFrame, weather: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return `source_site_id`, `distance_km` and imputed `rainfall_mm` for each logged site-day missing rainfall.

    Great-circle distances are compared in whole metres, with ties broken by the lowest site ID. All three columns
    are null if no site has an observation for that date, or if the target site has no coordinates.
    """
    known_rainfall = daily_rainfall(weather).filter(col("rainfall_mm").isNotNull())
    logged_days = logs.select(*SITE_DAY_KEY).distinct()
    missing_days = materialize(
        logged_days.join(
            hint_shuffle_if_large(known_rainfall), SITE_DAY_KEY, "left_anti"
        ),
        "days-without-rain",
    )
    coordinates = _site_coordinates(sites)
    observations = materialize(
        known_rainfall.join(coordinates, "site_id"), "measured-rain"
    )

    query_points = missing_days.join(coordinates, "site_id").select(
        *SITE_DAY_KEY, "place", _cell_id(CELL_BITS[0]).alias("parent")
    )
    for parent_bits, bits in pairwise(CELL_BITS[:-1]):
        query_points = _select_candidate_cells(
            query_points, _cell_bounding_boxes(observations, parent_bits, bits)
        )
    candidates = query_points.join(
        _cell_bounding_boxes(observations, *CELL_BITS[-2:]).hint("merge"),
        PARENT_CELL_KEY,
    )

    source = col("source")
    distance = _great_circle_km(col("place"), col("source.place"))
    candidate_struct = struct(
        F.round(distance * 1000).alias("metres"),
        source["site_id"].alias("source_site_id"),
        distance.alias("distance_km"),
        source["rainfall_mm"].alias("rainfall_mm"),
    )
    nearest_sites = candidates.groupBy(*SITE_DAY_KEY).agg(
        F.min(candidate_struct).alias("nearest")
    )
    return (
        missing_days.join(nearest_sites, SITE_DAY_KEY, "left")
        .select(*SITE_DAY_KEY, "nearest.*")
        .drop("metres")
    )


def _site_coordinates(sites: DataFrame) -> DataFrame:
    """Return each site's `row` and `column` in the finest grid and its Cartesian coordinates in km (`place`)."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    unit_vector = (
        cos(latitude) * cos(longitude),
        cos(latitude) * sin(longitude),
        sin(latitude),
    )
    return sites.select(
        "site_id",
        ((col("latitude") + 90) * STEPS_PER_DEGREE).cast("long").alias("row"),
        ((col("longitude") + 180) * STEPS_PER_DEGREE).cast("long").alias("column"),
        struct(
            *[
                (EARTH_RADIUS_KM * component).alias(axis)
                for axis, component in zip(AXES, unit_vector)
            ]
        ).alias("place"),
    )


def _cell_id(bits: int) -> Column:
    row, column = (
        shiftright(pmod(name, lit(1 << CELL_BITS[0])), bits)
        for name in ("row", "column")
    )
    return shiftleft(row, CELL_BITS[0]) + column


def _cell_bounding_boxes(
    observations: DataFrame, parent_bits: int, bits: int
) -> DataFrame:
    """Return the sites' bounding box (`low`, `high`) and the site with the lowest ID for each date and cell."""
    corners = [
        struct(*[agg_func(col("place")[axis]).alias(axis) for axis in AXES]).alias(name)
        for name, agg_func in (("low", F.min), ("high", F.max))
    ]
    cells = observations.groupBy(
        "date", _cell_id(parent_bits).alias("parent"), _cell_id(bits).alias("cell")
    )
    return cells.agg(
        *corners, F.min(struct("site_id", "place", "rainfall_mm")).alias("source")
    )


def _select_candidate_cells(query_points: DataFrame, cells: DataFrame) -> DataFrame:
    """Descend one grid level, pruning cells whose distance lower bound exceeds the smallest upper bound.

    Cells are pruned within their parent first, then across all of a site-day's parents.
    """
    child_cells = cells.groupBy(*PARENT_CELL_KEY).agg(
        collect_list(struct("cell", "low", "high")).alias("cells")
    )
    with_bounds = with_column_evaluated_once(
        query_points.join(child_cells.hint("merge"), PARENT_CELL_KEY),
        "reach",
        transform("cells", _distance_bounds),
    )
    is_candidate = col("begins") <= col("bound") + TIE_TOLERANCE_KM
    return (
        with_bounds.withColumn("bound", array_min("reach.ends"))
        .select(*SITE_DAY_KEY, "place", "bound", inline("reach"))
        .filter(is_candidate)
        .withColumn("bound", F.min("bound").over(Window.partitionBy(*SITE_DAY_KEY)))
        .filter(is_candidate)
        .select(*SITE_DAY_KEY, "place", col("cell").alias("parent"))
    )


def _distance_bounds(box: Column) -> Column:
    """Return `cell` with the minimum (`begins`) and maximum (`ends`) distance from the query point to its box."""
    low = box["low"]
    point = col("place")
    high = box["high"]
    offsets = [(low[axis] - point[axis], point[axis] - high[axis]) for axis in AXES]
    min_distance = _vector_norm(
        [greatest(below, above, lit(0.0)) for below, above in offsets]
    )
    max_distance = _vector_norm([least(below, above) for below, above in offsets])
    return struct(
        box["cell"].alias("cell"),
        min_distance.alias("begins"),
        max_distance.alias("ends"),
    )


def _great_circle_km(first: Column, second: Column) -> Column:
    difference_norm, sum_norm = (
        _vector_norm([first[axis] + sign * second[axis] for axis in AXES])
        for sign in (-1, 1)
    )
    return 2 * EARTH_RADIUS_KM * atan2(difference_norm, sum_norm)


def _vector_norm(vector: list[Column]) -> Column:
    return sqrt(sum(component**2 for component in vector))
