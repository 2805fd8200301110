"""Regional flood events: episodes of nearby gauges that peak together, joined into storms.

Gauges are placed in cubes of space, not in degrees, so the date line and the poles need no
care.  Cubes and runs of days are small enough that any two gauges of one cube that peak in one
run are linked; such a cell is one node of the graph, however many episodes it holds.  Only
episodes of neighbouring cells are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewise.functions.columns import nan_to_null
from tidewise.operators.components import connected_components
from tidewise.session import cut_lineage

EARTH_KM = 6371.0


def gauge_positions(readings: DataFrame) -> DataFrame:
    """``(station_name, latitude, longitude)``: each gauge's mean position over the rows that state both."""
    placed = readings.select("station_name", nan_to_null("latitude").alias("latitude"), nan_to_null("longitude").alias("longitude"))
    return placed.where("station_name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL").groupBy("station_name").agg(
        F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance along the sphere between two positions in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    across = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(across, F.lit(1.0))))


def _links(placed: DataFrame, max_km: float, max_days: int) -> DataFrame:
    """Edges ``(a, b)`` between nodes of ``placed`` episodes in neighbouring cells that are linked."""
    near = F.array(*(F.struct(*(F.lit(d).alias(n) for d, n in zip((x, y, z, t), "xyzt")))
                     for x in range(-2, 3) for y in range(-2, 3) for z in range(-2, 3) for t in (0, 1)))
    cells = placed.select("cell").distinct()
    # occupied neighbours first: there are far fewer cells than episodes
    reach = cells.withColumn("step", F.explode(near)).select(
        "cell", F.struct(*((F.col(f"cell.{n}") + F.col(f"step.{n}")).alias(n) for n in "xyzt")).alias("other_cell"))
    reach = reach.join(cells.withColumnRenamed("cell", "other_cell"), "other_cell")
    columns = ("cell", "node", "station_name", "peak_date", "latitude", "longitude")
    one, two = placed.select(*columns), placed.select(*(F.col(c).alias(f"other_{c}") for c in columns))
    apart = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("other_latitude"), F.col("other_longitude"))
    met = one.join(reach, "cell").join(two, "other_cell").where(
        (F.col("node") != F.col("other_node")) & (F.col("station_name") != F.col("other_station_name"))
        & (F.abs(F.datediff("peak_date", "other_peak_date")) <= max_days) & (apart <= max_km))
    return met.select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct()


def regional_flood_events(episodes: DataFrame, positions: DataFrame, max_km: float = 500.0, max_days: int = 2) -> DataFrame:
    """One row per event: ``(first_station, start_date, end_date, episodes, stations)``.

    Episodes of different gauges are linked if their peaks are at most ``max_days`` days and their gauges at
    most ``max_km`` apart; an event is all that links join, directly or through others.  Episodes without links
    and those of gauges without a position are events of their own.  ``first_station`` is the gauge that
    flooded first, the least name if several did.
    """
    if max_km <= 0 or max_days < 0:
        raise ValueError("max_km must be above 0 and max_days at least 0")
    side = EARTH_KM * math.sin(min(max_km / EARTH_KM, math.pi) / 2) * (1 + 1e-9)  # half the straight line through the sphere
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cell = F.struct(*(F.floor(EARTH_KM * at / side).alias(n) for n, at in axes.items()),
                    F.floor(F.datediff("peak_date", F.lit("1970-01-01").cast("date")) / (max_days + 1)).alias("t"))
    keyed = cut_lineage(episodes.join(positions, "station_name", "left").select(
        "station_name", "start_date", "end_date", "peak_date", "latitude", "longitude",
        F.struct("station_name", "start_date").alias("episode"), F.when(F.col("latitude").isNotNull(), cell).alias("cell")), "episodes")

    # a gauge is not linked to itself: a cell is one node only if two gauges share it
    shared = keyed.where("cell IS NOT NULL").groupBy("cell").agg(F.min("episode").alias("first"), F.max("station_name").alias("last"))
    shared = shared.where("first.station_name <> last").select("cell", "first")
    nodes = cut_lineage(keyed.join(shared, "cell", "left").withColumn("node", F.coalesce("first", "episode")).drop("first"), "nodes")
    joined = connected_components(_links(nodes.where("cell IS NOT NULL"), max_km, max_days))
    events = nodes.join(joined, "node", "left").withColumn("event", F.coalesce("component", "node"))
    return events.groupBy("event").agg(
        F.min(F.struct("start_date", "station_name")).alias("first"), F.max("end_date").alias("end_date"),
        F.count("*").alias("episodes"), F.count_distinct("station_name").alias("stations")).select(
        F.col("first.station_name").alias("first_station"), F.col("first.start_date").alias("start_date"), "end_date", "episodes", "stations")
