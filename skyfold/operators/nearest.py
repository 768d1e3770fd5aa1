"""The nearest forecast for every place on the globe.

Places and sites are put into cubes of a grid around the globe, so neither the poles nor the date
line need special care. A place meets only the sites in its cube and the 26 around it. If the nearest of
them is no further away than a cube is long, no other site can be nearer; places without
such a site are tried again with larger cubes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.functions.joins import materialize
from skyfold.operators import scd2

RADIUS_KM = 6371.0
#: Edges of the cubes, in radii: from 25 km to the whole globe.
EDGES = (1 / 256, 1 / 32, 1 / 4, 2)

SITE = ["country", "region", "latitude", "longitude"]
FOUND = [*SITE, "distance_km", "forecast_date", "min_temp_c", "max_temp_c"]


def on_globe(lat: Column, lon: Column) -> Column:
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance, rounded to metres."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    part = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return F.round(2 * RADIUS_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0)))), 3)


def cube(lat: Column, lon: Column, edge: float) -> list[Column]:
    """The three numbers of the cube that holds a point."""
    around = F.cos(F.radians(lat))
    point = (around * F.cos(F.radians(lon)), around * F.sin(F.radians(lon)), F.sin(F.radians(lat)))
    return [F.floor(x / edge) for x in point]


def current_sites(history: DataFrame) -> DataFrame:
    """Each place that HISTORY has a current forecast for, with the temperatures of its latest date."""
    rows = scd2.current_versions(history).where(on_globe(F.col("latitude"), F.col("longitude")))
    days = rows.groupBy(*SITE, "forecast_date").agg(F.min("temp_c").alias("min_temp_c"), F.max("temp_c").alias("max_temp_c"))
    latest = days.groupBy(*SITE).agg(F.max(F.struct("forecast_date", "min_temp_c", "max_temp_c")).alias("day"))
    return latest.select(*SITE, "day.*", F.col("latitude").cast("double").alias("y"), F.col("longitude").cast("double").alias("x"))


def nearest_forecast(places: DataFrame, history: DataFrame) -> DataFrame:
    """``place_id`` and the columns ``FOUND`` of the nearest site with a current forecast.

    Of sites equally near, to the metre, the first by country, region and coordinates counts. A
    place whose coordinates aren't on the globe gets NULLs, as does every place if there is no site.
    """
    sites = materialize(current_sites(history))
    given = places.select("place_id", "lat", "lon")
    waiting = materialize(given.where(on_globe(F.col("lat"), F.col("lon"))))
    parts = [given.where(~on_globe(F.col("lat"), F.col("lon"))).select("place_id", F.lit(None).alias("best"))]
    for edge in EDGES:
        here = [c.alias(f"_{i}") for i, c in enumerate(cube(F.col("lat"), F.col("lon"), edge))]
        cubes = waiting.select("*", *here)
        for i in range(3):
            cubes = cubes.withColumn(f"_{i}", F.explode(F.sequence(F.col(f"_{i}") - 1, F.col(f"_{i}") + 1)))
        placed = sites.select("*", *[c.alias(f"_{i}") for i, c in enumerate(cube(F.col("y"), F.col("x"), edge))])
        met = cubes.join(placed, ["_0", "_1", "_2"]).withColumn(
            "distance_km", distance_km(F.col("lat"), F.col("lon"), F.col("y"), F.col("x"))
        )
        best = met.groupBy("place_id").agg(F.min(F.struct("distance_km", *SITE, *FOUND[5:])).alias("best"))
        # A thousandth for sites that are as near once rounded; the last cubes hold the whole globe.
        sure = F.lit(edge == EDGES[-1]) | (F.col("best.distance_km") + 0.001 <= RADIUS_KM * edge)
        judged = materialize(waiting.join(best, "place_id", "left").withColumn("sure", F.coalesce(sure, F.lit(False))))
        parts.append(judged.where("sure").select("place_id", "best"))
        waiting = judged.where("not sure").select("place_id", "lat", "lon")
        if waiting.isEmpty():
            break
    kind = judged.schema["best"].dataType
    found = reduce(DataFrame.unionByName, [p.withColumn("best", F.col("best").cast(kind)) for p in parts])
    return found.select("place_id", *[F.col(f"best.{c}").alias(c) for c in FOUND])


NEAREST_FORECAST_SQL = """
WITH current_rows AS (
    SELECT * FROM forecast_history
    WHERE dw_last_effective_dt = DATE '9999-12-31' AND dw_current_version_ind
        AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), sites AS (
    SELECT country, region, latitude, longitude, forecast_date, min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c
    FROM current_rows GROUP BY country, region, latitude, longitude, forecast_date
    QUALIFY row_number() OVER (PARTITION BY country, region, latitude, longitude ORDER BY forecast_date DESC) = 1
), pairs AS (
    SELECT p.place_id, s.*, round(2 * 6371 * asin(sqrt(least(1, sin(radians(s.latitude - p.lat) / 2) ** 2
        + cos(radians(p.lat)) * cos(radians(s.latitude)) * sin(radians(s.longitude - p.lon) / 2) ** 2))), 3) AS distance_km
    FROM places p JOIN sites s ON p.lat BETWEEN -90 AND 90 AND p.lon BETWEEN -180 AND 180
)
SELECT p.place_id, n.country, n.region, latitude, longitude, distance_km, forecast_date, min_temp_c, max_temp_c
FROM places p LEFT JOIN pairs n USING (place_id)
QUALIFY row_number() OVER (PARTITION BY p.place_id ORDER BY distance_km, n.country, n.region, latitude, longitude) = 1
"""
