"""Joins by nearness: aircraft close to each other in space, and messages beside the last position before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tertulia.operators.flights import FLIGHT_STATES_SQL, haversine_km

SPHERE_KM = 6371.0


def aircraft_encounters(states: DataFrame, max_km: float = 10.0, radius_km: float = SPHERE_KM) -> DataFrame:
    """Pairs of aircraft at most ``max_km`` apart in one poll, each once, with their smallest distance.

    Positions become points in space, where the poles and the 180th meridian
    are places like any other, and fall into cubes four times ``max_km`` wide.
    A straight line is never longer than the way over ground, so an aircraft
    meets all others near it in the cubes that lie within ``max_km`` of it.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    located = states.where(F.col("icao24").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "poll_id", "polled_at", "icao24", "latitude", "longitude",
        (F.cos(lat) * F.cos(lon) * radius_km).alias("x"), (F.cos(lat) * F.sin(lon) * radius_km).alias("y"), (F.sin(lat) * radius_km).alias("z"),
    )
    # The margin covers rounding of the coordinates.
    cube, reach, axes = 4 * max_km, max_km * (1 + 1e-9) + 1e-6, ("x", "y", "z")
    own = located.select("*", *(F.floor(F.col(a) / cube).alias(f"cube_{a}") for a in axes))
    near = located
    for a in axes:
        near = near.withColumn(f"cube_{a}", F.explode(F.sequence(F.floor((F.col(a) - reach) / cube), F.floor((F.col(a) + reach) / cube))))
    cubes = ["poll_id", *(f"cube_{a}" for a in axes)]
    others = near.select(*cubes, F.col("icao24").alias("aircraft_b"), F.col("latitude").alias("lat_b"), F.col("longitude").alias("lon_b"))
    distance = haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat_b"), F.col("lon_b"), radius_km)
    pairs = own.join(others, cubes).where(F.col("icao24") < F.col("aircraft_b")).withColumn("km", distance).where(F.col("km") <= max_km)
    return pairs.groupBy("poll_id", "polled_at", F.col("icao24").alias("aircraft_a"), "aircraft_b").agg(F.min("km").alias("distance_km"))


AIRCRAFT_ENCOUNTERS_SQL = f"""
WITH s AS (SELECT * FROM ({FLIGHT_STATES_SQL}) WHERE icao24 IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
p AS (
  SELECT a.poll_id, a.polled_at, a.icao24 AS aircraft_a, b.icao24 AS aircraft_b,
         2 * 6371 * asin(sqrt(pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2))) AS km
  FROM s a JOIN s b ON a.poll_id = b.poll_id AND a.icao24 < b.icao24)
SELECT poll_id, polled_at, aircraft_a, aircraft_b, min(km) AS distance_km FROM p WHERE km <= 10 GROUP BY ALL
"""


def messages_with_position(messages: DataFrame, states: DataFrame, bucket: str = "hour") -> DataFrame:
    """Each flight message beside the latest earlier located state of its callsign, however old.

    Callsigns match without the blanks around them; null and blank ones match
    nothing.  A flight's history is cut into one group for each ``bucket`` of
    time, so none has to be sorted whole.  The last state before a bucket is
    carried into it.
    """
    name = F.nullif(F.trim("callsign"), F.lit(""))
    last = F.struct("polled_at", "last_contact", "poll_id", "idx", "icao24", "longitude", "latitude")
    located = states.where(name.isNotNull() & F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).select(
        name.alias("name"), F.date_trunc(bucket, "polled_at").alias("bucket"), F.col("polled_at").alias("at"), last.alias("state")
    )
    asked = messages.select(
        name.alias("name"), F.date_trunc(bucket, "timestamp").alias("bucket"), F.col("timestamp").alias("at"),
        F.struct("partition", "offset", "timestamp", "callsign").alias("message"),
    )
    named = asked.where(F.col("name").isNotNull())
    none = F.lit(None).cast(located.schema["state"].dataType)
    # One row for each bucket with states or messages gives what came before it.
    buckets = located.select("name", "bucket", "state").unionByName(named.select("name", "bucket", none.alias("state")))
    before = Window.partitionBy("name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.groupBy("name", "bucket").agg(F.max("state").alias("state")).select(
        "name", "bucket", F.col("bucket").alias("at"), F.max("state").over(before).alias("state")
    ).where(F.col("state").isNotNull())
    rows = located.unionByName(carried).unionByName(named, allowMissingColumns=True)
    until = Window.partitionBy("name", "bucket").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("state", F.max("state").over(until)).where(F.col("message").isNotNull())
    found = found.select("message", "state").unionByName(asked.where(F.col("name").isNull()).select("message", none.alias("state")))
    return found.select("message.*", "state.polled_at", "state.icao24", "state.longitude", "state.latitude")
