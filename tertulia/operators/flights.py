"""Aircraft position polls: flattening, the bounding-box filter, flight records and reports.

A poll's states arrive as one array per row, so per-poll work (sizes, the
in-box count, the seeded pick of a few states) is done with array functions
inside the row and needs no shuffle at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tertulia.functions.codec import flight_json
from tertulia.functions.sampling import uniform_draw
from tertulia.functions.time import date_in_zone

STATE_FIELDS = [
    "icao24", "callsign", "origin_country", "time_position", "last_contact", "longitude", "latitude",
    "baro_altitude", "on_ground", "velocity", "true_track", "vertical_rate", "geo_altitude", "squawk",
]
RECORD_COLUMNS = ["poll_id", "idx", "callsign", "country", "longitude", "latitude", "velocity", "vertical_rate"]


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive latitude and longitude bounds."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float

    def contains(self, latitude: Column, longitude: Column) -> Column:
        """True inside the box, edges included; null coordinates are never inside."""
        inside = latitude.between(self.lat_min, self.lat_max) & longitude.between(self.lon_min, self.lon_max)
        return F.coalesce(inside, F.lit(False))


# The Iberian Peninsula box the feed polls.
IBERIA = BoundingBox(lat_min=36.173357, lat_max=44.024422, lon_min=-10.137019, lon_max=1.736138)


def flight_states(snapshots: DataFrame) -> DataFrame:
    """One row per element of ``states`` with its poll and 0-based position; null or empty polls give none."""
    return snapshots.select("poll_id", "polled_at", F.posexplode("states").alias("idx", "s")).select(
        "poll_id", "polled_at", "idx", *[F.col(f"s.{f}").alias(f) for f in STATE_FIELDS]
    )


FLIGHT_STATES_SQL = """
SELECT poll_id, polled_at, CAST(idx - 1 AS INTEGER) AS idx, s.icao24, s.callsign, s.origin_country, s.time_position,
       s.last_contact, s.longitude, s.latitude, s.baro_altitude, s.on_ground, s.velocity, s.true_track,
       s.vertical_rate, s.geo_altitude, s.squawk
FROM (SELECT poll_id, polled_at, unnest(states) AS s, generate_subscripts(states, 1) AS idx FROM snapshots)
"""


def flights_in_bbox(states: DataFrame, box: BoundingBox = IBERIA) -> DataFrame:
    return states.where(box.contains(F.col("latitude"), F.col("longitude")))


def _box_sql(prefix: str = "") -> str:
    b = IBERIA
    return (
        f"{prefix}latitude BETWEEN {b.lat_min} AND {b.lat_max} AND {prefix}longitude BETWEEN {b.lon_min} AND {b.lon_max}"
    )


FLIGHTS_IN_BBOX_SQL = f"SELECT * FROM ({FLIGHT_STATES_SQL}) WHERE {_box_sql()}"


def flight_records(in_box: DataFrame) -> DataFrame:
    """The six-field flight record of the feed, keyed by poll and position."""
    return in_box.select(
        "poll_id", "idx", "callsign", F.col("origin_country").alias("country"),
        "longitude", "latitude", "velocity", "vertical_rate",
    )


FLIGHT_RECORDS_SQL = f"""
SELECT poll_id, idx, callsign, origin_country AS country, longitude, latitude, velocity, vertical_rate
FROM ({FLIGHTS_IN_BBOX_SQL})
"""


def flight_sample_per_poll(snapshots: DataFrame, n: int = 5, seed: int = 42) -> DataFrame:
    """``n`` states per poll with the smallest seeded draw of ``"<poll_id>:<idx>"``, ties by position.

    The pick is made inside each poll's array (sort by draw, then slice),
    so no state leaves its row and nothing is shuffled.
    """
    keyed = F.transform(
        F.col("states"),
        lambda s, i: F.struct(
            uniform_draw(seed, F.concat(F.col("poll_id").cast("string"), F.lit(":"), i.cast("string"))).alias("u"),
            i.alias("idx"),
            s.alias("s"),
        ),
    )
    picked = snapshots.select("poll_id", F.explode(F.slice(F.array_sort(keyed), 1, n)).alias("p"))
    return picked.select(
        "poll_id", F.col("p.idx").alias("idx"), F.col("p.s.callsign").alias("callsign"),
        F.col("p.s.origin_country").alias("country"), F.col("p.s.longitude").alias("longitude"),
        F.col("p.s.latitude").alias("latitude"), F.col("p.s.velocity").alias("velocity"),
        F.col("p.s.vertical_rate").alias("vertical_rate"),
    )


FLIGHT_SAMPLE_PER_POLL_SQL = f"""
SELECT poll_id, idx, callsign, origin_country AS country, longitude, latitude, velocity, vertical_rate FROM (
  SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY
           ('0x' || substr(md5('42:' || poll_id::VARCHAR || ':' || idx::VARCHAR), 1, 8))::BIGINT, idx) AS rn
  FROM ({FLIGHT_STATES_SQL}))
WHERE rn <= 5
"""


def flights_per_country(in_box: DataFrame) -> DataFrame:
    """Position reports, distinct aircraft and airborne reports per country of origin."""
    return (
        in_box.groupBy("origin_country")
        .agg(
            F.count(F.lit(1)).alias("states"),
            F.count_distinct("icao24").alias("aircraft"),
            F.count_if(F.col("on_ground") == F.lit(False)).alias("airborne"),
        )
        .orderBy(F.desc("states"), "origin_country")
    )


FLIGHTS_PER_COUNTRY_SQL = f"""
SELECT origin_country, count(*) AS states, count(DISTINCT icao24) AS aircraft,
       count(*) FILTER (WHERE on_ground = false) AS airborne
FROM ({FLIGHTS_IN_BBOX_SQL}) GROUP BY origin_country
"""


def latest_flight_position(states: DataFrame) -> DataFrame:
    """Last known position per aircraft: latest poll, then latest contact, then last position in the poll.

    ``max_by`` over that key is a partial aggregate, so an aircraft seen in
    every poll is reduced map-side.
    """
    located = states.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    order = F.struct("polled_at", "last_contact", "idx")
    row = F.struct("callsign", "polled_at", "longitude", "latitude", "on_ground")
    return (
        located.groupBy("icao24")
        .agg(F.max_by(row, order).alias("r"))
        .select("icao24", "r.callsign", "r.polled_at", "r.longitude", "r.latitude", "r.on_ground")
    )


LATEST_FLIGHT_POSITION_SQL = f"""
SELECT icao24, callsign, polled_at, longitude, latitude, on_ground FROM (
  SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY polled_at DESC, last_contact DESC NULLS LAST, idx DESC) AS rn
  FROM ({FLIGHT_STATES_SQL}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
WHERE rn = 1
"""


def flights_per_poll(snapshots: DataFrame, box: BoundingBox = IBERIA) -> DataFrame:
    """Per poll: whether it returned, states reported and states inside the box."""
    states = F.col("states")
    in_box = F.filter(states, lambda s: box.contains(s["latitude"], s["longitude"]))
    return snapshots.select(
        "poll_id",
        "polled_at",
        states.isNotNull().alias("returned"),
        F.when(states.isNull(), 0).otherwise(F.size(states)).cast("int").alias("reported"),
        F.when(states.isNull(), 0).otherwise(F.size(in_box)).cast("int").alias("in_box"),
    )


FLIGHTS_PER_POLL_SQL = f"""
SELECT poll_id, polled_at, states IS NOT NULL AS returned, CAST(coalesce(len(states), 0) AS INTEGER) AS reported,
       CAST(coalesce(len(list_filter(states, lambda s: {_box_sql('s.')})), 0) AS INTEGER) AS in_box
FROM snapshots
"""


def flight_messages(records: DataFrame, topic: str = "flights", key: str = "callsign") -> DataFrame:
    """Topic records for flight rows: key bytes, compact JSON value bytes, topic, event time.

    ``key`` names the column whose UTF-8 bytes become the record key; the
    callsign spreads aircraft over topic partitions, unlike one constant key
    that pins the whole feed to a single partition.
    """
    record = F.struct(*[F.col(c) for c in ("callsign", "country", "longitude", "latitude", "velocity", "vertical_rate")])
    return records.select(
        F.encode(F.col(key).cast("string"), "UTF-8").alias("key"),
        F.encode(flight_json(record), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.col("polled_at").alias("timestamp"),
    )


# Mean Earth radius in kilometres, for great-circle distances.
EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in kilometres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlon = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    # Rounding can push the value for opposite points just above 1; a missing coordinate still gives null.
    return F.lit(2 * radius_km) * F.asin(F.when(a > 1, 1.0).otherwise(F.sqrt(a)))


def flight_distance_per_day(states: DataFrame) -> DataFrame:
    """Per aircraft and UTC day: located positions and kilometres flown between consecutive ones.

    Positions are ordered by poll time, then position in the poll.  A leg
    belongs to the day it ends on, so one across midnight counts for the later
    day.
    """
    located = states.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "icao24", date_in_zone(F.col("polled_at")).alias("day"), "polled_at", "idx", "latitude", "longitude"
    )
    w = Window.partitionBy("icao24").orderBy("polled_at", "idx")
    legs = located.select(
        "icao24", "day",
        haversine_km(F.lag("latitude").over(w), F.lag("longitude").over(w), F.col("latitude"), F.col("longitude")).alias(
            "leg_km"
        ),
    )
    return legs.groupBy("icao24", "day").agg(
        F.count(F.lit(1)).alias("positions"),
        F.round(F.coalesce(F.sum("leg_km"), F.lit(0.0)), 3).alias("distance_km"),
    )


FLIGHT_DISTANCE_PER_DAY_SQL = f"""
WITH s AS (
  SELECT icao24, CAST(polled_at AT TIME ZONE 'UTC' AS DATE) AS day, polled_at, idx, latitude, longitude
  FROM ({FLIGHT_STATES_SQL}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
l AS (
  SELECT icao24, day,
         lag(latitude) OVER (PARTITION BY icao24 ORDER BY polled_at, idx) AS lat0,
         lag(longitude) OVER (PARTITION BY icao24 ORDER BY polled_at, idx) AS lon0,
         latitude, longitude
  FROM s)
SELECT icao24, day, count(*) AS positions,
       round(coalesce(sum(2 * 6371.0088 * asin(sqrt(
         pow(sin((radians(latitude) - radians(lat0)) / 2), 2)
         + cos(radians(lat0)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(lon0)) / 2), 2)))), 0.0), 3)
         AS distance_km
FROM l GROUP BY icao24, day
"""


def flight_tracks(states: DataFrame, max_gap: str = "30 minutes", radius_km: float = 6371.0) -> DataFrame:
    """Separate flights of each aircraft: a position more than ``max_gap`` after the one before starts a new track.

    Positions are first joined into stretches within one aircraft and day, so
    that no task sorts the whole history of an aircraft.  The few stretches are
    then joined across days.
    """
    order = F.struct("polled_at", "last_contact", "poll_id", "idx")
    gap = F.expr(f"INTERVAL {max_gap}")
    located = states.where(
        F.col("icao24").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select("icao24", "polled_at", F.date_trunc("day", "polled_at").alias("day"), order.alias("o"), "latitude", "longitude")
    in_day = Window.partitionBy("icao24", "day").orderBy("o")
    before = lambda name, window: F.lag(name).over(window)
    leg = lambda lat, lon, window: haversine_km(before(lat[0], window), before(lon[0], window), F.col(lat[1]), F.col(lon[1]), radius_km)
    steps = located.withColumn("new", F.coalesce(F.col("polled_at") > before("polled_at", in_day) + gap, F.lit(True))).withColumn(
        "km", F.when(~F.col("new"), leg(("latitude",) * 2, ("longitude",) * 2, in_day)).otherwise(0.0)
    ).withColumn("stretch", F.sum(F.col("new").cast("int")).over(in_day))
    place = F.struct("latitude", "longitude")
    stretches = steps.groupBy("icao24", "day", "stretch").agg(
        F.min("polled_at").alias("started_at"), F.max("polled_at").alias("ended_at"), F.count(F.lit(1)).alias("positions"),
        F.sum("km").alias("km"), F.min_by(place, "o").alias("first"), F.max_by(place, "o").alias("last"),
    ).select("*", "first.*", F.col("last.latitude").alias("end_lat"), F.col("last.longitude").alias("end_lon"))
    across = Window.partitionBy("icao24").orderBy("day", "stretch")
    joined = stretches.withColumn("new", F.coalesce(F.col("started_at") > before("ended_at", across) + gap, F.lit(True))).withColumn(
        "between", F.when(~F.col("new"), leg(("end_lat", "latitude"), ("end_lon", "longitude"), across)).otherwise(0.0)
    ).withColumn("track", F.sum(F.col("new").cast("int")).over(across))
    return joined.groupBy("icao24", "track").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("positions").alias("positions"), F.sum(F.col("km") + F.col("between")).alias("distance_km"),
    ).drop("track")


FLIGHT_TRACKS_SQL = f"""
WITH s AS (
  SELECT *, lag(polled_at) OVER w AS at0, lag(latitude) OVER w AS lat0, lag(longitude) OVER w AS lon0
  FROM ({FLIGHT_STATES_SQL}) WHERE icao24 IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  WINDOW w AS (PARTITION BY icao24 ORDER BY polled_at, last_contact NULLS FIRST, poll_id, idx)),
t AS (
  SELECT *, at0 IS NULL OR polled_at > at0 + INTERVAL 30 MINUTE AS new,
         sum(CASE WHEN at0 IS NULL OR polled_at > at0 + INTERVAL 30 MINUTE THEN 1 ELSE 0 END) OVER (
           PARTITION BY icao24 ORDER BY polled_at, last_contact NULLS FIRST, poll_id, idx) AS track
  FROM s)
SELECT icao24, min(polled_at) AS started_at, max(polled_at) AS ended_at, count(*) AS positions,
       sum(CASE WHEN new THEN 0 ELSE 2 * 6371 * asin(sqrt(
         pow(sin((radians(latitude) - radians(lat0)) / 2), 2)
         + cos(radians(lat0)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(lon0)) / 2), 2))) END)
         AS distance_km
FROM t GROUP BY icao24, track
"""
