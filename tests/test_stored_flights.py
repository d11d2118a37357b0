"""The SQL report over consumed flight messages, on hand-made records."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tertulia.operators.flights import haversine_km
from tertulia.schemas import MESSAGES
from tertulia.streaming.messages import stored_flights_report
from tests.builders import UTC

AT = lambda second: dt.datetime(2026, 3, 20, 12, 0, second, tzinfo=UTC)


def _report(spark, folder, records):
    rows = []
    for partition, offset, second, callsign, country, longitude, velocity in records:
        value = {"callsign": callsign, "country": country, "longitude": longitude, "latitude": 40.0, "velocity": velocity, "vertical_rate": None}
        row = {"key": None, "value": json.dumps(value).encode(), "topic": "flights", "partition": partition, "offset": offset, "timestamp": AT(second), "timestampType": 0}
        rows.append(tuple(row[f.name] for f in MESSAGES))
    spark.createDataFrame(rows, MESSAGES).write.parquet(f"{folder}/messages.parquet")
    return {r.callsign: tuple(r)[1:] for r in stored_flights_report(spark, str(folder)).collect()}


def test_one_row_for_each_trimmed_callsign(spark, tmp_path):
    records = [
        (0, 1, 5, "IBE1    ", "Spain", 1.0, 200.0), (0, 2, 9, "IBE1", "France", 2.0, None), (1, 1, 9, " IBE1", None, None, 150.0), (1, 0, 9, "IBE1", "Italy", 3.0, 10.0),
        (0, 3, 1, "ibe1", "Spain", 1.0, None), (0, 4, 2, None, "Spain", 4.0, 1.0), (0, 5, 3, "        ", "Malta", 5.0, 2.0),
    ]
    assert _report(spark, tmp_path, records) == {
        "IBE1": (4, AT(5).replace(tzinfo=None), AT(9).replace(tzinfo=None), None, None, 40.0, 200.0),
        "ibe1": (1, AT(1).replace(tzinfo=None), AT(1).replace(tzinfo=None), "Spain", 1.0, 40.0, None),
        None: (2, AT(2).replace(tzinfo=None), AT(3).replace(tzinfo=None), "Malta", 5.0, 40.0, 2.0),
    }


def test_a_topic_without_records_gives_no_rows(spark, tmp_path):
    assert _report(spark, tmp_path, []) == {}


def test_opposite_points_have_a_distance(spark):
    points = spark.range(2000).select((F.rand(3) * 180 - 90).alias("lat"), (F.rand(4) * 180).alias("lon"))
    km = haversine_km(F.col("lat"), F.col("lon"), -F.col("lat"), F.col("lon") - 180)
    assert points.where(F.isnan(km) | (F.abs(km - 20015.1) > 1)).isEmpty()
