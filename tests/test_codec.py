import json

from pyspark.sql import functions as F
from tertulia.operators import flights

GOOD = {"callsign": "IBE123  ", "country": "Spain", "longitude": -3.5, "latitude": 40, "velocity": 200.5, "vertical_rate": None}

# Payloads made up for the test: name, bytes, expected reason (None when readable).
PAYLOADS = [
    ("compact", json.dumps(GOOD).encode(), None),
    ("pretty", json.dumps(GOOD, indent=2).encode(), None),
    ("extra field", json.dumps({**GOOD, "baro_altitude": 1000.0}).encode(), None),
    ("missing field", json.dumps({"callsign": "X"}).encode(), None),
    ("null", None, "null_value"),
    ("bad utf8", b"\xffA", "invalid_utf8"),
    ("bare word", b"msg", "not_json_object"),
    ("python repr", str(GOOD).encode(), "not_json_object"),
    ("truncated", json.dumps(GOOD).encode()[:20], "not_json_object"),
    ("array", b"[1, 2]", "not_json_object"),
    ("number as text", json.dumps({**GOOD, "longitude": "-3.5"}).encode(), "bad_field_type"),
    ("text as number", json.dumps({**GOOD, "callsign": 7}).encode(), "bad_field_type"),
]


def test_bbox_edges(spark):
    box = flights.IBERIA
    pts = spark.createDataFrame(
        [(box.lat_min, box.lon_min), (box.lat_max, box.lon_max), (box.lat_max + 1e-9, 0.0), (None, 0.0), (40.0, None)],
        "latitude double, longitude double",
    )
    assert [r[0] for r in pts.select(box.contains(F.col("latitude"), F.col("longitude"))).collect()] == [
        True, True, False, False, False,
    ]


def test_haversine_distances(spark):
    import math

    pts = spark.createDataFrame(
        [(0.0, 0.0, 0.0, 1.0), (40.4168, -3.7038, 41.3874, 2.1686), (10.0, 10.0, 10.0, 10.0)],
        "lat1 double, lon1 double, lat2 double, lon2 double",
    )
    got = [r[0] for r in pts.select(flights.haversine_km(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"))).collect()]
    assert abs(got[0] - 2 * math.pi * flights.EARTH_RADIUS_KM / 360) < 1e-9
    assert 500 < got[1] < 510
    assert got[2] == 0.0


def _expected(payload):
    """Reason and fields for a payload, from the plain rules of the flight record."""
    if payload is None:
        return "null_value", None
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None
    try:
        doc = json.loads(text)
    except ValueError:
        return "not_json_object", None
    if not isinstance(doc, dict):
        return "not_json_object", None
    for name in ("callsign", "country"):
        if doc.get(name) is not None and not isinstance(doc[name], str):
            return "bad_field_type", None
    for name in ("longitude", "latitude", "velocity", "vertical_rate"):
        v = doc.get(name)
        if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
            return "bad_field_type", None
    fields = {n: doc.get(n) for n in ("callsign", "country")}
    fields.update({n: None if doc.get(n) is None else float(doc[n]) for n in ("longitude", "latitude", "velocity", "vertical_rate")})
    return None, fields
