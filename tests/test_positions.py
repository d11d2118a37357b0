"""Nearness across the 180th meridian, at the poles and over long gaps in time."""

import datetime as dt
import math
import random

from tertulia.operators.positions import aircraft_encounters, messages_with_position
from tests.builders import UTC

STATE = "poll_id long, polled_at timestamp, idx int, icao24 string, callsign string, last_contact long, longitude double, latitude double"
START = dt.datetime(2026, 3, 20, 23, 50, tzinfo=UTC)


def _km(a, b):
    (lon1, lat1), (lon2, lat2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_encounters_everywhere_on_the_sphere(spark):
    rng = random.Random(4)
    centres = [(180.0, 10.0), (0.0, 90.0), (20.0, -89.95), (-3.7, 40.4), (0.0, 0.0)]
    rows = [
        (poll, START, i, f"{i % 110:03x}", None, None, (lon + rng.uniform(-0.2, 0.2) + 180) % 360 - 180, max(-90.0, min(90.0, lat + rng.uniform(-0.1, 0.1))))
        for poll in (1, 2) for i in range(120) for lon, lat in [centres[i % 5]]
    ] + [(3, START, 0, "a", None, None, 180.0, 5.0), (3, START, 1, "b", None, None, -180.0, 5.0), (3, START, 2, None, None, None, 180.0, 5.0), (3, START, 3, "c", None, None, None, 5.0)]
    expected = {}
    for a in rows:
        for b in rows:
            if a[0] == b[0] and a[3] and b[3] and a[3] < b[3] and None not in (a[6], b[6]) and (km := _km(a[6:], b[6:])) <= 10:
                expected[a[0], a[3], b[3]] = min(km, expected.get((a[0], a[3], b[3]), 99))
    got = {(r.poll_id, r.aircraft_a, r.aircraft_b): r.distance_km for r in aircraft_encounters(spark.createDataFrame(rows, STATE)).collect()}
    assert got.keys() == expected.keys() and (3, "a", "b") in got
    assert all(abs(got[k] - expected[k]) < 1e-6 for k in got)


def test_last_position_is_found_over_any_gap(spark):
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    states = [
        (1, at(0), 0, "s1", " IBE1 ", 5, 1.0, 1.0), (2, at(5), 0, "s2", "IBE1", None, 2.0, 1.0), (3, at(5), 0, "s3", "IBE1", 1, 3.0, 1.0),
        (4, at(5), 1, "s4", "IBE1", 1, 4.0, 1.0), (5, at(6), 0, "s5", "IBE1", 9, None, 1.0), (6, at(9000), 0, "s6", "IBE1", 9, 6.0, 1.0), (7, at(0), 0, "s7", "  ", 9, 6.0, 1.0),
    ]
    messages = [(0, 1, at(-1), "IBE1"), (0, 2, at(0), "IBE1  "), (0, 3, at(5), "IBE1"), (0, 4, at(8999), "IBE1"), (0, 5, at(9001), "IBE1"), (0, 6, at(7), "ibe1"), (0, 7, at(7), " "), (0, 8, at(7), None), (0, 9, at(15), "IBE1")]
    found = messages_with_position(
        spark.createDataFrame(messages, "partition int, offset long, timestamp timestamp, callsign string"), spark.createDataFrame(states, STATE)
    )
    assert {r.offset: r.icao24 for r in found.collect()} == {1: None, 2: "s1", 3: "s4", 4: "s4", 5: "s6", 6: None, 7: None, 8: None, 9: "s4"}
