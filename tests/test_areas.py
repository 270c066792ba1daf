"""Counting trips for many boxes at once, against testing every trip with every box."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from wayfarer.operators import areas, weekly
from wayfarer.schema import AREAS, TRIP


@pytest.fixture(scope="module")
def scattered():
    """Made-up boxes, from a hundredth of a cell to the world, and points on, near and far from their edges."""
    random.seed(6)
    marks = [10.0, 10.02, 10.013, 10.0130001, 10.5, 11.0, -0.02, -0.01, 0.0, 179.99, -180.0, 180.0, 89.99, -90.0]
    boxes = [(0, -180.0, -90.0, 180.0, 90.0), (1, 10.013, 10.0, 10.0130001, 10.02)]
    while len(boxes) < 25:
        x, y = sorted(random.sample(marks, 2)), sorted(random.sample([m for m in marks if abs(m) <= 90], 2))
        boxes.append((len(boxes), x[0], y[0], x[1], y[1]))

    def point():
        if random.random() < 0.03:
            return None
        near = random.choice(marks) + random.choice([0.0, 0.0, 1e-9, -1e-9, 0.005, 0.03, -0.3])
        return near, random.choice([m for m in marks if abs(m) <= 90]) + random.choice([0.0, 1e-9, 0.004, -0.05])

    when = [None, dt.datetime(2026, 1, 5), dt.datetime(2026, 2, 1)]
    trips = [(i, "R", None, None, None, random.choice(when), "s", point(), point()) for i in range(2500)]
    return boxes, [*trips, (2500, "R", None, None, None, when[1], "s", (float("nan"), 10.5), (10.01, 10.01))]


def _inside(point, box):
    return point is not None and box[1] < point[0] < box[3] and box[2] < point[1] < box[4]


def _tables(spark, scattered):
    boxes, trips = scattered
    return spark.createDataFrame(trips, TRIP), spark.createDataFrame([(i, f"b{i}", None, *own) for i, *own in boxes], AREAS)


@pytest.mark.parametrize("broadcast", [areas.BROADCAST_CELL_LIMIT, 0])
def test_flows_match_all_trips_with_all_boxes(spark, scattered, monkeypatch, broadcast):
    monkeypatch.setattr(areas, "BROADCAST_CELL_LIMIT", broadcast)
    boxes, trips = scattered
    want = Counter((a[0], b[0]) for t in trips for a in boxes if _inside(t[7], a) for b in boxes if _inside(t[8], b))
    found = areas.area_flow_matrix(*_tables(spark, scattered)).collect()
    assert {(r.origin_area_id, r.destination_area_id): r.trip_count for r in found} == want


def test_weekly_averages_match_all_trips_with_all_boxes(spark, scattered):
    boxes, trips = scattered
    want = {b[0]: sum(t[5] is not None and _inside(t[7], b) and _inside(t[8], b) for t in trips) for b in boxes}
    found = weekly.weekly_average_areas(*_tables(spark, scattered)).collect()
    assert {r.area_id: r.trip_count for r in found} == want and {r.weeks for r in found} == {4}


def test_without_boxes_or_trips(spark):
    trips, boxes = spark.createDataFrame([], TRIP), spark.createDataFrame([], AREAS)
    assert areas.area_flow_matrix(trips, boxes).count() == 0 and weekly.weekly_average_areas(trips, boxes).count() == 0
