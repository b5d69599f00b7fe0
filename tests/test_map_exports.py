"""GeoJSON files and web map tiles of map layers."""

import glob
import json
import math
import os
import random
import struct

import numpy as np
import pyarrow as pa

from areapanel import jobs
from areapanel.plans import layers


def wkb(polygons, order="<"):
    """Two-dimensional MultiPolygon in either byte order."""
    flag = b"\x01" if order == "<" else b"\x00"
    head = lambda kind, n: flag + struct.pack(order + "II", kind, n)
    ring = lambda points: struct.pack(order + "I", len(points)) + b"".join(struct.pack(order + "dd", *p) for p in points)
    return head(6, len(polygons)) + b"".join(head(3, len(p)) + b"".join(map(ring, p)) for p in polygons)


SQUARE = [[[0.1 + 0.2, -0.0], [1e-300, 5.0], [179.99999999999997, 1 / 3], [0.1 + 0.2, -0.0]]]
TWO = [[[[1.0, 2.0]], []], [], [[[3.0, 4.0], [5e22, 6.0]]]]


def test_every_styled_row_is_exported(spark, data_root):
    data = os.path.join(data_root, "odd")
    exported = jobs.map_layers_geojson(spark, data)
    styled = jobs.styled_layers(spark, data)
    key = ["layer", "area", "bimode", "fill_color"]
    counted = lambda df: sorted(map(repr, map(tuple, df.select(*key).collect())))
    assert counted(exported) == counted(styled) != []


def tile(lon, lat, zoom):
    last = 2**zoom - 1
    angle = math.radians(max(-85.05, min(85.05, lat)))
    x = math.floor(2**zoom * (lon + 180) / 360)
    y = math.floor(2**zoom * (1 - math.log(math.tan(angle) + 1 / math.cos(angle)) / math.pi) / 2)
    return max(0, min(last, x)), max(0, min(last, y))


def test_tiles_touched_by_each_box(spark):
    boxes = [(-180.0, -90.0, 180.0, 90.0), (9.9, 50.1, 13.0, 54.7), (-0.001, -0.001, 0.001, 0.001), (200.0, 0.0, 210.0, 1.0), None, (5.0, 6.0, 5.0, 6.0)]
    rows = [("s_geo_07", (i, b), f"area {i}", "3.3") for i, b in enumerate(boxes)] + [("other", (9, boxes[1]), "no map", None)]
    box = "struct<min_lon double, min_lat double, max_lon double, max_lat double>"
    given = spark.createDataFrame([*rows, rows[1]], f"layer string, geometry struct<ogc_fid long, box {box}>, area string, bimode string")
    found = [tuple(r) for r in layers.web_tiles(given, max_zoom=4).collect()]
    want = []
    for layer, (fid, sides), area, bimode in rows[:-1]:
        for zoom in range(5) if sides else ():
            (left, top), (right, bottom) = tile(sides[0], sides[3], zoom), tile(sides[2], sides[1], zoom)
            want += [(layer, zoom, x, y, fid, area, bimode, "#007fc4") for x in range(left, right + 1) for y in range(top, bottom + 1)]
    assert sorted(found) == sorted(want)


def test_stored_tiles_hold_every_area_with_a_box(spark, data_root):
    data = os.path.join(data_root, "odd")
    tiles = jobs.layer_tiles(spark, data)
    assert tiles.where("zoom = 0").select("tile_x", "tile_y").distinct().collect() == [(0, 0)]
    boxed = {(r.layer, r.ogc_fid) for r in tiles.where("zoom = 0").collect()}
    for zoom in range(9):
        assert {(r.layer, r.ogc_fid) for r in tiles.where(f"zoom = {zoom}").collect()} == boxed != set()


def apart(p, a, b):
    """Distance of a point from a segment."""
    length = (b[0] - a[0]) ** 2 + (b[1] - a[1]) ** 2
    t = max(0, min(1, ((p[0] - a[0]) * (b[0] - a[0]) + (p[1] - a[1]) * (b[1] - a[1])) / length)) if length else 0
    return math.dist(p, (a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])))


def kept_points(ring, start, stop, tolerance):
    """Places of the points that stay between two others, by the definition."""
    found = [(apart(ring[i], ring[start], ring[stop]), -i) for i in range(start + 1, stop)]
    if not found or max(found)[0] <= tolerance:
        return []
    at = -max(found)[1]
    return [*kept_points(ring, start, at, tolerance), at, *kept_points(ring, at, stop, tolerance)]


def test_outlines_for_each_zoom(spark, data_root):
    found = jobs.simplified_boundaries(spark, os.path.join(data_root, "odd"))
    sizes = {}
    for r in found.collect():
        sizes.setdefault((r.source, r.ogc_fid), {})[r.zoom] = r.coordinates and sum(len(ring) for rings in r.coordinates for ring in rings)
    assert all(sorted(s) == list(range(9)) for s in sizes.values())
    assert all(s[0] <= s[4] <= s[8] for s in sizes.values() if s[0] is not None)


LONG_SHAPE = wkb([[[(i / 50, i * i % 7) for i in range(2000)]]])


def test_repaired_maps_hold_every_county_of_the_plain_ones(spark, data_root):
    data = os.path.join(data_root, "odd")
    plain = jobs.county_level_geo_layers(spark, data).select("geoid20", "period").distinct()
    repaired = jobs.county_maps_repaired(spark, data)
    assert plain.join(repaired, [plain.geoid20 == repaired.area_code, plain.period == repaired.period], "left_anti").isEmpty()
    assert repaired.where("renamed").count() > 0 and repaired.where("estimated and smoothed_percent is not null").count() > 0
    assert {r.layer[-7:] for r in repaired.select("layer").distinct().collect()} == {f"_geo_{y:02}" for y in range(7, 12)}
