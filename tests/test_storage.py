"""Stored outputs: reruns replace without duplicates, one-period reruns stay local."""

import glob
import os
import random
import struct
from types import SimpleNamespace

from pyspark.sql import functions as F

from areapanel.plans import county, layers, state, study
from areapanel.sources import Tables, read_table_back, write_table
from areapanel.sources.tables import SCHEMAS


def tables(spark, data_root, folder="sf0.001"):
    return Tables(spark, os.path.join(data_root, folder))


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_full_study_rerun_is_idempotent(spark, data_root, tmp_dir):
    t = tables(spark, data_root)
    first = rows_of(study.run_full_study(spark, t, tmp_dir))
    levels_first = rows_of(read_table_back(spark, os.path.join(tmp_dir, "county_levels")))
    second = rows_of(study.run_full_study(spark, t, tmp_dir))
    levels_second = rows_of(read_table_back(spark, os.path.join(tmp_dir, "county_levels")))
    assert first == second and levels_first == levels_second
    assert len(first) == 18
    written = read_table_back(spark, os.path.join(tmp_dir, "styled_layers"))
    assert written.select("layer").distinct().count() <= 18
    catalog = read_table_back(spark, os.path.join(tmp_dir, "state_geometry_columns"))
    assert catalog.filter(F.col("f_table_name").rlike("_geo_")).count() == 9


def test_full_study_reads_county_polygons_once(spark, data_root, tmp_dir):
    t = tables(spark, data_root)
    read = spark.sparkContext.accumulator(0)

    @F.udf("binary")
    def counted(shape):
        read.add(1)
        return shape

    names = ("cause_deaths", "state_population", "state_unemployment", "county_deaths", "county_unemployment",
             "state_boundaries", "geometry_columns")
    watched = t.county_boundaries.withColumn("geometry", counted("geometry"))
    study.run_full_study(spark, SimpleNamespace(county_boundaries=watched, **{n: getattr(t, n) for n in names}), tmp_dir)
    assert 0 < read.value <= t.county_boundaries.count()


def test_layers_of_counties_drawn_once_have_the_same_rows(spark):
    level = lambda code, year, events: ("Al County", code, "WM", year, 1000, events, events / 10, 5.0, "1.1")
    # A county twice in a year, one of a single year, one without a polygon and one without a code.
    rows = [level("1", 2007, 1), level("1", 2007, 2), level("1", 2008, 3), level("2", 2008, 4), level("3", 2007, 5), level(None, 2007, 6)]
    levels = spark.createDataFrame(rows, county.LEVEL_SCHEMA)
    changes = county.changes(levels)
    shape = lambda fid, code: (fid, bytes([fid]), "", "", "", code, *[""] * 9, 1, 2, "", "")
    boundaries = spark.createDataFrame([shape(1, "1"), shape(2, "2"), shape(3, "2"), shape(4, "9")], SCHEMAS["county_boundaries"])
    found = layers.layers_of_counties(layers.drawn_counties(levels, changes, boundaries))
    want = layers.county_level_layers(levels, boundaries), layers.county_change_layers(changes, boundaries)
    assert [f.columns for f in found] == [w.columns for w in want]
    assert [rows_of(f) for f in found] == [rows_of(w) for w in want]
    assert [f.count() for f in found] == [5, 2]


def test_period_rerun_replaces_only_its_partitions(spark, data_root, tmp_dir):
    t = tables(spark, data_root)
    study.store_state_panels(spark, t, tmp_dir)
    before_levels = read_table_back(spark, os.path.join(tmp_dir, "state_levels"), state.LEVEL_COLUMNS)
    before_changes = read_table_back(spark, os.path.join(tmp_dir, "state_changes"), state.CHANGE_COLUMNS)
    before_levels = rows_of(before_levels)
    before_changes = rows_of(before_changes)

    # Made-up revision: every suicide count of 2008 and 2009 gains 7 deaths.
    revised = t.cause_deaths.withColumn(
        "deaths",
        F.when(F.col("year").isin(2008, 2009) & (F.col("cause_name") == "Suicide"),
               (F.regexp_replace("deaths", ",", "").try_cast("bigint") + 7).cast("string"))
        .otherwise(F.col("deaths")),
    )
    t2 = SimpleNamespace(cause_deaths=revised, state_population=t.state_population,
                         state_unemployment=t.state_unemployment)
    after = study.rerun_state_period(spark, t2, tmp_dir, 2009)

    fresh = state.state_study(revised, t.state_population, t.state_unemployment)
    assert rows_of(after.filter(F.col("period") == 2009)) == rows_of(fresh.filter(F.col("period") == 2009))
    kept = [r for r in before_levels if r[2] != 2009]
    assert rows_of(after.filter(F.col("period") != 2009)) == kept

    changes = read_table_back(spark, os.path.join(tmp_dir, "state_changes"), state.CHANGE_COLUMNS)
    untouched = [r for r in before_changes if r[2] in (2007, 2010)]
    assert rows_of(changes.filter(F.col("period_from").isin(2007, 2010))) == untouched
    rebuilt = rows_of(changes.filter(F.col("period_from").isin(2008, 2009)))
    stored_others = spark.createDataFrame([r for r in before_levels if r[2] != 2009], after.schema)
    expected = state.changes(stored_others.unionByName(fresh.filter(F.col("period") == 2009))).filter(
        F.col("period_from").isin(2008, 2009)
    )
    assert rebuilt == rows_of(expected)


def test_layer_export_round_trip(spark, data_root, tmp_dir):
    from areapanel import jobs

    data = os.path.join(data_root, "odd")
    layers = jobs.state_level_geo_layers(spark, data)
    back = study.export_roundtrip(spark, layers, tmp_dir)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in layers.schema]
    assert back.exceptAll(layers).count() == 0 and layers.exceptAll(back).count() == 0


def test_rerun_clears_a_year_without_sources(spark, data_root, tmp_dir):
    """With the rerun year's deaths gone, its levels and pairs become empty and other years keep their rows."""
    t = tables(spark, data_root)
    study.store_state_panels(spark, t, tmp_dir)
    paths = study.StudyPaths(tmp_dir)
    before = {r.period: r["count"] for r in spark.read.parquet(paths.state_levels).groupBy("period").count().collect()}
    left = SimpleNamespace(cause_deaths=t.cause_deaths.where("year != 2009"), state_population=t.state_population,
                           state_unemployment=t.state_unemployment)
    levels = study.rerun_state_period(spark, left, tmp_dir, 2009)
    after = {r.period: r["count"] for r in levels.groupBy("period").count().collect()}
    assert before.pop(2009) > 0 and after == before
    pairs = {r.period_from for r in spark.read.parquet(paths.state_changes).select("period_from").distinct().collect()}
    assert pairs == {2007, 2010}


def test_shapes_are_stored_compressed_and_unchanged(spark, tmp_dir):
    rng = random.Random(3)
    shapes = [struct.pack("<200d", *(round(rng.uniform(20, 21), 6) for _ in range(200))) for _ in range(500)]
    path = os.path.join(tmp_dir, "shapes")
    rows = spark.createDataFrame([("a", s) for s in shapes], "layer string, geometry binary").coalesce(1)
    write_table(rows, path, ["layer"])
    assert sorted(bytes(r[0]) for r in read_table_back(spark, path, ["geometry"]).collect()) == sorted(shapes)
    stored = sum(os.path.getsize(f) for f in glob.glob(f"{path}/layer=a/*.parquet"))
    assert stored < 0.85 * sum(map(len, shapes))
