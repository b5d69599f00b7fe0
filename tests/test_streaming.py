"""Streaming upkeep: any arrival order, restarts and replays end at the batch result."""

import glob
import os
import random
import re
import shutil
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from areapanel.operators import latest_versions
from areapanel.plans import county
from areapanel.plans.study import StudyPaths
from areapanel.sources import Tables, read_table_back


def split_extracts(spark, data_dir, groups, seed):
    """Write the extract rows as ``groups`` files, source files shuffled among them."""
    raw = Tables(spark, data_dir).county_deaths
    names = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    random.Random(seed).shuffle(names)
    stage = tempfile.mkdtemp(prefix="areapanel-stage-")
    files = []
    for i in range(groups):
        part = names[i::groups]
        out = os.path.join(stage, f"g{i}")
        raw.filter(F.col("source_file").isin(part)).coalesce(1).write.parquet(out)
        files.append(glob.glob(os.path.join(out, "part-*.parquet"))[0])
    return raw, files


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def stored_panels(spark, out):
    paths = StudyPaths(out)
    return (
        read_table_back(spark, paths.county_levels, county.LEVEL_COLUMNS, schema=county.LEVEL_SCHEMA),
        read_table_back(spark, paths.county_changes, county.CHANGE_COLUMNS),
    )


def test_undated_rows_stay_until_a_dated_one_comes(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 2, None), ("b", 1, None), ("b", 2, 5), ("b", 3, 4)], "k string, v int, received_at int")
    assert rows_of(latest_versions(df, ["k"])) == [("a", 1, None), ("a", 2, None), ("b", 2, 5)]


def test_latest_versions_shuffle_whole_rows_once(spark):
    rows = [(None, "a", 1, 5), (None, "a", 2, 6), (None, "a", 2, 6), (None, "a", 2, 7), ("x", None, None, 1), ("x", "a", None, 2), ("x", "a", 1, 3)]
    df = spark.createDataFrame(rows, "k string, l string, received_at int, v int")
    kept = latest_versions(df, ["k", "l"])
    assert rows_of(kept) == sorted([(None, "a", 2, 6), (None, "a", 2, 7), ("x", None, None, 1), ("x", "a", 1, 3)], key=str)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = latest_versions(df, ["k", "l"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 2  # the rows, and the latest time of each key
