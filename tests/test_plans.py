"""Plan shape: JVM-only expressions, pushed filters, pruned columns and partitions."""

import os

import pytest
from pyspark.sql import functions as F

from areapanel import jobs
from areapanel.plans import county, state
from areapanel.sources import Tables, read_table_back, write_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def county_levels_plan(spark, data):
    """The county level plan from the raw tables, ranked by windows."""
    t = Tables(spark, data)
    rows = county.study_rows(county.extract_rows(t.county_deaths))
    return county.levels(county.current_counts(rows), county.unemployment_panel(t.county_unemployment),
                         strategy="window")


@pytest.mark.parametrize("name", [
    "_state_levels", "_styled", "state_county_consistency", "revision_history", "population_history",
    "panel_gaps", "late_arrivals", "extract_load_audit", "county_vs_state_rates", "state_name_map",
])
def test_no_python_in_plans(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_no_python_in_county_levels(spark, data_root):
    text = plan_text(county_levels_plan(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_state_filters_reach_the_scan(spark, data_root):
    text = plan_text(jobs.state_suicide_panel(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(year), IsNotNull(cause_name), GreaterThanOrEqual(year,2007)" in text \
        or ("GreaterThanOrEqual(year,2007)" in text and "EqualTo(cause_name,Suicide)" in text)


def test_scans_read_only_needed_columns(spark, data_root):
    text = plan_text(county_levels_plan(spark, os.path.join(data_root, "sf0.001")))
    scans = [line for line in text.splitlines() if "county_deaths" in line and "ReadSchema" in line]
    read_schemas = [s.split("ReadSchema:")[-1] for s in scans]
    assert read_schemas and all("notes" not in r and "age_adjusted" not in r for r in read_schemas)
    text = plan_text(jobs.state_unemployment_panel(spark, os.path.join(data_root, "sf0.001")))
    assert "annual_2012" not in text.split("ReadSchema")[-1].split("\n")[0]


def test_windows_are_partitioned(spark, data_root):
    text = plan_text(county_levels_plan(spark, os.path.join(data_root, "sf0.001")))
    assert "Window" in text and "SinglePartition" not in text


def test_study_filter_reaches_both_version_scans(spark, data_root):
    text = plan_text(county_levels_plan(spark, os.path.join(data_root, "sf0.001")))
    scans = [line for line in text.splitlines() if "FileScan" in line and "county_deaths" in line]
    assert len(scans) == 2 and all("GreaterThanOrEqual(year,2007)" in s for s in scans)


def test_period_filter_prunes_stored_partitions(spark, data_root, tmp_dir):
    data = os.path.join(data_root, "sf0.001")
    levels = state.state_study(*[jobs.Tables(spark, data).__getattr__(n)
                                 for n in ("cause_deaths", "state_population", "state_unemployment")])
    path = os.path.join(tmp_dir, "levels")
    write_table(levels, path, ["period"])
    df = read_table_back(spark, path, state.LEVEL_COLUMNS, schema=levels.schema).filter(F.col("period") == 2009)
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(period" in text and "(period#" in text
