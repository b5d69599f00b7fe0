"""CSV sources and written datasets."""

import os

import pytest

from areapanel.functions import parse_decimal, title_case
from areapanel.sources import read_csv, read_table_back, write_table


def test_csv_doubled_quotes_and_converters(spark, tmp_dir):
    path = os.path.join(tmp_dir, "u.csv")
    # A made-up file with a quoted name holding doubled quotes and a text cell.
    with open(path, "w") as f:
        f.write('State,2007\n"A, ""x""",4.0\nbeta gamma,N/A\n')
    df = read_csv(spark, path, ["State", "2007"], {"State": title_case, "2007": parse_decimal})
    assert [tuple(r) for r in df.collect()] == [('A, "X"', 4.0), ("Beta Gamma", None)]


def test_csv_missing_converter_column_is_an_error(spark, tmp_dir):
    path = os.path.join(tmp_dir, "u.csv")
    with open(path, "w") as f:
        f.write("State,2007\nalder,4.0\n")
    with pytest.raises(ValueError):
        read_csv(spark, path, None, {"2008": parse_decimal})


def test_partitioned_write_round_trip_keeps_bytes_and_nulls(spark, tmp_dir):
    rows = [("l_geo_07", b"\x01\x06\x00", None), ("l_geo_07", b"\x00", 1.5), (None, None, 2.0)]
    df = spark.createDataFrame(rows, "layer string, geometry binary, v double")
    path = os.path.join(tmp_dir, "layers")
    write_table(df, path, ["layer"])
    back = read_table_back(spark, path, df.columns, schema=df.schema)
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_missing_year_column_in_files_is_an_error(spark, data_root, tmp_dir):
    from areapanel import jobs

    # A copy of the state unemployment table without its 2009 column.
    src = os.path.join(data_root, "sf0.001", "state_unemployment.parquet")
    spark.read.parquet(src).drop("annual_2009").write.parquet(os.path.join(tmp_dir, "state_unemployment.parquet"))
    with pytest.raises(ValueError):
        jobs.state_unemployment_panel(spark, tmp_dir)


def test_declared_types_apply(spark, data_root):
    from areapanel.sources import read_table

    df = read_table(spark, os.path.join(data_root, "sf0.001"), "county_deaths")
    assert dict(df.dtypes)["received_at"] == "timestamp_ntz" and dict(df.dtypes)["year"] == "int"
