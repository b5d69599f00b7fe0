"""Sources and sinks: raw tables, CSV files and written datasets."""

from areapanel.sources.tables import SCHEMAS, Tables, read_table, table_path
from areapanel.sources.csv import read_csv
from areapanel.sources.sinks import (
    in_partitions,
    overwrite_partitions,
    path_exists,
    read_table_back,
    replace_partitions,
    write_table,
)

__all__ = [
    "SCHEMAS",
    "Tables",
    "in_partitions",
    "overwrite_partitions",
    "path_exists",
    "read_csv",
    "read_table",
    "read_table_back",
    "replace_partitions",
    "table_path",
    "write_table",
]
