"""Reading headed CSV files as publishers ship them.

Cells are read as strings with the quoting conventions of common
spreadsheet exports (a doubled quote inside a quoted cell is a literal
quote), then each named column is converted by a ``Column -> Column``
function, for example ``parse_decimal`` or ``title_case``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(
    spark: SparkSession,
    path: str,
    columns: list[str] | None = None,
    converters: Mapping[str, Callable[[Column], Column]] | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read a headed CSV file with every cell as text, then convert columns.

    ``columns`` declares the expected header; when given, the file is read
    with that string schema, so a missing column fails at the scan rather
    than turning into NULLs. ``converters`` maps a column name to the
    expression that parses it.

    Quoted cells may hold line breaks. Files known to have none can be read
    with ``multi_line=False``, which lets Spark split large files; a record
    with too few or too many cells then fails.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
    if not multi_line:
        reader = reader.option("mode", "FAILFAST")
    if columns is not None:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
        reader = reader.option("enforceSchema", False)
    df = reader.csv(path)
    if converters:
        missing = [c for c in converters if c not in df.columns]
        if missing:
            raise ValueError(f"columns not in {path}: {missing}")
        df = df.withColumns({c: fn(df[c]) for c, fn in converters.items()})
    return df
