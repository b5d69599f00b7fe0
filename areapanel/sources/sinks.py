"""Writing study outputs.

Every output is a Parquet dataset. Panels are partitioned by period so a
rerun of one period replaces only that period's folder, and map layers are
partitioned by layer name so a map client reads exactly one layer.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areapanel.session import cut_lineage


# Coordinates are mostly new numbers with few digits: quick codecs leave them as
# they are, a thorough search for short repeats takes off almost half. It finds more
# of them in large pages.
SHAPE_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "9", "parquet.page.size": str(8 << 20)}


def _has_shapes(df: DataFrame) -> bool:
    return any(isinstance(f.dataType, T.BinaryType) for f in df.schema)


def _balanced(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Cluster rows by output partition before a partitioned write.

    The ``rebalance`` hint lets adaptive execution merge small shuffle
    partitions and split a skewed one, so each output partition gets a few
    well-sized files instead of one small file per task, and a partition
    holding a large share of the rows is still written by many tasks. Rows
    with shapes are written where they are: their polygons are far larger than
    a file per task and partition costs.
    """
    if _has_shapes(df):
        return df
    return df.hint("rebalance", *partition_by)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a dataset, replacing whatever was stored at ``path`` before.

    A map area is stored once per layer, so datasets with shapes are compressed more thoroughly than others.
    """
    if partition_by:
        df = _balanced(df, partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if _has_shapes(df):
        writer = writer.options(**SHAPE_COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df``; others keep their files.

    Relies on dynamic partition overwrite: each task writes to a staging
    folder and the commit swaps in just the partitions that received rows.
    """
    (
        _balanced(df, partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def in_partitions(partitions: list[tuple], columns: list[str]) -> Column:
    """Whether a row lies in one of the listed partitions of two columns.

    Made of literal values, so a scan of a table partitioned by these columns
    only opens the folders it needs.
    """
    by_first = defaultdict(set)
    for first, second in partitions:
        by_first[first].add(second)
    one_of = lambda c, values: F.col(c).isin([v for v in values if v is not None]) | (
        F.col(c).isNull() if None in values else F.lit(False)
    )
    parts = [one_of(columns[0], {first}) & one_of(columns[1], seconds) for first, seconds in by_first.items()]
    return reduce(lambda a, b: a | b, parts, F.lit(False))


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], partitions: list[tuple]) -> DataFrame:
    """Make ``df`` the whole content of the listed partitions; others keep their files.

    A listed partition that has no rows in ``df`` becomes empty. Returns the rows
    written, so that nobody has to list a table of many partitions to get them.
    """
    spark = df.sparkSession
    df = cut_lineage(df)
    existed = path_exists(spark, path)
    replace_partitions(df, path, partition_by)
    if not existed:
        return df
    filled = {tuple(r) for r in df.select(*partition_by).distinct().collect()}
    nothing = spark.createDataFrame([], T.StructType([f for f in df.schema if f.name not in partition_by]))
    folder_name = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    for gone in set(partitions) - filled:
        names = [folder_name(c, None if v is None else str(v)) for c, v in zip(partition_by, gone)]
        folder = "/".join([path, *names])
        if path_exists(spark, folder):
            nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)
    return df


def read_table_back(spark: SparkSession, path: str, columns: list[str] | None = None,
                    schema=None) -> DataFrame:
    """Read a written dataset, restoring the column order of ``columns``.

    Partition values are read as strings unless ``schema`` says otherwise, so
    a layer name such as ``..._geo_07`` never turns into a number.
    """
    reader = spark.read.option("mergeSchema", False)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*columns) if columns else df
