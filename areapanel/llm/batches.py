"""Small helpers shared by the operators that run numpy code inside tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from areapanel.session import shared_dir

SLICE_BYTES = 1 << 21
GROUP_ROWS = 1 << 16


def sliced(batches: Iterable[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each part has at most ``limit`` bytes of text, or one row.

    Numeric work on text needs several arrays as long as the text, so this
    bounds a task's memory whatever the batch size of the session is.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def whole_groups(batches: Iterable[pa.RecordBatch], column: str, rows: int = GROUP_ROWS) -> Iterator[pa.Table]:
    """Join batches sorted by ``column`` into tables of about ``rows`` rows that hold every row of their groups."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if held and sum(b.num_rows for b in held) >= rows:
            last = held[-1].column(column)[-1].as_py()
            same = int(np.searchsorted(batch.column(column).to_numpy(), last, "right"))
            if same < batch.num_rows:
                yield pa.Table.from_batches([*held, batch.slice(0, same)])
                held, batch = [], batch.slice(same)
        if batch.num_rows:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return it read from there.

    A lost executor then costs a re-read of files instead of a recomputation.
    """
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
