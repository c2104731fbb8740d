"""Rows that a task gets sorted by the block they were dealt to."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def dealt(rows: DataFrame) -> DataFrame:
    """Bring the rows of each ``place`` together, in its order."""
    return rows.repartition("place").sortWithinPartitions("place")


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole blocks, from batches sorted by ``place``."""
    held = None
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        place = table.column("place").to_numpy()
        last = int(np.searchsorted(place, place[-1]))
        if last:
            yield table.slice(0, last)
        held = table.slice(last)
    if held is not None:
        yield held


def block_bounds(table: pa.Table) -> np.ndarray:
    """Where the blocks of a table begin, and its length."""
    place = table.column("place").to_numpy()
    return np.concatenate([[0], np.flatnonzero(place[1:] != place[:-1]) + 1, [len(place)]])
