"""Rows of a partition as a stream of Python tuples, and back to Arrow batches.

For work that goes through sorted rows one after another. Only one batch is held at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa

BATCH = 1000


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for first in range(0, batch.num_rows, BATCH):
            yield from zip(*[c.to_pylist() for c in batch.slice(first, BATCH).columns], strict=True)


def batches_of(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while some := list(islice(rows, BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), schema, strict=True)], schema=schema)
