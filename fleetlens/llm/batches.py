"""Arrow batches in the sizes that a task's memory allows."""

from collections.abc import Iterator

import pyarrow as pa


def smaller(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that little is held at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
