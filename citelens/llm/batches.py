"""Cut Arrow batches into portions of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def portions(batch: pa.RecordBatch, column: str, n_bytes: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in portions whose ``column`` of texts or lists begins within ``n_bytes`` (or list
    items) each; a longer row stands alone or ends its portion."""
    values = batch.column(column)
    measure = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    size = pc.fill_null(measure(values), 0).to_numpy().astype(np.int64)
    begins = (np.cumsum(size) - size) // n_bytes
    cuts = [0, *(np.flatnonzero(np.diff(begins)) + 1).tolist(), len(size)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)
