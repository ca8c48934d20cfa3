"""Reading Arrow batches a few rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

ROWS_AT_ONCE = 256


def rows(batch: pa.Array, at_once: int = ROWS_AT_ONCE) -> Iterator:
    """The values of a batch. As Python objects, all of them together would take too much memory."""
    for k in range(0, len(batch), at_once):
        yield from batch.slice(k, at_once).to_pylist()


def parts(batches: Iterator, at_once: int = ROWS_AT_ONCE) -> Iterator:
    """Batches cut into a few rows each, for results that are as large as the texts themselves."""
    for batch in batches:
        columns = batch if isinstance(batch, tuple) else (batch,)
        for k in range(0, len(columns[0]), at_once):
            few = tuple(c.slice(k, at_once) for c in columns)
            yield few if isinstance(batch, tuple) else few[0]


def converted(batch: pa.Array, convert: Callable, kind: pa.DataType) -> pa.Array:
    """``convert`` of every value as an array of ``kind``, made a few rows at a time."""
    parts = (batch.slice(k, ROWS_AT_ONCE).to_pylist() for k in range(0, len(batch), ROWS_AT_ONCE))
    return pa.concat_arrays([pa.array([], kind), *(pa.array(map(convert, p), kind) for p in parts)])
