"""Small helpers for operators that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def texts(column: pa.Array) -> list[bytes]:
    """A string column as UTF-8 bytes, NULL as the empty string."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def batches(rows: Iterable[tuple], schema: pa.Schema, most_bytes: int = 8 << 20, most_rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Record batches of bounded size from a stream of row tuples."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) if isinstance(v, (bytes, str)) else 8 for v in row)
        if size >= most_bytes or len(held) >= most_rows:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(c, type=f.type) for c, f in zip(zip(*rows), schema)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)
