"""Running NumPy work over texts in Arrow batches of bounded size."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that one step works on; a longer single text is a step of its own.
STEP_BYTES = 3_000_000


def release_memory() -> None:
    """Give freed memory back to the machine. Python workers would else keep what their largest step needed."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
    if trim:
        trim(0)


def releasing(work: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``work`` for ``mapInArrow`` that releases memory after each batch it returns, and when a task ends: Spark keeps
    workers for later tasks, and idle ones could hold more than those at work."""
    @wraps(work)
    def run(batches):
        for found in work(batches):
            yield found
            del found
            release_memory()
        release_memory()
    return run


def by_size(batch: pa.RecordBatch, column: str = "text", step_bytes: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose texts have about ``step_bytes`` bytes."""
    start, total = 0, 0
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    for i, n in enumerate(lengths):
        if total and total + n > step_bytes:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield batch.slice(start)


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and where each begins and ends in it. NULL is empty."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def by_bucket(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> Iterator[dict]:
    """A row for each bucket that occurs, with its part of every column as bytes."""
    order = np.argsort(bucket, kind="stable")
    ordered = bucket[order]
    cuts = [*np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:len(ordered)]).tolist(), len(ordered)]
    for lo, hi in zip(cuts, cuts[1:]):
        yield {"bucket": int(ordered[lo]), **{name: values[order[lo:hi]].tobytes() for name, values in columns.items()}}
