"""Bounded memory in tasks that run Python."""

from __future__ import annotations

import ctypes
from functools import wraps

import pyarrow as pa


def small_batches(batches, rows: int = 1000):
    """The same rows in smaller batches, so that what a task derives from one stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def frees_memory(run):
    """Give free memory back to the system when a task ends.

    Spark keeps Python workers for later tasks, and what their allocators hold on to would
    add up over the stages of a job.
    """

    @wraps(run)
    def task(batches):
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
        if trim:
            trim(0)

    return task
