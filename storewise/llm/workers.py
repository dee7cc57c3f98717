"""Memory of the Python processes that run tasks, which live on from one stage to the next."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import pyarrow as pa


def return_memory() -> None:
    """Give what this process has freed back to the system, as far as its C library can do so."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.pythonapi, "malloc_trim", None)
    if trim:
        trim(0)


def returning_memory(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Make ``task``, a function over batches, return its memory when it ends.

    An idle process would otherwise keep the most that any of its tasks took.
    """

    @functools.wraps(task)
    def run(batches: Iterator) -> Iterator:
        try:
            yield from task(batches)
        finally:
            return_memory()

    return run
