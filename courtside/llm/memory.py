"""Memory of Python workers, which Spark uses again for later tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import pyarrow as pa


def release_memory() -> None:
    """Give memory that is no longer used back to the system.

    A worker otherwise keeps as much as its largest task so far took, also while
    it waits for work or does a smaller task.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def releasing(function: Callable) -> Callable:
    """``function`` of a group, or of an iterator of batches, that gives memory back after its work."""
    def batches(results: Iterable) -> Iterator:
        try:
            yield from results
        finally:
            release_memory()

    @wraps(function)
    def run(data):
        out = function(data)
        if isinstance(out, Iterator):
            return batches(out)
        release_memory()
        return out

    return run
