"""Utilities for limiting the memory footprint of reused Python workers.

The Arrow and libc allocators both retain freed memory, and neither can reuse the other's. Unless that memory is
released, a worker that runs several operators in turn would retain the peak allocations of all of them.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from typing import TypeVar

import pyarrow as pa

Item = TypeVar("Item")


def release_memory() -> None:
    """Release unused allocator memory to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_with_memory_release(batches: Iterable[Item]) -> Iterator[Item]:
    """Yield batches unchanged, calling ``release_memory`` before the first batch and after each one."""
    release_memory()
    for batch in batches:
        yield batch
        release_memory()
