"""Memory of the Python workers, which live on between tasks."""

from __future__ import annotations

import ctypes
from typing import TypeVar

import pyarrow as pa

Result = TypeVar("Result")


def give_back() -> None:
    """Return freed memory to the system; a Python worker that waits for more tasks would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def tidied(result: Result) -> Result:
    """Pass on what a call returned, after giving back what only the call itself needed."""
    give_back()
    return result
