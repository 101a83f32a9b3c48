"""Reduce the memory footprint of the driver process."""

import ctypes
import gc
import platform

import pyarrow as pa


def release_freed_memory() -> None:
    """Release memory freed by earlier steps back to the operating system.

    Fitting a model or loading a vocabulary allocates many short-lived arrays. The Arrow and glibc allocators retain
    those pages, which would otherwise count against the application's memory limit for as long as it runs.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
