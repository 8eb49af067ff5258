"""Python workers: the library on their path, and their memory."""

from __future__ import annotations

import ctypes
import shutil
import tempfile
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

import reelhouse

_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send this library to the workers, once per application, as it need not be installed there.

    The archive is made on the driver's disk, from where Spark serves it.
    """
    context = spark.sparkContext
    if context.applicationId not in _SHIPPED:
        folder = Path(reelhouse.__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='reelhouse-')}/reelhouse", "zip", folder.parent, folder.name)
        context.addPyFile(archive)
        _SHIPPED.add(context.applicationId)


def give_back() -> None:
    """Return freed memory to the system: workers stay for later tasks, and beside the JVM it counts."""
    pa.default_memory_pool().release_unused()
    if hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
