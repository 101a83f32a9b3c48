"""Run NumPy code over a text column in small chunks, without splitting individual texts."""

import threading
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from starsmelt.llm.arrays import Texts
from starsmelt.llm.memory import release_freed_memory

# Small chunks keep a task's working arrays in the CPU cache. A text above this limit gets its own chunk.
CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 1024
# Spark and each Python worker hold several copies of a batch, so the 64 MB default can exhaust executor memory.
BATCH_BYTES = 1 << 22
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]

_ship_library_lock = threading.Lock()


def _configure_session(spark: SparkSession) -> None:
    """Configure the session for this library's tasks, preserving any explicitly set Arrow batch size."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    with _ship_library_lock:
        _ship_library(spark.sparkContext)
    release_freed_memory()


@cache
def _ship_library(context: SparkContext) -> None:
    """Ship this library to the executors once, so it only needs to be installed on the driver."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    archive_path = (
        Path(SparkFiles.getRootDirectory()) / f"{package_dir.name}-modules.zip"
    )
    with zipfile.ZipFile(archive_path, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    context.addPyFile(str(archive_path))


def to_utf8_bytes(text: str) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return coalesce(col(text).cast("binary"), lit(b""))


def iter_chunks(column: pa.Array) -> Iterator[tuple[slice, Texts]]:
    """Split a binary column into chunks of consecutive rows and yield each chunk's row slice and texts."""
    offsets = Texts.from_arrow(column).offsets
    start = 0
    while start < len(column):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, side="right"))
            - 1
        )
        rows = slice(start, min(max(byte_limit_stop, start + 1), start + CHUNK_ROWS))
        yield rows, Texts.from_arrow(column[rows])
        start = rows.stop


def iter_text_chunks(batches: Batches) -> Iterator[tuple[Texts, pa.RecordBatch]]:
    """Yield chunks of the binary ``text`` column, each paired with the remaining columns of the same rows."""
    for batch in batches:
        for rows, texts in iter_chunks(batch["text"]):
            yield texts, batch.drop_columns("text")[rows]


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func(texts, *other_columns)``, which must return one value per text."""

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = iter_chunks(columns[0])
        return pa.concat_arrays(
            [
                func(texts, *(column[rows] for column in columns[1:]))
                for rows, texts in chunks
            ]
        )

    _configure_session(spark)
    # Mark the UDF nondeterministic so the optimizer doesn't inline it into a later filter and evaluate it twice.
    return arrow_udf(apply, return_type).asNondeterministic()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Configure the session for this library and apply ``func`` with ``mapInArrow``."""
    _configure_session(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def map_texts(
    df: DataFrame, func: Callable[[Texts, pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk from ``iter_text_chunks`` and return the resulting rows."""
    return map_batches(
        df,
        lambda batches: (func(*chunk) for chunk in iter_text_chunks(batches)),
        schema,
    )
