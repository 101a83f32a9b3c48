"""File system helpers for any Hadoop-compatible storage, and a reader for Parquet source tables."""

from collections.abc import Callable
from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from starsmelt import schemas

# Reads a table by name. Loads accept this to stay independent of where a layer is stored.
TableReader = Callable[[str], DataFrame]


def make_parquet_reader(spark: SparkSession, folder: str) -> TableReader:
    """Return a reader for tables stored as ``<folder>/<name>.parquet``. Known tables use their declared schema."""

    def read_table(name: str) -> DataFrame:
        reader = (
            spark.read.schema(schemas.SOURCES[name])
            if name in schemas.SOURCES
            else spark.read
        )
        return reader.parquet(f"{folder}/{name}.parquet")

    return read_table


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create the folder if needed. Spark reads an empty folder as an empty table but fails on a missing one."""
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)


def _list_entries(spark: SparkSession, folder: str) -> list[JavaObject]:
    fs, path = _get_fs_and_path(spark, folder)
    return list(fs.listStatus(path)) if fs.exists(path) else []


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the subfolder names in a folder, or an empty list if it doesn't exist."""
    return [
        entry.getPath().getName()
        for entry in _list_entries(spark, folder)
        if entry.isDirectory()
    ]


def list_file_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the file names in a folder, or an empty list if it doesn't exist."""
    return [
        entry.getPath().getName()
        for entry in _list_entries(spark, folder)
        if entry.isFile()
    ]


def read_text(spark: SparkSession, file_path: str) -> str:
    """Read a small text file into a string."""
    fs, path = _get_fs_and_path(spark, file_path)
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, file_path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_file = f"{file_path.rpartition('/')[0]}/.{uuid4().hex}"
    fs, temp_path = _get_fs_and_path(spark, temp_file)
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, _get_fs_and_path(spark, file_path)[1]):
        raise OSError(f"Could not write {file_path}.")


def move_folder(spark: SparkSession, source: str, target: str) -> bool:
    """Move a folder unless the source is missing or the target exists. Return whether it was moved."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    if not fs.exists(source_path) or fs.exists(target_path):
        return False
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}.")
    return True
