"""Look at and write single files in any store that Spark reaches."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    """The file system of a path, and the path as it wants it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def is_folder(spark: SparkSession, path: str) -> bool:
    store, where = _at(spark, path)
    return store.exists(where) and store.getFileStatus(where).isDirectory()


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    store, where = _at(spark, path)
    return sorted(found.getPath().getName() for found in store.listStatus(where)) if store.exists(where) else []


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file, read without a Spark job."""
    store, where = _at(spark, path)
    stream = store.open(where)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file so that readers see all of it or none; an existing file is an error."""
    store, where = _at(spark, path)
    draft = spark._jvm.org.apache.hadoop.fs.Path(where.getParent(), f"_{where.getName()}.draft")
    out = store.create(draft, True)
    out.write(bytearray(text.encode()))
    out.close()
    if not store.rename(draft, where):
        raise FileExistsError(path)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made itself in this run."""
    store, where = _at(spark, path)
    store.delete(where, True)
