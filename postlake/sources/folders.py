"""Listing and removing folders on whatever file system a path is on."""

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str) -> tuple:
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Paths of the folders in a folder, by name; none if it doesn't exist."""
    folder, files = _located(spark, path)
    if not files.exists(folder):
        return []
    return sorted(f"{path}/{entry.getPath().getName()}" for entry in files.listStatus(folder) if entry.isDirectory())


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether Spark has finished writing a folder: it then marks the folder."""
    marker, files = _located(spark, f"{path}/_SUCCESS")
    return files.exists(marker)


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder with all that it holds."""
    folder, files = _located(spark, path)
    files.delete(folder, True)
