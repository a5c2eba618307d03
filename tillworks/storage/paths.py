"""Path utilities for Hadoop-compatible file systems (local, HDFS, object stores)."""

import os
from collections.abc import Iterable
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def join_path(folder: str, *segments: str) -> str:
    """Append path segments to a folder path."""
    return "/".join([str(folder).rstrip("/"), *segments])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return sorted subfolder names, excluding those that Spark treats as hidden."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path)
    names = (status.getPath().getName() for status in statuses if status.isDirectory())
    return sorted(name for name in names if not name.startswith(("_", ".")))


def find_common_folder(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return the URI of the deepest folder containing all the given files, folders or globs."""
    folder_uris = []
    for path in paths:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        hadoop_path = fs.makeQualified(hadoop_path)
        while not (hadoop_path.isRoot() or fs.isDirectory(hadoop_path)):
            hadoop_path = hadoop_path.getParent()
        folder_uris.append(urlsplit(hadoop_path.toUri().toString()))
    if len({uri[:2] for uri in folder_uris}) != 1:
        raise ValueError("name at least one input, and all of them on one file system")
    common_segments = os.path.commonprefix([uri.path.split("/") for uri in folder_uris])
    return folder_uris[0]._replace(path="/".join(common_segments)).geturl()


def is_read_from(df: DataFrame, folder: str) -> bool:
    """Return whether any of the DataFrame's input files is under `folder`."""
    fs, hadoop_path = _get_filesystem_and_path(df.sparkSession, folder)
    folder_uri = urlsplit(fs.makeQualified(hadoop_path).toUri().toString())
    return any(
        file_uri[:2] == folder_uri[:2]
        and file_uri.path.startswith(join_path(folder_uri.path, ""))
        for file_uri in map(urlsplit, df.inputFiles())
    )


def change_suffixes(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Rename Spark's output files in a folder, replacing the suffix `old` with `new`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if name.endswith(old):
            _, new_path = _get_filesystem_and_path(
                spark, join_path(folder, name.removesuffix(old) + new)
            )
            if not fs.rename(status.getPath(), new_path):
                raise OSError(f"could not rename {join_path(folder, name)}")


def remove_at_exit(spark: SparkSession, folder: str) -> None:
    """Register a folder just created by this application for deletion on exit."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.deleteOnExit(hadoop_path)


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder that this application created for its own use."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
