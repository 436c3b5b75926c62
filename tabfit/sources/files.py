"""File utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import posixpath
import uuid

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def require_absent(spark: SparkSession, path: str | None) -> None:
    """Fail fast if the output path already exists, before any expensive work starts."""
    if path and exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path within its file system, without scheme or host."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch all paths from the JVM as one string to avoid several Py4J calls per path.
    jvm = spark.sparkContext._jvm
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    names = map(
        posixpath.basename,
        jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0"),
    )
    return sorted(name for name in names if name and not name.startswith((".", "_")))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    require_absent(spark, path)
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(
        spark, posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}")
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


class ManagedPaths:
    """Register new paths and restrict deletion to those registered by this instance."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._paths: set[str] = set()

    def claim(self, path: str) -> str:
        require_absent(self.spark, path)
        self._paths.add(path)
        return path

    def remove_if_own(self, path: str) -> None:
        if path in self._paths:
            file_system, hadoop_path = _get_filesystem_and_path(self.spark, path)
            file_system.delete(hadoop_path, True)
            self._paths.remove(path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under ``parent``. Only that folder is deleted when Spark exits."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder
