"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import os

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

Location = str | os.PathLike


def resolve(spark: SparkSession, location: Location) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(os.fspath(location))
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualify_path(spark: SparkSession, location: Location) -> str:
    """Return the fully qualified path: absolute, with a scheme and no `..` or trailing slash."""
    hadoop_fs, path = resolve(spark, location)
    return hadoop_fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: Location) -> bool:
    """Return whether a file or directory exists at a location."""
    hadoop_fs, path = resolve(spark, location)
    return hadoop_fs.exists(path)


def is_file(spark: SparkSession, location: Location) -> bool:
    """Return whether a location is a file."""
    hadoop_fs, path = resolve(spark, location)
    return hadoop_fs.isFile(path)


def is_folder(spark: SparkSession, location: Location) -> bool:
    """Return whether a location is a directory."""
    hadoop_fs, path = resolve(spark, location)
    return hadoop_fs.isDirectory(path)


def list_names(spark: SparkSession, directory: Location) -> list[str]:
    """Return the sorted entry names of a small directory, or an empty list if it does not exist."""
    hadoop_fs, path = resolve(spark, directory)
    if not hadoop_fs.isDirectory(path):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        hadoop_fs.listStatus(path)
    )
    lines = _to_jvm_sequence(spark, paths).mkString("\n").splitlines()
    return sorted(line.rpartition("/")[2] for line in lines)


def write_text(spark: SparkSession, location: Location, text: str) -> None:
    """Write a small text file, creating parent directories as needed."""
    write_bytes(spark, location, text.encode())


def write_bytes(spark: SparkSession, location: Location, content: bytes) -> None:
    """Write a small binary file, creating parent directories as needed."""
    hadoop_fs, path = resolve(spark, location)
    stream = hadoop_fs.create(path)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, location: Location) -> str:
    """Read a small text file into a string."""
    hadoop_fs, path = resolve(spark, location)
    stream = hadoop_fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, source: Location, target: Location) -> None:
    """Rename a file or directory. Raise `OSError` if `target` exists or the rename fails."""
    hadoop_fs, target_path = resolve(spark, target)
    if hadoop_fs.exists(target_path) or not hadoop_fs.rename(
        resolve(spark, source)[1], target_path
    ):
        raise OSError(f"{source} cannot be renamed to {target}")


def _to_jvm_sequence(spark: SparkSession, array: JavaObject) -> JavaObject:
    """Wrap a Java array for processing in the JVM, avoiding one Py4J call per element."""
    return getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        array
    )
