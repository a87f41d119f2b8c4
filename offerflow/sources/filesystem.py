"""Lightweight metadata operations on any Hadoop-compatible file system that Spark can access."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def path_to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a percent-encoded URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_within_size_limit(spark: SparkSession, path: str, limit: int) -> bool:
    """Return whether the files at or under ``path`` total at most ``limit`` bytes. Stops listing once exceeded."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    files = fs.listFiles(hadoop_path, True)
    while limit >= 0 and files.hasNext():
        limit -= files.next().getLen()
    return limit >= 0


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob, or None if nothing matches."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names in ``folder`` that match a glob, or [] if it is missing. Use only for small result sets."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    entries = fs.listStatus(hadoop_path, glob_filter) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries]


def count_input_files(rows: DataFrame) -> int:
    """Count a DataFrame's input files without fetching their paths from the JVM."""
    return len(rows._jdf.inputFiles())


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. Never overwrites an existing target."""
    (fs, source), (_, target) = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, new_path
    )
    if fs.exists(target) or not (
        fs.mkdirs(target.getParent()) and fs.rename(source, target)
    ):
        raise OSError(f"cannot move {path} to {new_path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. Never overwrites an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def remove_at_exit(spark: SparkSession, own_folder: str) -> None:
    """Register a temporary directory created by this application for deletion on exit."""
    fs, hadoop_path = _resolve_hadoop_path(spark, own_folder)
    fs.deleteOnExit(hadoop_path)
