"""Path utilities for any file system the session can access, such as HDFS, an object store or the local disk."""

import re
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def modified_at(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI of a path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths in a folder that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, join(escape_glob(folder), pattern))
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def sizes(spark: SparkSession, folder: str, *patterns: str) -> dict[str, int]:
    """Return the size in bytes of each file matching any glob pattern, including empty files that Spark skips."""
    file_sizes = {}
    for pattern in patterns:
        fs, hadoop_path = resolve_hadoop_path(spark, join(escape_glob(folder), pattern))
        for status in fs.globStatus(hadoop_path) or ():
            if status.isFile():
                file_sizes[status.getPath().toString()] = status.getLen()
    return file_sizes


def path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file at or below the path is added, removed or resized."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return f"{as_uri(spark, path)} {modified_at(spark, path)} {summary.getFileCount()} {summary.getLength()}"


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(
            f"{path} could not be made; is another job writing there?"
        )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if the path does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)
