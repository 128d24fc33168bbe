"""File and JSON metadata utilities for any Hadoop-compatible file system."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(
    spark: SparkSession, directory: str, files_only: bool = False
) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(
        e.getPath().getName() for e in entries if not files_only or e.isFile()
    )


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path. The Spark catalog resolves relative paths against its warehouse."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded URI path, without scheme or host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getRawPath()


def move_data_files(spark: SparkSession, source: str, target: str, levels: int) -> None:
    """Move part files nested ``levels`` deep in ``source`` to ``target``, keeping relative paths."""
    fs, pattern = _get_fs_and_path(
        spark, literal_path(source) + "/*" * levels + "/part-*"
    )
    for status in fs.globStatus(pattern) or ():
        relative_parts = status.getPath().toString().split("/")[-levels - 1 :]
        target_path = spark._jvm.org.apache.hadoop.fs.Path(
            "/".join([target, *relative_parts])
        )
        if not (
            fs.mkdirs(target_path.getParent())
            and fs.rename(status.getPath(), target_path)
        ):
            raise OSError(f"Could not move {status.getPath()} to {target_path}")


def require_source_outside_target(
    spark: SparkSession, source: str, target: str
) -> None:
    """Raise ``ValueError`` if overwriting ``target`` would delete ``source``."""
    source_uri, target_uri = (
        qualify_path(spark, p).rstrip("/") + "/" for p in (source, target)
    )
    if source_uri.startswith(target_uri):
        raise ValueError(f"Replacing {target} would destroy the source {source}")


def write_json_metadata(spark: SparkSession, path: str, metadata: Any) -> None:
    """Write a small value to a JSON file, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(metadata).encode())
    finally:
        stream.close()


def read_json_metadata(spark: SparkSession, path: str) -> Any:
    """Return the value stored by ``write_json_metadata``, or None if missing or truncated."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


class WorkDir:
    """A new, uniquely named working directory. This library deletes no other kind of path."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str = ""):
        self.path = f"{parent_dir}/{prefix}{uuid.uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Recursively delete the directory and its contents."""
        self._system.delete(self._location, True)
