"""File and folder operations on any Hadoop-compatible file system available to Spark."""

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from typing import Any
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_PARALLEL_READS = 16


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"output already exists: {path}")


def require_folder(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` unless the path is a folder."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.isDirectory(hadoop_path):
        raise FileNotFoundError(f"no such folder: {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def literal_path(uri: str) -> str:
    """Decode a file URI listed by Spark and escape glob characters so it matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def read_first_lines(spark: SparkSession, uris: Sequence[str]) -> list[str | None]:
    """Read the first line of each text file listed by Spark, returning None for empty files."""
    java_io = spark._jvm.java.io
    hadoop = spark._jvm.org.apache.hadoop
    path_cls = hadoop.fs.Path
    stream_reader_cls = java_io.InputStreamReader
    buffered_reader_cls = java_io.BufferedReader
    hadoop_conf = spark._jsc.hadoopConfiguration()
    codec_factory = hadoop.io.compress.CompressionCodecFactory(hadoop_conf)

    def read_first_line(uri: str) -> str | None:
        hadoop_path = path_cls(unquote(uri))
        stream = hadoop_path.getFileSystem(hadoop_conf).open(hadoop_path)
        codec = codec_factory.getCodec(hadoop_path)
        with closing(codec.createInputStream(stream) if codec else stream) as content:
            line = buffered_reader_cls(stream_reader_cls(content, "UTF-8")).readLine()
        return line and line.removeprefix("\N{BYTE ORDER MARK}")

    with ThreadPoolExecutor(_PARALLEL_READS) as pool:
        return list(pool.map(read_first_line, uris))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small byte string to a new file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Serialize a small value to a new JSON file."""
    write_bytes(spark, path, json.dumps(value).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON value written by ``write_json``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


class TempFolder:
    """A temporary folder with a unique random name. This library never deletes any other path."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_path(spark, self.path)

    def create(self) -> str:
        """Create the empty folder and return its path."""
        self._file_system.mkdirs(self._location)
        return self.path

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self.create()
        self._file_system.deleteOnExit(self._location)


@contextmanager
def published(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write to, and rename it to ``path`` if the block succeeds.

    This leaves ``path`` either absent or complete, so a restart needs no cleanup. Staging folder
    names start with an underscore, so Spark's readers ignore any left behind by a killed run.
    """
    require_absent(spark, path)
    file_system, target = _resolve_path(spark, path)
    staging_folder = TempFolder(
        spark, file_system.makeQualified(target).getParent().toString(), "_draft"
    )
    try:
        yield staging_folder.path
        move(spark, staging_folder.path, path)
    finally:
        staging_folder.remove()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename completed staging output to a target path, which must not already exist."""
    require_absent(spark, target)
    file_system, hadoop_path = _resolve_path(spark, target)
    file_system.mkdirs(file_system.makeQualified(hadoop_path).getParent())
    if not file_system.rename(_resolve_path(spark, source)[1], hadoop_path):
        raise OSError(f"could not rename {source} to {target}")


def supersede(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, archiving any existing target in a hidden sibling folder.

    The old version was written by an earlier run, so deleting it is left to its owner.
    """
    if exists(spark, target):
        folder, _, name = target.rpartition("/")
        move(spark, target, TempFolder(spark, f"{folder}/_superseded", name).path)
    move(spark, source, target)
