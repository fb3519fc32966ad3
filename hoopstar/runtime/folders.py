"""Directory listing and metadata file helpers for any Hadoop-compatible file system."""

import io
import json
import re
import uuid
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Append path segments to ``folder``, which may be a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def child(folder: str, name: str) -> str:
    """Return the path of a direct child of ``folder``, rejecting invalid names.

    Used to validate output paths before anything is overwritten.
    """
    if not name.strip(".") or "/" in name:
        raise ValueError(f"{name!r} is not the name of a file or folder")
    return join(folder, name)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file. Glob patterns are not expanded."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of all files under a folder."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return sorted names in ``folder`` that match a glob, or ``[]`` if the folder is missing."""
    file_system, glob = _get_fs_and_path(spark, join(escape_glob(folder), pattern))
    return sorted(
        entry.getPath().getName() for entry in file_system.globStatus(glob) or []
    )


def modified_at(spark: SparkSession, path: str) -> datetime:
    """Return a file's last modification time in UTC."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    since_epoch = timedelta(
        milliseconds=file_system.getFileStatus(hadoop_path).getModificationTime()
    )
    return datetime.fromtimestamp(0, UTC) + since_epoch


class _HadoopStream(io.RawIOBase):
    def __init__(self, stream):
        self._stream = stream

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self._stream.readNBytes(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def close(self) -> None:
        if not self.closed:
            self._stream.close()
        super().close()


def open_text(spark: SparkSession, path: str) -> io.TextIOWrapper:
    """Open a UTF-8 file as a lazily read text stream, skipping any byte-order mark."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = io.BufferedReader(_HadoopStream(file_system.open(hadoop_path)))
    return io.TextIOWrapper(stream, "utf-8-sig", "replace", newline="")


def read_json(spark: SparkSession, path: str) -> dict:
    """Read and parse a small JSON file on the driver."""
    with open_text(spark, path) as file:
        return json.load(file)


def create_file(
    spark: SparkSession, folder: str, name: str, content: str | bytes
) -> None:
    """Create a small file atomically, raising ``FileExistsError`` if it already exists."""
    file_system, target_path = _get_fs_and_path(spark, join(folder, name))
    _, temp_path = _get_fs_and_path(spark, join(folder, f".draft-{uuid.uuid4().hex}"))
    stream = file_system.create(temp_path, False)
    try:
        stream.write(
            bytearray(content.encode() if isinstance(content, str) else content)
        )
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(join(folder, name))


class TemporaryFolder:
    """A temporary folder in ``parent``, deleted on context exit or at application shutdown."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = join(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._file_system, self._made = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._made)
        self._file_system.deleteOnExit(self._made)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._made, True)
        self._file_system.cancelDeleteOnExit(self._made)
