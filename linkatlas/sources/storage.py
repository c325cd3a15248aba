"""Storage utilities backed by the same Hadoop FileSystem that Spark uses for each path."""

import hashlib
import uuid
from contextlib import closing
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``(FileSystem, Path)`` pair for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.exists(jvm_path)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise a ``FileNotFoundError`` naming the missing input if ``path`` doesn't exist."""
    if not exists(spark, path):
        raise FileNotFoundError(
            f"The {description} is missing: there is nothing at {path}"
        )


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites the whole directory and writes ``_SUCCESS``, regardless of session defaults."""
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    return df.write.mode("overwrite").options(**options)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed ``overwrite_writer`` write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_entry_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted non-hidden names in a small metadata directory, or an empty list if it doesn't exist."""
    filesystem, jvm_path = hadoop_path(spark, path)
    entries = filesystem.listStatus(jvm_path) if filesystem.exists(jvm_path) else []
    return sorted(
        name
        for entry in entries
        if not (name := entry.getPath().getName()).startswith(("_", "."))
    )


def fingerprint_paths(spark: SparkSession, *paths: str) -> str:
    """Hash the path, size and modification time of every file at or under ``paths``. Missing paths are ignored."""
    digest = 0
    for filesystem, jvm_path in (hadoop_path(spark, path) for path in paths):
        pending_paths = [jvm_path] if filesystem.exists(jvm_path) else []
        while pending_paths:
            for entry in filesystem.listStatus(pending_paths.pop()):
                if entry.isDirectory():
                    pending_paths.append(entry.getPath())
                else:
                    metadata = f"{entry.getPath().toString()} {entry.getLen()} {entry.getModificationTime()}"
                    digest ^= int.from_bytes(
                        hashlib.blake2b(metadata.encode(), digest_size=16).digest()
                    )
    return f"{digest:032x}"


def read_first_bytes(spark: SparkSession, path: str, max_bytes: int = 8192) -> bytes:
    """Read up to ``max_bytes`` from the start of a file, decompressing it based on its extension."""
    filesystem, jvm_path = hadoop_path(spark, path)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )
    with closing(filesystem.open(jvm_path)) as stream:
        codec = codec_factory.getCodec(jvm_path)
        return bytes(
            (codec.createInputStream(stream) if codec else stream).readNBytes(max_bytes)
        )


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a directory within the same file system. ``target`` must not already exist."""
    (filesystem, source), (_, destination) = hadoop_path(spark, path), hadoop_path(
        spark, target
    )
    filesystem.mkdirs(destination.getParent())
    if filesystem.exists(destination) or not filesystem.rename(source, destination):
        raise OSError(f"{path} could not be moved to {target}")


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a single file, creating parent directories as needed."""
    filesystem, jvm_path = hadoop_path(spark, path)
    # Skip the checksum sidecar file, which would make Spark reject the file after a manual edit.
    if filesystem.getScheme() == "file":
        filesystem = filesystem.getRawFileSystem()
    with closing(filesystem.create(jvm_path)) as stream:
        stream.write(text.encode())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    filesystem, jvm_path = hadoop_path(spark, path)
    filesystem.create(jvm_path).close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory if it doesn't exist."""
    filesystem, jvm_path = hadoop_path(spark, path)
    filesystem.mkdirs(jvm_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, in the format used by Spark's file sources."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.makeQualified(jvm_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the path as an absolute URI that resolves identically on every executor."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.makeQualified(jvm_path).toUri().toASCIIString()


def unique_name(prefix: str) -> str:
    """Generate a unique file name from ``prefix``, the current UTC timestamp and a UUID."""
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
