"""File system operations that DataFrame readers and writers do not provide."""

import json
import os
import tempfile
import uuid
from collections.abc import Callable
from typing import Any
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

from doorstep.session import is_single_machine

# Parquet codec for persistent job output. The data is mostly text, and old table versions are never deleted.
COMPRESSION = "zstd"


class HadoopFileSystem:
    """Wrapper for the Hadoop file system that contains `root`: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def last_match(self, pattern: str) -> str | None:
        """Return the last path, in sort order, that matches a glob."""
        statuses = self._fs.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the files and folders that match a glob."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._path(pattern)) or ()
        ]

    def stamps(self, folder: str) -> dict[str, list[int]]:
        """Return the size and modification time of each file in a folder, keyed by name."""
        statuses = self._fs.listStatus(self._path(folder))
        return {
            status.getPath().getName(): [status.getLen(), status.getModificationTime()]
            for status in statuses
        }

    def footprint(self, path: str) -> tuple[int, int]:
        """Return the file count and total size in bytes of a path, recursively."""
        summary = self._fs.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a new file atomically. If two writers race, one fails, except on an object store."""
        temp_path = f"{path}.{unique_name('draft')}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._fs.getUri().getScheme() == "file" and self._link(temp_path, path):
            self._fs.delete(self._path(temp_path), False)
        else:
            self.rename(temp_path, path)

    def discard_on_exit(self, path: str) -> None:
        """Mark a scratch folder that this application has just written for deletion on exit."""
        self._fs.deleteOnExit(self._path(path))

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        if self.exists(new_path):
            raise FileExistsError(new_path)
        target = self._path(new_path)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._path(path), target):
            raise OSError(f"could not rename {path} to {new_path}")

    def _link(self, path: str, new_path: str) -> bool:
        """Create a local hard link and return whether it succeeded. Unlike a local rename, this never overwrites."""
        try:
            os.link(
                *(
                    self._fs.makeQualified(self._path(name)).toUri().getPath()
                    for name in (path, new_path)
                )
            )
        except FileExistsError:
            raise
        except OSError:
            return False
        return True


class MetadataStore:
    """A folder of small, write-once JSON values that persist across restarts."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._files = HadoopFileSystem(spark, folder)

    def has(self, key: str | int) -> bool:
        return self._files.exists(f"{self.folder}/{key}.json")

    def read(self, key: str | int) -> Any:
        return json.loads(self._files.read_text(f"{self.folder}/{key}.json"))

    def once(self, key: str | int, factory: Callable[[], Any]) -> Any:
        """Return the value stored under `key`, creating it with `factory` if it does not exist."""
        if not self.has(key):
            self._files.create_text(f"{self.folder}/{key}.json", json.dumps(factory()))
        return self.read(key)

    def names(self, subfolder: str = "") -> list[str]:
        return [
            name.removesuffix(".json")
            for name in self._files.names(f"{self.folder}/{subfolder}/*.json")
        ]


def get_file_stats(scan_df: DataFrame) -> dict[str, list[int]]:
    """Return the size and modification time of each of a DataFrame's input files, keyed by path."""
    split_paths = [unquote(uri).rpartition("/") for uri in scan_df.inputFiles()]
    stats_by_folder = {
        folder: HadoopFileSystem(scan_df.sparkSession, folder).stamps(folder)
        for folder in {folder for folder, _, _ in split_paths}
    }
    return {
        f"{folder}/{name}": stats_by_folder[folder][name]
        for folder, _, name in sorted(split_paths)
    }


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's checkpoint folder under `spark.checkpoint.dir`, which outlives any executor.

    Only on a single machine can a temporary folder stand in for a missing setting.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None
        or urlparse(configured_dir).path.rstrip("/") not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_single_machine(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="doorstep-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{unique_name(prefix)}"
