"""Path utilities for Spark's configured file system and the cluster's shared folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"


class Location:
    """A file or folder, accessed through the Hadoop FileSystem API to support any URI Spark can read."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.path.rpartition("/")[0])

    def fresh(self, prefix: str) -> Location:
        """Return a unique child path without creating it."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )

    def uri(self) -> str:
        """Return the fully qualified URI, so that another session can resolve the path."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def names(self) -> list[str]:
        """Return sorted child names, excluding hidden and marker files, or an empty list if the folder is missing."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically. Raise FileExistsError if it already exists."""
        temp_file = self.parent.fresh("_draft")
        fs, path = temp_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this path to `target`. Raise FileExistsError if the target already exists."""
        fs, path = self._resolve()
        _, destination = target._resolve()
        if fs.exists(destination):
            raise FileExistsError(target.path)
        fs.mkdirs(destination.getParent())
        if not fs.rename(path, destination):
            raise OSError(f"could not move {self} to {target}")

    def temporary(self, prefix: str) -> Location:
        """Create a temporary subfolder that is deleted when the application exits."""
        folder = self.fresh(prefix)
        fs, path = folder._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return folder

    @contextmanager
    def scratch(self) -> Iterator[Location]:
        """Yield a unique subfolder path and delete it when the context exits."""
        folder = self.fresh("scratch")
        try:
            yield folder
        finally:
            folder.remove()

    def remove(self) -> None:
        """Delete this folder recursively. Use only on folders the caller obtained from `fresh` in this run."""
        fs, path = self._resolve()
        fs.delete(path, True)


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the session's configured shared folder, which all executors can access.

    The setting is optional only in local mode, where executors share one disk.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
            )
        folder = _get_local_temp_folder()
    return Location(spark, folder)


@cache
def _get_local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='closebook-')}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Return a job's output folder: `output_dir` if given, otherwise a unique path under the shared folder."""
    if output_dir is None:
        return get_shared_folder(spark).fresh("closebook")
    return Location(spark, output_dir)


def materialize(frame: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write a DataFrame to Parquet under `folder` (default: a shared temp folder, deleted on exit) and read it back.

    This survives executor loss, truncates the lineage, and gives accurate size statistics for join planning.
    """
    spark = frame.sparkSession
    path = str(
        (folder or get_shared_folder(spark).temporary("closebook")).fresh("stage")
    )
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def kept_in(frame: DataFrame, scratch_folder: Location | None) -> DataFrame:
    """Materialize the DataFrame in `scratch_folder` if given, otherwise return it unchanged."""
    return materialize(frame, scratch_folder) if scratch_folder else frame
