"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage, outlives any executor, and tells the planner its real size.
"""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from linkatlas.sources.storage import hadoop_path, unique_name

_active_scratch: ContextVar["Scratch | None"] = ContextVar("scratch", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkatlas-"))
    return sc.getCheckpointDir()


class Scratch:
    """A uniquely named temporary directory under ``parent``, which defaults to the checkpoint directory.

    It is deleted when its ``with`` block exits, or otherwise on application exit.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self.path = f"{parent or get_checkpoint_dir(spark)}/{unique_name('linkatlas')}"
        self._filesystem, self._location = hadoop_path(spark, self.path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def write(self, df: DataFrame) -> str:
        """Write ``df`` to a new Parquet table in this directory and return its path."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return path

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame backed by the written files."""
        return df.sparkSession.read.schema(df.schema).parquet(self.write(df))

    def __enter__(self) -> "Scratch":
        self._token = _active_scratch.set(self)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _active_scratch.reset(self._token)
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)


def current_scratch(spark: SparkSession) -> Scratch:
    """Return the innermost active ``Scratch`` context, or a new ``Scratch`` if none is active."""
    return _active_scratch.get() or Scratch(spark)


def keep(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the current scratch directory and return a DataFrame backed by the written files."""
    return current_scratch(df.sparkSession).keep(df)


def keeps_only_result(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and clean up its intermediate tables."""

    @wraps(compute)
    def wrapper(df: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        outer_scratch = current_scratch(df.sparkSession)
        with Scratch(df.sparkSession):
            return outer_scratch.keep(compute(df, *args, **kwargs))

    return wrapper
