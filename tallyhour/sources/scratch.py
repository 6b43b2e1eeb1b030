"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhour.sources.folders import HadoopFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_Arguments = ParamSpec("_Arguments")
_scoped_folders: ContextVar[list[HadoopFolder] | None] = ContextVar(
    "written_in_scope", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under the shared folder that the session names in ``spark.checkpoint.dir``.

    A local session without that setting is given a temporary folder. On a cluster, such a folder
    would be a different one on every machine, so there the setting is required.
    """
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhour-"))
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/tallyhour/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, into: SparkSession | None = None) -> DataFrame:
    """Compute ``frame`` once and truncate its lineage by writing it to a scratch table.

    A written table gives the optimizer accurate size statistics. A checkpoint instead inherits the
    upstream plan's estimate, which iterative joins inflate until it is unusable. The table is read
    back in the ``into`` session, which defaults to the DataFrame's own session.
    """
    spark = into or frame.sparkSession
    path = new_scratch_path(spark, "table")
    frame.write.parquet(path)
    return _read_scoped_table(spark, path, frame.schema)


def new_scoped_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, fully qualified scratch path that is deleted when the enclosing ``scratch_scope`` exits."""
    return _register_for_cleanup(
        spark, HadoopFolder(spark, new_scratch_path(spark, prefix)).full_path()
    )


def _register_for_cleanup(spark: SparkSession, path: str) -> str:
    if (scratch_folders := _scoped_folders.get()) is not None:
        scratch_folders.append(HadoopFolder(spark, path))
    return path


def _read_scoped_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(_register_for_cleanup(spark, path))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the scratch paths registered inside the block, such as those written by ``materialize``.

    DataFrames that depend on them must be consumed inside the block. Outside any scope, scratch
    tables remain until the checkpoint directory is cleaned, like Spark's own checkpoints.
    """
    scratch_folders: list[HadoopFolder] = []
    reset_token = _scoped_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(reset_token)
        for folder in scratch_folders:
            folder.remove()


def materialize_and_clean_up(
    operator: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate an operator with large or many scratch tables to materialize its result and delete the intermediates."""

    @wraps(operator)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        with scratch_scope():
            result = operator(*args, **kwargs)
            path = new_scratch_path(result.sparkSession, "table")
            result.write.parquet(path)
        return _read_scoped_table(result.sparkSession, path, result.schema)

    return wrapper
