"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ridegauge.session import overridden
from ridegauge.storage.folder import Folder

SHARED_FOLDER_KEY = "spark.checkpoint.dir"
# Set only inside :func:`disposable_scratch`, to its temporary subfolder of the shared folder.
_SCRATCH_SCOPE_KEY = "spark.ridegauge.scratch.scope"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_KEY, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_KEY} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="ridegauge-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{spark.conf.get(_SCRATCH_SCOPE_KEY, None) or get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[Folder]:
    """Yield a folder at a :func:`new_scratch_path` and delete it when the ``with`` block exits."""
    folder = Folder(spark, new_scratch_path(spark, label))
    try:
        yield folder
    finally:
        folder.filesystem.delete(folder.location, True)


@contextmanager
def disposable_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch tables that the session wrote inside the ``with`` block.

    DataFrames created inside the block may depend on those tables, so publish or print them before it exits.
    """
    with temporary_folder(spark, "run") as folder, overridden(
        spark, _SCRATCH_SCOPE_KEY, folder.path
    ):
        yield


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, truncating the lineage.

    Unlike a cache, a Parquet copy survives executor loss, allows column pruning for each consumer,
    and gives the optimizer accurate size statistics for join planning.
    """
    return _write_and_reopen(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the copy when the ``with`` block exits."""
    with temporary_folder(rows.sparkSession, label) as folder:
        yield _write_and_reopen(rows, folder.path)


def iterate_until_converged(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    has_converged: Callable[[DataFrame], bool],
    label: str,
) -> DataFrame:
    """Apply ``step`` until ``has_converged`` is true. Each state is materialized, and only the last is retained."""
    spark = state.sparkSession
    previous_folder = None
    while True:
        current_folder = Folder(spark, new_scratch_path(spark, label))
        state = _write_and_reopen(state, current_folder.path)
        if previous_folder:
            previous_folder.filesystem.delete(previous_folder.location, True)
        if has_converged(state):
            return state
        state = step(state)
        previous_folder = current_folder


def _write_and_reopen(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
