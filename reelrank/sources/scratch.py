"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing an intermediate result truncates its lineage, protects it from executor loss, and
gives the optimizer its actual size, which determines whether it can be broadcast in a join.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from reelrank.session import is_local_mode
from reelrank.sources.files import resolve_path

_scope_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` folder, which is also used for MLlib checkpoints.

    It may be unset only in local mode, which falls back to a temporary folder that is removed
    when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if root is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="reelrank-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if checkpoint_dir is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique path under the scratch root."""
    folder = (
        f"{get_scratch_root(spark).rstrip('/')}/reelrank/{prefix}-{uuid.uuid4().hex}"
    )
    if (tracked_folders := _scope_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a new scratch folder."""
    return out_dir or new_scratch_path(spark, "output")


def materialize(rows: DataFrame, **parquet_options: object) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it."""
    folder = new_scratch_path(rows.sparkSession)
    rows.write.options(**parquet_options).parquet(folder)
    table = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    _table_folders[table] = folder
    return table


def delete_materialized(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``, invalidating DataFrames derived from them."""
    for table in tables:
        _delete_folder(table.sparkSession, _table_folders.pop(table))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit.

    Operators return lazy DataFrames backed by scratch tables, so write results before exiting.
    """
    tracked_folders: list[str] = []
    token = _scope_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in tracked_folders:
            _delete_folder(spark, folder)


class LoopCheckpoint:
    """Checkpoint for the state of an iterative computation. Only the latest is kept on disk."""

    def __init__(self) -> None:
        self._table: DataFrame | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state, invalidating DataFrames derived from the previous one."""
        previous, self._table = self._table, materialize(rows)
        if previous is not None:
            delete_materialized(previous)
        return self._table


def _delete_folder(spark: SparkSession, scratch_folder: str) -> None:
    fs, hadoop_path = resolve_path(spark, scratch_folder)
    fs.delete(hadoop_path, True)
