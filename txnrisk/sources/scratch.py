"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import functools
import re
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.sources.filesystem import ManagedDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 64 << 20

_ROW_OVERHEAD_BYTES = 32
_scoped_temp_dirs: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "short_lived", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_temp_root()


def resolve_output_dir(spark: SparkSession, chosen: str | None = None) -> str:
    """Return ``chosen`` if given, or a new scratch directory deleted on application exit."""
    return _create_scratch_dir(spark).path if chosen is None else chosen


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so later actions see the same rows.

    The table is deleted on application exit, or at the end of the enclosing ``short_lived`` block.
    """
    return _write(rows, _scoped_temp_dirs.get())


def materialize_result(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df``, then delete its intermediate scratch tables."""
    outer_temp_dirs = _scoped_temp_dirs.get()
    with short_lived():
        return _write(build_df(), outer_temp_dirs)


def broadcast_if_small(rows: DataFrame, variable_bytes: Column | int = 0) -> DataFrame:
    """Materialize ``rows`` and broadcast if the estimated size is within ``MAX_BROADCAST_BYTES``.

    Broadcasting avoids shuffling wide rows on the other side of a join; larger inputs fall back to
    a shuffle join. ``variable_bytes`` is the size of a row's strings and arrays.
    """
    materialized_df = materialize(rows)
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(rows.columns)) + variable_bytes
    estimated_bytes = materialized_df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]
    return (
        F.broadcast(materialized_df)
        if estimated_bytes <= MAX_BROADCAST_BYTES
        else materialized_df
    )


@contextmanager
def short_lived() -> Iterator[None]:
    """Delete the block's scratch tables on exit. Results must be consumed inside the block."""
    temp_dirs: list[ManagedDirectory] = []
    token = _scoped_temp_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_temp_dirs.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


def _write(rows: DataFrame, temp_dirs: list[ManagedDirectory] | None) -> DataFrame:
    spark = rows.sparkSession
    scratch_dir = _create_scratch_dir(spark)
    if temp_dirs is not None:
        temp_dirs.append(scratch_dir)
    rows.write.parquet(f"{scratch_dir.path}/rows")
    return spark.read.schema(rows.schema).parquet(f"{scratch_dir.path}/rows")


def _create_scratch_dir(spark: SparkSession) -> ManagedDirectory:
    scratch_dir = ManagedDirectory(spark, shared_folder(spark), "txnrisk")
    scratch_dir.remove_at_exit()
    return scratch_dir


@functools.cache
def _get_temp_root() -> str:
    temp_root = tempfile.mkdtemp(prefix="txnrisk-")
    atexit.register(shutil.rmtree, temp_root, ignore_errors=True)
    return temp_root
