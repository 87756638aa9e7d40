"""Utilities for applying Python functions to size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk.functions.numbers import as_column
from txnrisk.sources import filesystem
from txnrisk.sources.scratch import resolve_output_dir

BLOCK_BYTES = 1 << 20
# Lower than Spark's 64 MB default: each task and its Python worker hold several copies of a batch.
BATCH_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` after making this library importable on the executors.

    Sets the session's Arrow batch size to ``BATCH_BYTES`` unless it is already configured.
    """
    spark = df.sparkSession
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return df.mapInArrow(func, schema)


def map_columns(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    input_cols: Sequence[Column | str],
    output_ddl: str,
    func_factory: Callable[[], Callable[..., Sequence]],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``passthrough_cols`` followed by the computed columns defined in ``output_ddl``.

    ``func_factory`` is called once per task. The function it returns takes one Arrow array per
    input column, about ``block_bytes`` in total, and returns one array or list per output column.
    """
    input_df = df.select(
        *passthrough_cols,
        *(as_column(c).alias(f"_in{i}") for i, c in enumerate(input_cols)),
    )
    num_passthrough = len(passthrough_cols)
    computed_schema = StructType.fromDDL(output_ddl)
    schema = StructType(
        [*input_df.schema.fields[:num_passthrough], *computed_schema.fields]
    )
    names = schema.names
    types = to_arrow_schema(computed_schema).types

    def process_batches(batches: Batches) -> Batches:
        compute = func_factory()
        for batch in batches:
            for block in split_batch(batch, block_bytes):
                results = zip(
                    compute(*block.columns[num_passthrough:]), types, strict=True
                )
                computed = [
                    pa.array(values, data_type) for values, data_type in results
                ]
                yield pa.RecordBatch.from_arrays(
                    block.columns[:num_passthrough] + computed, names
                )
                # Arrow would otherwise hold on to its peak memory, even while the worker is idle.
                pa.default_memory_pool().release_unused()

    return map_batches(input_df, process_batches, schema)


def vectorize_row_function(func: Callable[..., tuple]) -> Callable[..., Sequence]:
    """Wrap a row-wise function that returns a tuple for use with ``map_columns``."""
    return lambda *columns: list(zip(*map(func, *(c.to_pylist() for c in columns))))


def split_batch(batch: pa.RecordBatch, block_bytes: int) -> Batches:
    """Split a batch into slices of at most ``block_bytes``. An oversized row gets its own slice."""
    if batch.num_rows > 1 and batch.nbytes > block_bytes:
        midpoint = batch.num_rows // 2
        yield from split_batch(batch.slice(0, midpoint), block_bytes)
        yield from split_batch(batch.slice(midpoint), block_bytes)
    elif batch.num_rows:
        yield batch


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors via the shared directory, once per SparkContext."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).resolve().parents[1]
    # If this is not a directory, it was imported from an archive that spark-submit already shipped.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        output_dir = resolve_output_dir(spark)
        path = f"{output_dir}/{output_dir.rpartition('/')[2]}.zip"
        filesystem.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(filesystem.qualify_path(spark, path))
    _shipped_contexts.add(spark.sparkContext)
