"""Apply Python functions to DataFrames in Arrow batches of bounded byte size."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

CHUNK_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 64

Item = TypeVar("Item")


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def chunked(
    items: Iterable[Item],
    size_fn: Callable[[Item], int],
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[list[Item]]:
    """Group consecutive items into chunks, yielding each once its estimated size reaches ``chunk_bytes``."""
    chunk, total_bytes = [], 0
    for item in items:
        chunk.append(item)
        total_bytes += size_fn(item) + _ROW_OVERHEAD_BYTES
        if total_bytes >= chunk_bytes:
            yield chunk
            chunk, total_bytes = [], 0
    if chunk:
        yield chunk


def add_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns in ``schema_ddl``. ``compute`` takes one list per input and returns one tuple per row.

    Only ``inputs`` are serialized to Python. The first must be a non-null string or binary column, since its length
    determines the chunk size.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute_batch(*arrays: pa.Array) -> pa.Array:
        chunks = chunked(_iter_rows(arrays), lambda row: len(row[0]))
        results = (list(compute(*map(list, zip(*chunk)))) for chunk in chunks)
        computed = pa.concat_arrays(
            [_to_record_batch(rows, arrow_schema).to_struct_array() for rows in results]
        )
        _release_memory()
        return computed

    _add_library_to_worker_path(df.sparkSession)
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    computed = F.arrow_udf(compute_batch, schema).asNondeterministic()(*inputs)
    temp_column = unique_column_name(df, "computed")
    new_columns = {name: F.col(temp_column)[name] for name in schema.names}
    return (
        df.withColumn(temp_column, computed).withColumns(new_columns).drop(temp_column)
    )


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition's rows, in order and as tuples, through ``transform``, which yields ``schema_ddl`` rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    var_width_indices = [
        i
        for i, field in enumerate(arrow_schema)
        if field.type in (pa.string(), pa.binary())
    ]

    def transform_in_chunks(rows: Iterator[tuple]) -> Iterator[list]:
        for chunk in chunked(
            transform(rows),
            lambda row: sum(len(row[i] or "") for i in var_width_indices),
        ):
            yield list(zip(*chunk))

    return map_to_columns(df, transform_in_chunks, schema_ddl)


def map_to_columns(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[list]],
    schema_ddl: str,
) -> DataFrame:
    """Like ``map_rows``, but ``transform`` yields columnar batches with one array per column."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for arrays in transform(
            row for batch in batches for row in _iter_rows(batch.columns)
        ):
            yield pa.record_batch(arrays, schema=arrow_schema)
        _release_memory()

    _add_library_to_worker_path(df.sparkSession)
    return df.mapInArrow(transform_partition, schema_ddl)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def _iter_rows(arrays: Sequence[pa.Array], batch_size: int = 256) -> Iterator[tuple]:
    for start in range(0, len(arrays[0]), batch_size):
        yield from zip(
            *(array.slice(start, batch_size).to_pylist() for array in arrays)
        )


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows)), schema=schema)


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library's root to the Python workers' ``PYTHONPATH``, in case it is not installed."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
