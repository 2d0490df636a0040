"""Helpers for running Python in Spark tasks on Arrow chunks bounded by bytes, not row count."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.session import register_pickle_by_value

CHUNK_BYTES = 1 << 20


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def iter_chunks(
    data: pa.Array | pa.RecordBatch, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized row gets its own slice."""
    if len(data) > 1 and data.nbytes > max_bytes:
        yield from iter_chunks(data[: len(data) // 2], max_bytes)
        yield from iter_chunks(data[len(data) // 2 :], max_bytes)
    elif len(data):
        yield data


def chunked_udf(
    transform_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that builds a transform once per task and applies it to each chunk."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for array in arrays:
            transform = transform or transform_factory()
            yield from map(transform, iter_chunks(array, chunk_bytes))
            pa.default_memory_pool().release_unused()

    register_pickle_by_value()
    return arrow_udf(apply, return_type)


def map_chunks(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk to zero or more batches, each a sequence of columns matching ``schema``."""
    pa_schema = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch, chunk_bytes):
                for columns in transform(chunk):
                    yield _to_record_batch(columns, pa_schema)

    register_pickle_by_value()
    return df.mapInArrow(apply, schema)


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``transform`` as tuples, preserving their order."""
    pa_schema = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in iter_chunks(batch)
            for row in iter_tuples(chunk)
        )
        buffer, buffer_size = [], 0
        for row in transform(rows):
            buffer.append(row)
            buffer_size += sum(
                len(value) if isinstance(value, bytes | str) else 64 for value in row
            )
            if buffer_size >= CHUNK_BYTES:
                yield _to_record_batch(list(zip(*buffer)), pa_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield _to_record_batch(list(zip(*buffer)), pa_schema)

    register_pickle_by_value()
    return df.mapInArrow(apply, schema)


def iter_tuples(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
