"""Apply Python functions to Arrow batches in slices bounded by byte size rather than row count."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

_SLICE_BYTES = 1 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at just under four slices, unless the session already sets a limit.

    By default, a batch of text takes tens of megabytes of off-heap memory in both the JVM and Python. This setting only
    affects memory usage. Call this from entry points, never from operators.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(int(3.5 * _SLICE_BYTES)))


def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices of at most 1 MB. An oversized row is yielded as its own slice."""
    if batch.num_rows > 1 and batch.nbytes > _SLICE_BYTES:
        yield from split_batch(batch.slice(0, batch.num_rows // 2))
        yield from split_batch(batch.slice(batch.num_rows // 2))
    elif batch.num_rows:
        yield batch


def map_last_column(
    df: DataFrame, func: Callable[[pa.Array], Sequence], output_ddl: str
) -> DataFrame:
    """Replace the last column with the columns in `output_ddl`. `func` maps it to one sequence per output column."""
    output_fields = StructType.fromDDL(output_ddl).fields
    schema = StructType(df.schema.fields[:-1] + output_fields).toNullable()
    names = schema.names
    arrow_types = [to_arrow_type(field.dataType) for field in output_fields]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in split_batch(batch):
                *passthrough, source = batch_slice.columns
                outputs = [
                    pa.array(values, dtype)
                    for values, dtype in zip(func(source), arrow_types, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(passthrough + outputs, names)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_batches, schema)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the `len(texts) + 1` offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
