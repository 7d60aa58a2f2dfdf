"""Run NumPy functions over a DataFrame in slices of bounded size.

A kernel takes a slice and returns its output columns as NumPy or Arrow arrays, in schema order.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketmill.llm.ragged import Ragged, lengths_to_offsets

Columns = Sequence[np.ndarray | pa.Array | list]

# Kernels use tens of bytes of memory per byte of text; slices this small mostly fit in the CPU cache.
SLICE_BYTES = 1 << 19


class _PickleByValue:
    """Wrapper that unpickles as its value. Broadcasts use plain pickle, which serializes classes only by reference."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size to the executors. Each worker reuses one copy across its tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def iter_bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose sizes total at most `max_size`. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, Ragged]]:
    """Yield (row slice, text bytes) pairs with about `slice_bytes` bytes of text each."""
    for row_slice in iter_bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes
    ):
        yield row_slice, Ragged.of_bytes(texts[row_slice])


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def make_text_udf(
    kernel: Callable[..., Columns], schema: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF mapping text and any extra columns to a struct. The kernel must return one row per text."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(text_column: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(
                kernel(texts, *(column[row_slice] for column in extra_columns)),
                arrow_schema,
            )
            for row_slice, texts in iter_text_slices(text_column, slice_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return F.arrow_udf(run, spark_schema).asNondeterministic()


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition's Arrow record batches through a generator kernel."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in kernel(batches)
        ),
        spark_schema,
    )


def map_texts(
    df: DataFrame,
    kernel: Callable[[Ragged, pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a kernel to each slice of a DataFrame with a `text` column. The kernel may return any number of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"], slice_bytes):
                yield kernel(texts, batch[row_slice])

    return map_partitions(df, run, schema)


def map_groups(
    df: DataFrame, key: str, kernel: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Repartition by an integer key and apply the kernel to batches of complete groups, sorted by key.

    Small groups are batched into one kernel call. The caller must bound the size of each group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, buffered_key = [], None
        for batch in batches:
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (buffer and buffered_key != keys[-1]):
                yield kernel(pa.concat_batches([*buffer, batch[:last_group_start]]))
                buffer = []
            buffer.append(batch[last_group_start:])
            buffered_key = keys[-1]
        if buffer:
            yield kernel(pa.concat_batches(buffer))

    return map_partitions(df.repartition(key).sortWithinPartitions(key), run, schema)
