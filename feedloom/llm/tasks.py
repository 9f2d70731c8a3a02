"""Helpers for running vectorized code on size-bounded Arrow batches inside Spark tasks."""

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedloom.llm.arrays import lengths_to_offsets, row_slices
from feedloom.llm.documents import valid_utf8_text

MAX_BATCH_BYTES = 2 * 1024 * 1024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

TextKernel = Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]]


def map_bounded_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` via `mapInArrow` to batches with at most `MAX_BATCH_BYTES` of `text`.

    A text over the limit is passed intact in a batch of its own. Spark buffers its Arrow batches off-heap on both the
    JVM and Python sides, so their size is lowered to just under 4 * `MAX_BATCH_BYTES` unless the session sets it.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, MAX_BATCH_BYTES * 15 // 4)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in row_slices(
                lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy()),
                MAX_BATCH_BYTES,
            ):
                yield batch[batch_slice]

    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from func(split_batches(batches))
        release_memory()

    return df.mapInArrow(run_and_release, schema)


def release_memory() -> None:
    """Return unused memory to the OS.

    Workers are reused across tasks and would otherwise retain their peak allocation or a discarded model's memory.
    """
    pa.default_memory_pool().release_unused()
    # NumPy allocates on the C heap, outside Arrow's pool. glibc only releases fragmented free space on malloc_trim.
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def release_executor_memory(spark: SparkSession) -> None:
    """Release executor memory retained from earlier jobs by running one short task per core.

    This is best effort, as a busy executor may not receive a task. The JVM retains its peak shuffle heap until a full
    GC, and an idle Python worker retains its last task's models until it runs another task. Both reduce the memory
    available to the next job's workers.
    """

    def release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        release_memory()

    num_cores = spark.sparkContext.defaultParallelism
    jvm_gc = F.java_method(F.lit("java.lang.System"), F.lit("gc")).alias("collected")
    spark.range(num_cores, numPartitions=num_cores).select(jvm_gc).mapInArrow(
        release, "collected string"
    ).collect()


def map_texts(
    docs: DataFrame,
    kernel: TextKernel,
    result_schema: str,
    passthrough_cols: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Apply `kernel` to batches of texts without a shuffle.

    Returns one row per document: `passthrough_cols` followed by the kernel's columns, as defined by `result_schema`.
    """
    schema = StructType(
        [*docs.select(*passthrough_cols).schema, *StructType.fromDDL(result_schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *passthrough_arrays, texts = batch.columns
            yield pa.record_batch(
                [*passthrough_arrays, *kernel(texts)], schema=arrow_schema
            )

    return map_bounded_batches(
        docs.select(*passthrough_cols, valid_utf8_text()), apply_kernel, schema
    )


def broadcast_with_code[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a value of bounded size, such as a model, using cloudpickle to include its class definition."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)
