"""DataFrame utilities shared by the corpus operators."""

import ctypes
import platform
import string
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from quadrille.functions.expressions import quoted
from quadrille.llm.texts import Texts
from quadrille.plans.stages import materialize

RUN_BYTES = 1 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Kernel = Callable[..., Sequence[np.ndarray | pa.Array | list]]


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` cast to long, ``text`` cast to string, and any ``extra_cols``."""
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def ascii_lower(col_name: str) -> Column:
    """Lowercase A-Z in a column, leaving all other characters unchanged."""
    lowered = F.translate(col_name, string.ascii_uppercase, string.ascii_lowercase)
    # translate is slow, and most words have no uppercase letters, so skip it where possible.
    return F.when(F.col(col_name).rlike("[A-Z]"), lowered).otherwise(F.col(col_name))


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0


def with_struct_fields(frame: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing any with the same names.

    The struct goes through a generator so that downstream filters do not re-evaluate it.
    """
    fields = F.inline(F.array(struct_col))
    passthrough_cols = frame.drop(*frame.select(fields).columns).columns
    return frame.select(*map(quoted, passthrough_cols), fields)


def apply_text_kernel(
    kernel: Kernel, schema_ddl: str, *extra_cols: Column, run_bytes: int = RUN_BYTES
) -> Column:
    """Apply ``kernel`` to ``text`` in an Arrow UDF, returning a struct typed by ``schema_ddl``.

    ``kernel`` takes a chunk of whole texts plus their ``extra_cols`` and returns an array per field.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            text_array, *extra_arrays = batch.flatten()
            for texts in Texts.of(text_array).runs(run_bytes):
                results = kernel(
                    texts, *(array[: len(texts)] for array in extra_arrays)
                )
                extra_arrays = [array[len(texts) :] for array in extra_arrays]
                values = [
                    pa.array(value, field.type)
                    for value, field in zip(results, arrow_fields)
                ]
                yield pa.StructArray.from_arrays(values, fields=arrow_fields)
        release_memory()

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, schema)(
        F.struct(F.col("text").cast("string"), *extra_cols)
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    By default a batch can hold 64 MiB of text, and several copies of it live outside the JVM heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(7 * RUN_BYTES // 2))


def release_memory() -> None:
    """Release freed memory to the OS, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def checkpoint_and_free_shuffle(
    frame: DataFrame, max_partitions: int | None = None
) -> DataFrame:
    """Checkpoint ``frame`` and have Spark delete its upstream shuffle files immediately.

    They would otherwise fill executor disks until the next garbage collection. If the result is
    known to be small, pass ``max_partitions`` to coalesce the final stage.
    """
    conf = frame.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(
            frame.coalesce(max_partitions) if max_partitions else frame.select("*")
        )
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def settled(frame: DataFrame) -> Iterator[DataFrame]:
    """Yield the result of :func:`checkpoint_and_free_shuffle` and delete the checkpoint on exit."""
    checkpointed_df = checkpoint_and_free_shuffle(frame)
    try:
        yield checkpointed_df
    finally:
        spark = frame.sparkSession
        rdd = checkpointed_df._jdf.queryExecution().analyzed().rdd()
        path = spark._jvm.org.apache.hadoop.fs.Path(rdd.getCheckpointFile().get())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
