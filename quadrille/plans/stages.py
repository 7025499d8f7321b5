"""Utilities for controlling when and how often Spark evaluates a transformation."""

import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from quadrille.functions.expressions import quoted
from quadrille.plans.limits import Limits

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_WAREHOUSE_SETTING = "spark.sql.warehouse.dir"

Batches = Iterator[pa.RecordBatch]

log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``, which all executors reach.

    Only a local session may leave that setting out; it then uses Spark's own scratch folder,
    which Spark removes when the application ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(_CHECKPOINT_SETTING, None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(
            checkpoint_dir or f"{SparkFiles.getRootDirectory()}/checkpoints"
        )
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique shared path ending in ``name`` for this run's temporary files."""
    return f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex[:12]}/{name}"


def new_warehouse_path(spark: SparkSession, name: str) -> str:
    """Return a unique warehouse path ending in ``name`` for results with no output path."""
    path = (
        f"{spark.conf.get(_WAREHOUSE_SETTING)}/results/{uuid.uuid4().hex[:12]}/{name}"
    )
    log.info("writing %s", path)
    return path


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batch size for actions in the block, then restore the session's setting.

    Spark's default batch size suits narrow rows. Files and geometries expand to many times their
    size when decoded, and each of an executor's Python workers incurs that memory cost.
    """
    previous_limit = spark.conf.get(_BATCH_SETTING, None)
    spark.conf.set(_BATCH_SETTING, Limits.of(spark).batch_bytes)
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(_BATCH_SETTING)
        else:
            spark.conf.set(_BATCH_SETTING, previous_limit)


@contextmanager
def scratch_table(
    frame: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Yield a Parquet-backed copy of ``frame`` in a shared directory that is deleted on exit."""
    spark = frame.sparkSession
    path = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    frame.write.parquet(path, partitionBy=list(partition_by))
    try:
        yield spark.read.schema(frame.schema).parquet(path)
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def evaluate_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that downstream filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projected expression into each of
    the filter's terms. Using a generator blocks this predicate pushdown.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_columns = [
        quoted(name) for name in frame.columns if name not in columns
    ]
    return frame.select(*passthrough_columns, F.inline(F.array(values)))


def ensure_parallelism(scan: DataFrame) -> DataFrame:
    """Repartition a scan by its first column if it would leave at least half the cores idle."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    if scan.isStreaming or 2 * scan.rdd.getNumPartitions() > num_cores:
        return scan
    return scan.repartition(num_cores, quoted(scan.columns[0]))


def coalesce_batches[Joined](
    batches: Iterable[pa.RecordBatch],
    target_bytes: int,
    combine: Callable[[list[pa.RecordBatch]], Joined] = pa.concat_batches,
) -> Iterator[Joined]:
    """Combine consecutive batches within a task into chunks of roughly ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield combine(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield combine(buffer)


def local_table(spark: SparkSession, rows: Iterable[tuple], columns: str) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python worker."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
