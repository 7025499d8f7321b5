"""Distributed lookups for keys whose cardinality is on the order of the corpus word count.

One Spark row per key would be many times larger than the text itself. Instead, documents are
partitioned into *blocks* of bounded size, and each block sends its distinct keys to the *buckets*
that own them as one compressed row, a *message*, per bucket. A key that appears in every document
therefore reaches its bucket once per block. Buckets reply with one record per key, in request
order.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.kernels.ragged import counts_to_offsets
from quadrille.llm.arrays import changes
from quadrille.llm.frames import checkpoint_and_free_shuffle
from quadrille.plans.skew import lookup_join
from quadrille.plans.stages import Batches, coalesce_batches

MESSAGE_SCHEMA = (
    "receiver long, sender long, records long, types string, payload binary"
)

_BLOCK_BYTES_KEY = "spark.quadrille.block_bytes"
_BATCH_BYTES = 1 << 20
_ROW_BYTES = 16
_BUFFER_FRACTION = 1 / 8
_COPIES_PER_RUN = 1 << 12

Columns = Sequence[np.ndarray]
Inbox = Iterator[tuple[int, Columns]]


def block_bytes(spark: SparkSession, corpus_bytes: int = 0) -> int:
    """Return the target block size in bytes. A task needs about 20 times as much memory.

    The size does not affect results. The exchange between blocks is all-to-all, so unless the
    session sets it, the size grows with the square root of the corpus size above about 80 GB.
    """
    return int(
        spark.conf.get(
            _BLOCK_BYTES_KEY, str(max(8 << 20, 30 * math.isqrt(corpus_bytes)))
        )
    )


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket, preserving sort order."""
    return (((hashes >> 32) * np.uint64(num_buckets)) >> 32).view(np.int64)


def pack_messages(
    sender: int, receivers: np.ndarray, columns: Columns
) -> pa.RecordBatch:
    """Serialize each run of records with the same receiver into one compressed message."""
    run_starts = np.flatnonzero(changes(receivers))
    run_lengths = np.diff(run_starts, append=len(receivers))
    codec = pa.Codec("zstd")
    payloads = [
        codec.compress(
            b"".join(column[start : start + size].tobytes() for column in columns), True
        )
        for start, size in zip(run_starts, run_lengths)
    ]
    types = "".join(column.dtype.char for column in columns)
    return pa.record_batch(
        {
            "receiver": receivers[run_starts].astype(np.int64),
            "sender": np.full(len(run_starts), sender),
            "records": run_lengths,
            "types": pa.repeat(types, len(run_starts)),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def unpack(parcel: dict) -> Columns:
    """Deserialize a message into its column arrays."""
    count, types = parcel["records"], parcel["types"]
    offsets = counts_to_offsets([count * np.dtype(code).itemsize for code in types])
    raw = pa.decompress(parcel["payload"], offsets[-1], "zstd", asbytes=True)
    return [
        np.frombuffer(raw, code, count, offset) for code, offset in zip(types, offsets)
    ]


def concat_records(parts: Iterable[Columns]) -> Columns:
    """Concatenate the records of several messages, column by column."""
    return [np.concatenate(column) for column in zip(*parts)]


def exchange_messages(
    messages: DataFrame, num_buckets: int, handler: Callable[[int, Inbox], Batches]
) -> DataFrame:
    """Shuffle messages to their buckets and stream them through ``handler`` in sender order."""

    def process_buckets(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        for bucket, bucket_rows in groupby(rows, itemgetter("receiver")):
            yield from handler(
                bucket, ((row["sender"], unpack(row)) for row in bucket_rows)
            )

    inboxes = _repartition_by_index(
        messages, "receiver", num_buckets
    ).sortWithinPartitions("receiver", "sender")
    return inboxes.mapInArrow(
        lambda batches: coalesce_batches(process_buckets(batches), _BATCH_BYTES),
        MESSAGE_SCHEMA,
    )


def reply_per_bucket(
    requests: DataFrame, num_buckets: int, reply_fn: Callable[..., Columns]
) -> DataFrame:
    """Build replies by calling ``reply_fn`` with all senders and request columns of each bucket."""

    def handle_bucket(bucket: int, inbox: Inbox) -> Batches:
        senders, *columns = concat_records(
            [np.full(len(part[0]), sender), *part] for sender, part in inbox
        )
        yield pack_messages(bucket, senders, reply_fn(senders, *columns))

    return exchange_messages(requests, num_buckets, handle_bucket)


@dataclass(frozen=True)
class Blocks:
    """Rows hash-partitioned by content into ``count`` blocks, so task retries see the same rows."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, df: DataFrame, size_in_bytes: int) -> "Blocks":
        """Partition ``df``, given its total size, into blocks up to about :func:`block_bytes`."""
        spark = df.sparkSession
        min_blocks = math.ceil(size_in_bytes / block_bytes(spark, size_in_bytes))
        num_blocks = max(min_blocks, spark.sparkContext.defaultParallelism)
        block_id = F.pmod(F.xxhash64(*df.columns), F.lit(num_blocks))
        return cls(
            _repartition_by_index(
                df.withColumn("block", block_id), "block", num_blocks
            ),
            num_blocks,
        )

    @classmethod
    def of_texts(cls, df: DataFrame) -> "Blocks":
        """Partition rows with a ``text`` column into blocks, adding a ``copies`` count to each row.

        Hash partitioning cannot separate identical rows. To avoid skew, a group of duplicates (a
        ``pile``) that would fill more than an eighth of a block is counted map-side and shuffled
        as a single row.
        """
        keyed = df.withColumn("pile", F.xxhash64(*df.columns))
        size = F.expr(f"coalesce(max(octet_length(text)), 0) + {_ROW_BYTES}L AS size")
        groups = keyed.groupBy("pile").agg(size, F.count("*").alias("copies"))
        is_skewed = F.expr("(copies - 1) * size") > _BUFFER_FRACTION * block_bytes(
            df.sparkSession
        )
        load = F.sum(
            F.when(is_skewed, 1).otherwise(F.col("copies")) * F.col("size")
        ).alias("load")
        loads = checkpoint_and_free_shuffle(
            groups.groupBy(F.when(is_skewed, F.col("pile")).alias("pile")).agg(load)
        )
        total_bytes, num_skewed = loads.selectExpr(
            "coalesce(sum(load), 0)", "count(pile)"
        ).first()

        single_copy = F.lit(1).cast("long").alias("copies")
        if not num_skewed:
            return cls.of(df.select("*", single_copy), total_bytes)
        joined = lookup_join(keyed, loads, ["pile"], "left")
        unskewed = joined.where("load IS NULL").select(*df.columns, single_copy)
        deduplicated = joined.where("load IS NOT NULL").groupBy(*df.columns).count()
        return cls.of(unskewed.union(deduplicated), total_bytes)

    def ask(
        self, request_fn: Callable[[pa.Table], tuple[np.ndarray, Columns]]
    ) -> DataFrame:
        """Build each block's requests. ``request_fn`` returns ascending bucket ids and columns."""

        def pack_requests(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
            return pa.table(pack_messages(key[0].as_py(), *request_fn(block)))

        return self.rows.groupBy("block").applyInArrow(pack_requests, MESSAGE_SCHEMA)

    def finish(
        self,
        replies: DataFrame,
        merge_fn: Callable[[pa.Table, Columns], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with the replies to its requests and apply ``merge_fn``."""

        def merge_replies(block: pa.Table, inbox: pa.Table) -> pa.Table:
            return merge_fn(
                block, concat_records(map(unpack, inbox.sort_by("sender").to_pylist()))
            )

        inboxes = _repartition_by_index(replies, "receiver", self.count).groupBy(
            "receiver"
        )
        return (
            self.rows.groupBy("block")
            .cogroup(inboxes)
            .applyInArrow(merge_replies, schema)
        )

    def unpile(self, results: DataFrame) -> DataFrame:
        """Repeat each row ``copies`` times, spreading large duplicate groups across tasks."""
        run_starts = F.explode(F.expr(f"sequence(0L, copies - 1, {_COPIES_PER_RUN})"))
        runs = results.withColumn("first", run_starts)
        copy_index = F.explode(
            F.expr(f"sequence(1L, least(copies - first, {_COPIES_PER_RUN}))")
        )
        exploded = runs.repartition(self.count, *runs.columns).withColumn(
            "copy", copy_index
        )
        return exploded.drop("copies", "first", "copy")


def _repartition_by_index(
    df: DataFrame, index_col: str, num_partitions: int
) -> DataFrame:
    """Repartition using ``index_col``, with values in ``[0, num_partitions)``, as partition id."""
    return df.withColumn(index_col, F.col(index_col).cast("int")).repartitionById(
        num_partitions, index_col
    )
