"""A Parquet table that supports streaming upserts."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadrille.sources.files import locate, qualify_path


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that resolves each key to the row with the highest ``rank`` values.

    Each batch only appends its own rows under ``changes``, so its cost is independent of table
    size. Upserts are idempotent and order-independent from a reader's perspective. The full
    table is periodically written under ``snapshots``, and reads start from the latest snapshot.
    Nothing is deleted; folders older than the latest snapshot may be expired.
    """

    path: str
    schema: StructType
    keys: Sequence[str]
    rank: Sequence[str]
    batches_per_snapshot: int = 100

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. The signature is compatible with ``foreachBatch``."""
        self._append(df, "changes", batch_id)
        if (batch_id + 1) % self.batches_per_snapshot == 0:
            self._append(self.read(df.sparkSession), "snapshots", batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest snapshot merged with subsequent changes, deduplicated by key."""
        snapshot_id = max(self._finished(spark, "snapshots"), default=-1)
        paths = [
            self._folder("changes", k)
            for k in self._finished(spark, "changes", snapshot_id)
        ]
        if snapshot_id >= 0:
            paths.append(self._folder("snapshots", snapshot_id))
        top_ranked_row = F.max_by(
            F.struct(*self.schema.names), F.struct(*self.rank)
        ).alias("best")
        versions_df = spark.read.schema(self.schema).parquet(*paths)
        return versions_df.groupBy(*self.keys).agg(top_ranked_row).select("best.*")

    def _folder(self, subdir: str, batch_id: int) -> str:
        return f"{self.path}/{subdir}/batch-{batch_id}"

    def _append(self, df: DataFrame, subdir: str, batch_id: int) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.mode("append").parquet(self._folder(subdir, batch_id))

    def _finished(
        self, spark: SparkSession, subdir: str, after_id: int = -1
    ) -> list[int]:
        """Return the committed batch IDs under ``subdir`` that are greater than ``after_id``."""
        filesystem, parent = locate(qualify_path(spark, f"{self.path}/{subdir}"))
        entries = filesystem.get_file_info(
            fs.FileSelector(parent, allow_not_found=True)
        )
        matches = (
            re.fullmatch(r"batch-([0-9]+)", entry.base_name) for entry in entries
        )
        batch_ids = [
            int(match[1]) for match in matches if match and int(match[1]) > after_id
        ]
        markers = filesystem.get_file_info(
            [f"{parent}/batch-{k}/_SUCCESS" for k in batch_ids]
        )
        return [k for k, marker in zip(batch_ids, markers) if marker.is_file]
