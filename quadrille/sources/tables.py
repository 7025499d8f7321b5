"""All-or-nothing overwrites of Parquet and CSV tables, without deleting anything."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from quadrille.functions.expressions import quoted
from quadrille.sources.drafts import (
    SPARK_SCHEMA_KEY,
    StagedWrite,
    PendingCommit,
    current_parts_glob,
    publish_all,
    read_summary,
)
from quadrille.sources.files import qualify_path

_TABLE_KEY = b"quadrille.table"


def replace_table(
    rows: DataFrame,
    folder: str,
    kind: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite the table in ``folder`` with ``rows``, as 'parquet' or as 'csv' with a header.

    A failed write preserves the previous table and leaves no staged files. A folder that contains
    unrelated files is rejected.
    """
    with drafted_table(rows, folder, kind, partition_by) as pending_commit:
        publish_all([pending_commit])


@contextmanager
def drafted_table(
    rows: DataFrame,
    folder: str,
    kind: str = "parquet",
    partition_by: Sequence[str] = (),
) -> Iterator[PendingCommit]:
    """Stage ``rows`` in a hidden folder, which is discarded unless the ``with`` block commits it."""
    staged_write = StagedWrite(
        qualify_path(rows.sparkSession, folder), kind, nested=True
    )
    file_schema = rows.drop(*partition_by).schema.toNullable()
    table_json = json.dumps([kind, rows.schema.toNullable().jsonValue()])
    metadata = {SPARK_SCHEMA_KEY: file_schema.json(), _TABLE_KEY: table_json}
    summary = to_arrow_schema(file_schema).with_metadata(metadata)
    try:
        rows.write.save(
            staged_write.hidden, kind, partitionBy=list(partition_by), header=True
        )
        yield PendingCommit(
            staged_write, dict(enumerate(staged_write.files())), summary
        )
    finally:
        staged_write.discard()


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest table committed by :func:`replace_table`, with its original schema."""
    summary = read_summary(qualify_path(spark, folder))
    if summary is None or _TABLE_KEY not in (summary.metadata or {}):
        raise ValueError(f"{folder} holds no table that this library wrote")
    kind, schema_json = json.loads(summary.metadata[_TABLE_KEY])
    schema = StructType.fromJson(schema_json)
    options = {
        "pathGlobFilter": current_parts_glob(summary, kind),
        "header": True,
        "multiLine": True,
    }
    return spark.read.load(folder, kind, schema, **options).select(
        *map(quoted, schema.names)
    )
