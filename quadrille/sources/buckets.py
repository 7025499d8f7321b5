"""Bucketed Parquet tables, which avoid a shuffle for joins and aggregations on the bucket keys.

The bucket spec is stored in the table directory. Spark catalog entries are only temporary.
"""

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from quadrille.functions.expressions import quoted, sql_string_literal
from quadrille.sources.drafts import (
    SPARK_SCHEMA_KEY,
    StagedWrite,
    current_parts_glob,
    read_summary,
)
from quadrille.sources.files import list_entries, qualify_path

_BUCKETS_KEY = b"quadrille.buckets"
_MAX_BUCKETS = "spark.sql.sources.bucketing.maxBuckets"


def write_buckets(
    df: DataFrame, table_path: str, keys: list[str], num_buckets: int
) -> None:
    """Write ``df`` as one sorted file per bucket, replacing any existing table at the path.

    The bucket count is capped at Spark's configured maximum.
    """
    num_buckets = min(num_buckets, int(df.sparkSession.conf.get(_MAX_BUCKETS)))
    staged_write = StagedWrite(qualify_path(df.sparkSession, table_path))
    table_name = f"draft_{staged_write.run}"
    schema = df.schema.toNullable()
    try:
        writer = (
            df.repartition(num_buckets, *keys)
            .write.bucketBy(num_buckets, keys)
            .sortBy(keys)
        )
        writer.saveAsTable(
            table_name, "parquet", path=staged_write.hidden, maxRecordsPerFile=0
        )
        file_names = [
            path.rpartition("/")[2] for path, *_ in list_entries(staged_write.hidden)
        ]
        parts = {int(re.search(r"_([0-9]+)\.", name)[1]): name for name in file_names}
        metadata = {
            _BUCKETS_KEY: json.dumps([keys, num_buckets]),
            SPARK_SCHEMA_KEY: schema.json(),
        }
        staged_write.publish(parts, to_arrow_schema(schema).with_metadata(metadata))
    finally:
        df.sparkSession.sql(f"DROP TABLE IF EXISTS {table_name}")
        staged_write.discard()


def read_buckets(spark: SparkSession, table_path: str) -> DataFrame:
    """Read a table written by :func:`write_buckets`, exposing its bucketing to Spark's planner."""
    location = qualify_path(spark, table_path)
    table_name = f"buckets_{uuid.uuid4().hex}"
    summary = read_summary(location)
    if summary is None or _BUCKETS_KEY not in summary.metadata:
        raise ValueError(f"{table_path} holds no table in buckets")
    keys, num_buckets = json.loads(summary.metadata[_BUCKETS_KEY])
    schema = StructType.fromJson(json.loads(summary.metadata[SPARK_SCHEMA_KEY]))
    spark.sql(f"""CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet
            OPTIONS (pathGlobFilter {sql_string_literal(current_parts_glob(summary))})
            CLUSTERED BY ({", ".join(map(quoted, keys))}) INTO {num_buckets} BUCKETS
            LOCATION {sql_string_literal(location)}""")
    # Adding metadata makes each key a new attribute. While the keys keep their table qualifiers,
    # Spark does not recognize that a union of two such tables is still bucketed.
    for key in keys:
        schema[key].metadata["buckets"] = num_buckets
    columns = [F.col(quoted(f.name)).alias(f.name, metadata=f.metadata) for f in schema]
    try:
        return spark.table(table_name).select(columns)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
