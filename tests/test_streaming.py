"""Tests for the upsert table that backs the streaming feeds and for late data handling."""

import datetime

import pytest

from quadrille.plans.skew import skew_join
from quadrille.streaming import feeds
from quadrille.streaming.keyed_table import UpsertTable
from tests.support.results import assert_same_rows
from tests.support.shapes import create_layer, rectangle


def test_upsert_table_ignores_replayed_and_uncommitted_writes(spark, tmp_path):
    def create_batch(*rows):
        return spark.createDataFrame(rows, "key string, version int, value string")

    table = UpsertTable(
        str(tmp_path),
        create_batch().schema,
        ["key"],
        ["version"],
        batches_per_snapshot=2,
    )
    assert table.read(spark).isEmpty()
    table.upsert(create_batch(("a", 2, "new"), (None, 1, "keyless")), 0)
    for _ in range(2):
        table.upsert(create_batch(("a", 1, "late"), ("b", 1, "old")), 1)
    table.upsert(create_batch(("b", 3, "newest"), ("b", 2, "newer")), 2)
    (tmp_path / "snapshots" / "batch-3" / "_temporary").mkdir(parents=True)

    current_df = table.read(spark)
    assert_same_rows(
        current_df, [("a", 2, "new"), ("b", 3, "newest"), (None, 1, "keyless")]
    )
    assert not any("changes/batch-0" in path for path in current_df.inputFiles())


@pytest.mark.parametrize(("max_delay", "first_hour"), [(None, 2), ("1 day", 1)])
def test_late_visits_are_counted_unless_watermark_is_set(
    spark, tmp_path, max_delay, first_hour
):
    noon = datetime.datetime(2024, 3, 1, 12, tzinfo=datetime.UTC)
    next_week = noon + datetime.timedelta(days=7)
    schema = "x double, y double, who string, at timestamp"
    input_path = str(tmp_path / "inbox")
    park = create_layer(spark, [rectangle(0, 0, 2, 2)], "park")
    for batch in (
        [("a", noon), ("a", noon), ("b", next_week)],
        [("a", noon), ("c", noon)],
    ):
        visits = spark.createDataFrame([(1.0, 1.0, *visit) for visit in batch], schema)
        visits.write.mode("append").parquet(input_path)
        stream = spark.readStream.schema(schema).parquet(input_path)
        feed = feeds.hourly_visits(
            stream, park, "who", "at", str(tmp_path / "feed"), max_delay
        )
        table = feed.catch_up()
    assert_same_rows(table, [(0, noon, first_hour), (0, next_week, 1)])


def test_streaming_skew_join_spreads_hot_key_across_partitions(spark, tmp_path):
    spark.range(4000).selectExpr("1L AS key", "id").write.parquet(
        str(tmp_path / "inbox")
    )
    stream = spark.readStream.schema("key long, id long").parquet(
        str(tmp_path / "inbox")
    )
    joined = skew_join(stream, spark.range(3).toDF("key").hint("merge"), ["key"])
    partition_ids_df = joined.selectExpr("id", "spark_partition_id() AS task")
    output_df = feeds.upsert_stream(
        partition_ids_df, str(tmp_path / "feed"), ["id"], ["task"]
    ).catch_up()
    partition_sizes = [
        count for _, count in output_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 2000
