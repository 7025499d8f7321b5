"""Tests for where intermediate results are stored and how often each step is evaluated."""

from unittest.mock import Mock

import pytest

from quadrille.functions.geometry import from_wkb
from quadrille.operators.filters import drop_empty_shapes
from quadrille.plans.stages import get_shared_folder, small_batches
from tests.support.results import get_executed_plan, rows
from tests.support.shapes import as_wkb


def mock_cluster_session(conf):
    context = Mock(master="yarn", getCheckpointDir=Mock(return_value=None))
    return Mock(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session({}))


def test_wkb_is_decoded_once_after_filter_pushdown(spark, tmp_path):
    records = [(1, as_wkb("POINT(1 1)")), (2, as_wkb("POINT(2 2)")), (3, None)]
    spark.createDataFrame(records, "id long, wkb binary").write.parquet(
        str(tmp_path / "t")
    )
    layer = spark.read.parquet(str(tmp_path / "t")).withColumn(
        "geometry", from_wkb("wkb")
    )
    filtered_df = drop_empty_shapes(layer).where("id > 1 AND geometry.bbox.xmin > 0")
    assert get_executed_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "GreaterThan(id,1)" in get_executed_plan(filtered_df)
    assert [row[0] for row in rows(filtered_df)] == [2]


@pytest.mark.parametrize("own", [None, "32m"])
def test_arrow_batch_size_is_restored_after_failure(spark, own):
    session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set("spark.quadrille.batch_bytes", 5000)
    if own:
        session.conf.set(conf_key, own)
    with pytest.raises(KeyError), small_batches(session):
        assert session.conf.get(conf_key) == "5000"
        raise KeyError
    assert session.conf.get(conf_key, None) == own
