"""Tests for overwriting output tables when a job is rerun."""

from pathlib import Path

import pytest

from quadrille.sources import drafts
from quadrille.sources.tables import drafted_table, read_table, replace_table
from tests.support.results import assert_same_rows

parametrize_table_formats = pytest.mark.parametrize(
    ("kind", "partition_by"), [("parquet", ["part"]), ("csv", [])]
)


def numbers(spark, count):
    return spark.range(count, numPartitions=2).selectExpr("int(id % 2) AS part", "id")


def list_files_recursively(directory: Path) -> set[Path]:
    return {path for path in directory.rglob("*") if path.is_file()}


@parametrize_table_formats
def test_overwrite_with_fewer_rows_leaves_no_stale_data(
    spark, tmp_path, kind, partition_by
):
    for count in (40, 2, 0):
        df = spark.range(count, numPartitions=4).selectExpr("id", "int(id % 3) AS part")
        replace_table(df, str(tmp_path), kind, partition_by)
        assert_same_rows(
            spark.read.load(str(tmp_path), kind, df.schema, header=True), df
        )
    assert not any(tmp_path.glob("_draft*"))


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        replace_table(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


@parametrize_table_formats
def test_round_trip_preserves_schema_and_rows(spark, tmp_path, kind, partition_by):
    for count in (4, 0):
        df = numbers(spark, count).selectExpr(
            "*", r"IF(id > 0, 'a,\n\"b', NULL) AS `a.note`"
        )
        replace_table(df, str(tmp_path), kind, partition_by)
        assert (loaded_df := read_table(spark, str(tmp_path))).dtypes == df.dtypes
        assert_same_rows(loaded_df, df)


@parametrize_table_formats
def test_overwrite_is_atomic_for_readers(
    spark, tmp_path, monkeypatch, kind, partition_by
):
    def move_and_record_counts(move, parts):
        for part in parts:
            move(part)
            observed_counts.append(read_table(spark, str(tmp_path)).count())

    observed_counts = []
    num_parts = 4 if partition_by else 2
    replace_table(numbers(spark, 10), str(tmp_path), kind, partition_by)
    previous_contents = sorted(part.read_bytes() for part in tmp_path.rglob("part-*"))
    monkeypatch.setattr(drafts, "_for_each", move_and_record_counts)
    replace_table(numbers(spark, 33), str(tmp_path), kind, partition_by)
    assert observed_counts == [10] * num_parts + [33] * num_parts
    assert (
        sorted(part.read_bytes() for part in (tmp_path / "_replaced").rglob("part-*"))
        == previous_contents
    )


def test_failed_write_preserves_existing_table_and_removes_staged_files(
    spark, tmp_path
):
    replace_table(numbers(spark, 3), str(tmp_path))
    paths_before = sorted(tmp_path.rglob("*"))
    failing_df = numbers(spark, 9).where(
        "assert_true(id < 8, 'staged failure') IS NULL"
    )
    with pytest.raises(Exception, match="staged failure"):
        replace_table(failing_df, str(tmp_path))
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_publish_all_rolls_back_earlier_tables_on_failure(spark, tmp_path, monkeypatch):
    def fail_on_last_table(location, summary, write=drafts._write_summary):
        if location.endswith("last"):
            raise OSError("staged failure")
        write(location, summary)

    owned_path, external_path, last_path = (
        str(tmp_path / name) for name in ("ours", "foreign", "last")
    )
    for path in (owned_path, last_path):
        replace_table(numbers(spark, 3), path)
    Path(external_path).mkdir()
    Path(external_path, "part-00000.csv").write_text("part,id\n0,0\n")
    files_before = list_files_recursively(tmp_path)
    new_df = numbers(spark, 9)
    monkeypatch.setattr(drafts, "_write_summary", fail_on_last_table)
    with (
        drafted_table(new_df, owned_path) as first,
        drafted_table(new_df, external_path, "csv") as second,
        drafted_table(new_df, last_path) as third,
        pytest.raises(OSError, match="staged failure"),
    ):
        drafts.publish_all([first, second, third])
    assert list_files_recursively(tmp_path) == files_before
    assert [read_table(spark, path).count() for path in (owned_path, last_path)] == [
        3,
        3,
    ]
