"""Tests for the command-line interface."""

import pytest

from quadrille.cli import available_jobs, main
from tests.support.results import assert_same_rows
from tests.support.shapefiles import dbf_file, shp_file, shp_record, write_folder
from tests.support.shapes import rectangle


@pytest.fixture
def lake_files(spark, tmp_path):
    """Write shapefiles for a lake and three points (two inside it) and return their CLI options."""
    layers = {
        "areawater": [shp_record(5, rectangle(0, 0, 4, 4).paths)],
        "pointlm": [shp_record(1, [[point]]) for point in ((1, 1), (2, 2), (4.5, 1))],
    }
    for name, records in layers.items():
        files = {"shp": shp_file(records), "dbf": dbf_file([], [[]] * len(records))}
        write_folder(tmp_path, [{"base_path": f"{name}/part", **files}])
    return [f"--file={name}={tmp_path / name}" for name in layers]


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(available_jobs())
    assert "heat_map" in available_jobs() and all(line.endswith(".") for line in lines)


def test_numbered_joins_on_shapefile_folders(lake_files, capsys):
    main(["joins", "8", "10", *lake_files])
    main(["joins", "8", "--grouped", *lake_files])
    assert capsys.readouterr().out.split() == ["8,2", "10,3", "8,1"]


def test_custom_sql_over_named_views(lake_files, capsys):
    views = "--view=w=areawater", "--view=p=pointlm", "--pairs=afloat=w,contains,p"
    main(["sql", "SELECT 1 FROM afloat", *views, *lake_files])
    assert capsys.readouterr().out == "2\n"


def test_run_saves_job_result(spark, tmp_path):
    (tmp_path / "in.csv").write_text("mill,1,2\n")
    output_path = str(tmp_path / "out")
    main(
        [
            "run",
            "csv_points",
            f"--file=points={tmp_path}/in.csv",
            "--offset=1",
            "--save",
            output_path,
        ]
    )
    assert_same_rows(spark.read.parquet(output_path), [(0, True, 1, 2)])


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("joins 1 15 --tables=nowhere", "from 1 to 14"),
        ("joins 13 --grouped --tables=nowhere", "from 1 to 12"),
        ("run centroids --tables=nowhere --output=x", "takes no --output"),
        ("run heat_map --file=nowhere", "NAME=VALUE"),
    ],
)
def test_rejects_invalid_arguments_before_reading_input(command, complaint, capsys):
    with pytest.raises(SystemExit):
        main(command.split())
    assert complaint in capsys.readouterr().err
