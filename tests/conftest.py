import os
from pathlib import Path

import pytest

from quadrille.session import session_builder

pytest.register_assert_rewrite("tests.support")

# Thresholds low enough for a few hundred rows to exercise the terabyte-scale code paths.
TIGHT_LIMITS = {
    "broadcast_bytes": 0,
    "cell_bytes": 20_000,
    "task_rows": 40,
    "task_pairs": 400,
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="folder under TEST_DATA_DIR for job tests"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        # Retry failed tasks once to mimic cluster behaviour.
        .master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        # A time zone with a fractional-hour UTC offset exposes any use of local time.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folder(request) -> str:
    """Return the directory containing the Parquet test tables."""
    return str(Path(os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")))


@pytest.fixture
def set_limits(spark):
    """Yield a function that sets session size limits for the duration of the test."""
    overridden_names = set()

    def apply_limits(**limits):
        for name, value in limits.items():
            overridden_names.add(name)
            spark.conf.set(f"spark.quadrille.{name}", value)

    yield apply_limits
    for name in overridden_names:
        spark.conf.unset(f"spark.quadrille.{name}")


@pytest.fixture(params=["roomy", "tight"])
def any_limits(request, set_limits):
    """Run a test once with the default limits and once with ``TIGHT_LIMITS``."""
    if request.param == "tight":
        set_limits(**TIGHT_LIMITS)
