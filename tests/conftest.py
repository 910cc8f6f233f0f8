from __future__ import annotations

import os

import pytest

from readspark.session import build_session, overridden
from tests.labs import NO_OPTIMIZATION_SETTINGS, Lab
from tests.made_up_lab import SyntheticLab, write_tables

DATASET_NAMES = ("made_up", "sample", "empty", "shuffled")


def pytest_addoption(parser):
    parser.addoption(
        "--all-labs",
        action="store_true",
        help=f"check every query on each of {DATASET_NAMES}, not just the first",
    )


def pytest_generate_tests(metafunc):
    if "any_lab" in metafunc.fixturenames:
        names = (
            DATASET_NAMES
            if metafunc.config.getoption("--all-labs", False)
            else DATASET_NAMES[:1]
        )
        metafunc.parametrize("any_lab", names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "readspark tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def made_up(spark, tmp_path_factory) -> Lab:
    """A small synthetic dataset that covers edge cases."""
    tables_dir = write_tables(
        tmp_path_factory.mktemp("made_up"), SyntheticLab(seed=2).tables()
    )
    return Lab(spark, tables_dir, tmp_path_factory.mktemp("outputs"))


@pytest.fixture(scope="session")
def shuffled(spark, made_up, tmp_path_factory) -> Lab:
    """The synthetic dataset, with every table treated as too large to broadcast."""
    return Lab(
        spark,
        made_up.tables,
        tmp_path_factory.mktemp("outputs"),
        NO_OPTIMIZATION_SETTINGS,
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Lab:
    return Lab(
        spark,
        write_tables(tmp_path_factory.mktemp("empty"), {}),
        tmp_path_factory.mktemp("outputs"),
    )


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """The directory containing the realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sample(spark, sample_tables, tmp_path_factory) -> Lab:
    return Lab(spark, sample_tables, tmp_path_factory.mktemp("outputs"))


@pytest.fixture
def any_lab(request) -> Lab:
    """The parametrized dataset, with results precomputed for every query the selected tests compare."""
    dataset = request.getfixturevalue(request.param)
    test_params = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    dataset.run_ahead(
        dict.fromkeys(
            params["query"]
            for params in test_params
            if {"query", "any_lab"} <= set(params)
        )
    )
    return dataset


@pytest.fixture
def at_scale(spark):
    """Disable small-data optimizations so the session uses the code paths that scale to any input size."""
    with overridden(spark, NO_OPTIMIZATION_SETTINGS):
        yield spark
