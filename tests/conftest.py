import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from payrank.session import get_session
from tests.support import datasets

DATASET_BUILDERS = {
    "awkward": datasets.awkward,
    "stretched": datasets.stretched,
    "two_kinds": datasets.two_kinds,
    "identical": datasets.identical,
    "empty": datasets.build,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "OFF",
    }
    session = get_session("local[8]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def dataset(tmp_path_factory):
    """Return a function that gets a dataset by name, either generated or from TEST_DATA_DIR."""

    @cache
    def get_dataset(name):
        if name in DATASET_BUILDERS:
            return DATASET_BUILDERS[name](tmp_path_factory.mktemp(name))
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
            )
        return datasets.Dataset(Path(os.environ["TEST_DATA_DIR"], name))

    return get_dataset


@pytest.fixture
def data(dataset):
    """Return the `awkward` edge-case dataset, unless overridden by the `datasets` marker."""
    return dataset("awkward")


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run a test on all its marked `datasets` concurrently, as small jobs leave most cores idle."""
    marker = pyfuncitem.get_closest_marker("datasets")
    if marker is None:
        return None
    test_func = pyfuncitem.obj
    fixtures = pyfuncitem.funcargs

    def run_on_dataset(name):
        kwargs = {key: fixtures[key] for key in inspect.signature(test_func).parameters}
        kwargs["data"] = fixtures["dataset"](name)
        if "tmp_path" in kwargs:
            kwargs["tmp_path"] /= name
            kwargs["tmp_path"].mkdir()
        try:
            test_func(**kwargs)
        except Exception as error:
            raise AssertionError(f"failed on the dataset {name}: {error}") from error

    with ThreadPoolExecutor(len(marker.args)) as pool:
        list(pool.map(run_on_dataset, marker.args))
    return True


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
