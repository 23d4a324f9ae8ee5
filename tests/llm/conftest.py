import pyarrow as pa
import pytest


@pytest.fixture(scope="session", autouse=True)
def started_arrow():
    """Warm up Arrow so that its lazy pandas import does not count against a test's deadline."""
    pa.array(["first"])
