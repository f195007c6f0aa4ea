import os
from pathlib import Path

import pytest

from tests.support import odd_tables, sessions
from tests.support.stops import FaultInjector


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return sessions.start(tmp_path_factory.mktemp("shared"))


@pytest.fixture
def strained(spark):
    """Return a session configured to treat even a few rows as a large, skewed table."""
    return sessions.create_stress_session(spark)


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return data directories by name: samples at two scale factors, synthetic edge cases and empty tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "sample": str(samples_dir / "sf0.01"),
        "large_sample": str(samples_dir / "sf0.1"),
        "odd": odd_tables.write(
            odd_tables.generate_tables(), tmp_path_factory.mktemp("odd")
        ),
        "empty": odd_tables.write({}, tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def at(tmp_path):
    """Return a function that builds a path under the test's temporary directory."""
    return lambda name: str(tmp_path / name)


@pytest.fixture(scope="module")
def stops():
    with pytest.MonkeyPatch.context() as monkeypatch:
        yield FaultInjector(monkeypatch)
