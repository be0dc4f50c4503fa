"""Test session: one local Spark session for the whole run, in UTC."""

from __future__ import annotations

import os
import sys
import tempfile
import time
from pathlib import Path

import pytest

os.environ["TZ"] = "UTC"
time.tzset()
ROOT = Path(__file__).resolve().parents[1]
sys.path.insert(0, str(ROOT))
sys.path.insert(0, str(Path(__file__).resolve().parent))

from strata.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="strata-tests-")
    session = local_session(cores=8, shuffle_partitions=8, app="strata-tests", checkpoint_dir=scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    p = data_root / "odd"
    if not p.exists():
        pytest.skip("no odd-rows copy of the tables")
    return str(p)


@pytest.fixture
def scratch_dir(spark) -> str:
    from strata.session import fresh_folder

    return fresh_folder(spark, "test")
