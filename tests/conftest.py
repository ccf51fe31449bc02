import os
import tempfile

import pytest

from trialframe.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]", shuffle_partitions=8, app="trialframe-tests", checkpoint_dir=tempfile.mkdtemp(prefix="run-")
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
