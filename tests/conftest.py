import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))


@pytest.fixture(scope="session")
def spark():
    from storelens.session import local_session

    session = local_session(cores="*", shuffle_partitions=8)
    # Tables written by jobs go to a fresh folder of this test run.
    session.conf.set("storelens.output.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def out_dir(spark):
    return spark.conf.get("storelens.output.dir")
