import tempfile

import pytest

from tessera.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]", "tessera-tests", shuffle_partitions=8,
        extra={"spark.driver.memory": "4g",
               "spark.checkpoint.dir": tempfile.mkdtemp(prefix="tessera-test-ckpt-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
