import os
import tempfile

import pytest

from ledgerlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[*]", app_name="ledgerlens-tests", shuffle_partitions=8,
                            extra_conf={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                                        "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()
