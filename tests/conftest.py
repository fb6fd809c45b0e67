import os
from pathlib import Path

import pytest

from tests.awkward_data import EdgeCaseTables
from tests.support import land
from tickspark.schemas import TABLE_SCHEMAS
from tickspark.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use an unusual time zone to catch code that depends on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    tables = EdgeCaseTables(seed=1)
    return land(
        tmp_path_factory.mktemp("awkward"),
        **{name: getattr(tables, name)() for name in TABLE_SCHEMAS}
    )
