import os
import uuid
from pathlib import Path

import pytest

from eodlake.session import build_session
from eodlake.sources.bronze import Bronze
from eodlake.sources.silver import Silver
from tests.odd_lake import write_lake

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a large, fractional-hour UTC offset to expose any dependence on the session time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "eodlake-tests",
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.codegen.cache.maxEntries": "5000",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_lake():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_lake(tmp_path_factory):
    return write_lake(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="session")
def empty_lake(tmp_path_factory):
    return write_lake(tmp_path_factory.mktemp("empty"), seed=1, empty=True)


@pytest.fixture(params=["sample_lake", "odd_lake", "empty_lake"])
def lake(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def bronze(spark, tmp_path):
    return Bronze(spark, str(tmp_path / "lake"))


@pytest.fixture
def silver(spark, tmp_path):
    return Silver(spark, str(tmp_path / "lake"))


@pytest.fixture
def new_table(spark, tmp_path):
    def make_table(table_cls):
        name = f"t_{uuid.uuid4().hex}"
        return table_cls(spark, f"default.{name}", str(tmp_path / f"team's {name}"))

    return make_table


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    """Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )
