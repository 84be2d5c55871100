"""Fixtures for the shared Spark session and simulated executor loss."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from geopanel.session import build_session
from tests.support import simulate_executor_loss


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "3",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.buffer.pageSize": "1m",
            "spark.log.level": "ERROR",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the time zone, so the tests use one far from UTC.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    yield session
    session.stop()


@pytest.fixture
def losses(spark, monkeypatch):
    """Simulate executor loss immediately before and after every checkpoint."""
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_with_executor_loss(df):
        simulate_executor_loss(spark)
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_with_executor_loss)
