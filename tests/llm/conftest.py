import pytest

from holdfast.llm.tables import BROADCAST_LIMIT_SETTING


@pytest.fixture(scope="session")
def cluster_like(spark):
    """Return a session with lookup broadcasts disabled, so small tables use the same join strategies as large ones."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session
