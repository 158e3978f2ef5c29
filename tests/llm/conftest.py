import pytest

from riskloom.operators import spread


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Use three shuffle partitions to exercise partition boundaries while keeping the many small stages fast."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def as_if_large(monkeypatch):
    """Force every lookup to use the salted shuffle join intended for large tables."""
    monkeypatch.setattr(spread, "MAX_BROADCAST_CELLS", 0)
    monkeypatch.setattr(spread, "MIN_ROWS_PER_SALT", 2)
