import pytest


@pytest.fixture(scope="session")
def corpus(shop_data):
    """Return the sample data folder, which also holds documents, embeddings, pages and labels."""
    return shop_data


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that small tables span several tasks, as large ones do."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
