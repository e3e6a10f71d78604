import pytest

from quaylake.llm.tables import ship_package


@pytest.fixture(autouse=True)
def shipped(spark):
    """Workers know the package however the tests were started."""
    ship_package(spark.sparkContext.applicationId)


@pytest.fixture
def docs(spark):
    """A maker of small document tables from texts or (id, text) pairs, with a clashing extra column."""

    def make(rows):
        pairs = [row if isinstance(row, tuple) else (place, row) for place, row in enumerate(rows)]
        return spark.createDataFrame([(*pair, "x") for pair in pairs], "doc_id long, text string, key string")

    return make
