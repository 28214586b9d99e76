import pytest

from starmart.llm.tables import share_package


@pytest.fixture(autouse=True)
def package_on_workers(spark):
    share_package(spark)


@pytest.fixture
def texts(spark):
    """A documents table of the given (doc_id, text), with a column more than needed."""
    def make(*rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, word string")
    return make
