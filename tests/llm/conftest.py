import pytest


@pytest.fixture(scope="session")
def corpus(spark):
    """Rows with nulls, an empty text, odd white space and a column that clashes with a result's name (made up for the tests)."""
    def make(texts):
        rows = [(i, t, "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, kept string")
    return make
