import pytest
from pyspark.sql import Row

from tests.conftest import data_root, odd, scratch, sf0001, sf001, spark


@pytest.fixture(scope="session")
def texts(spark):
    """Rows of doc_id and text, with columns whose names clash with results."""

    def make(rows):
        schema = "doc_id long, text string, count long, hash string, n_words string"
        return spark.createDataFrame([Row(i, t, 1, "x", "y") for i, t in rows], schema)

    return make
