import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from (doc_id, text) pairs or full rows."""
    def make(rows):
        rows = [tuple(r) + (None, None, None)[len(r) - 2:] if len(r) < 5 else tuple(r) for r in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return make
