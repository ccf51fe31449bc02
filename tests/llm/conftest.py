import pytest


@pytest.fixture(scope="module")
def texts(spark):
    """Makes a small document table; rows are (doc_id, text) with a clashing extra column."""
    def make(rows):
        full = [(i, t, "en", "web", None if t is None else len(t), "x") for i, t in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, spans string")
    return make
