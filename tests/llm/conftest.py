import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Frames of made-up documents with extra columns whose names clash with internal ones."""
    def make(texts, first=0):
        rows = [(first + i, t, "en", "s", 0, i) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, row bigint")
    return make
