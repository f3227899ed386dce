import pytest


@pytest.fixture()
def documents(spark):
    """Builds a documents table of (doc_id, text) rows, or longer rows with all columns."""

    def build(rows):
        full = [(*r, "en", "web", len(r[1] or "")) if len(r) == 2 else r for r in rows]
        return spark.createDataFrame(full, "doc_id bigint, text string, lang string, source string, n_chars bigint")

    return build
