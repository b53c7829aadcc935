import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars int"


@pytest.fixture
def data_dir(spark, tmp_path):
    """Writes tables of (rows, schema) into a new folder and returns its path."""

    def write(**tables):
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


@pytest.fixture
def documents():
    """Rows of `documents` for texts, numbered from 0."""

    def rows(texts, source="s"):
        return [(i, text, "en", source, len(text or "")) for i, text in enumerate(texts)], DOCUMENTS

    return rows
