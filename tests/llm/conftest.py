"""Small tables for the training-data operators; all texts are made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text, lang, source) rows."""
    def build(rows):
        full = [(i, t, lang, source, None if t is None else len(t)) for i, t, lang, source in rows]
        return spark.createDataFrame(full, SCHEMA)
    return build


@pytest.fixture()
def folder(tmp_path):
    """Write tables to a folder as a data set and return its path."""
    def write(**tables):
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write
