"""Small document tables for the text operators."""

import pytest

DOCUMENT = "doc_id long, text string, source string, lang string, bucket string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from ``(doc_id, text)`` or ``(doc_id, text, source)`` with an extra column named like an internal one."""

    def make(*rows):
        full = [(*r, *(["s"] if len(r) == 2 else []), "en", "extra") for r in rows]
        return spark.createDataFrame(full, DOCUMENT)

    return make
