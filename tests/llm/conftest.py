import pytest
from pyspark.sql import functions as F


@pytest.fixture
def make_docs(spark):
    """Documents from texts, with ids from 0 and columns named like results."""

    def make(texts, langs=None):
        rows = [(i, t, (langs or ["en"] * len(texts))[i], "src0", len(t or "")) for i, t in enumerate(texts)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
        return docs.withColumns({"score": F.lit("own"), "found": F.lit(1), "document": F.lit(2)})

    return make
