import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Build a documents table from {doc_id: text}."""

    def build(texts, lang="en"):
        rows = [(key, text, lang, "made up", len(text or "")) for key, text in texts.items()]
        return spark.createDataFrame(rows, SCHEMA)

    return build


@pytest.fixture()
def clashing(documents):
    """The same table with columns named like the ones that operators make for themselves."""

    def build(texts):
        frame = documents(texts)
        for name in ("score", "length", "piece", "start", "hash", "key", "count", "value", "id", "position"):
            frame = frame.withColumn(name, F.lit("clash"))
        return frame

    return build
