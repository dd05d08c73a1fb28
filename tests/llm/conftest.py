import pytest
from pyspark.sql import types as T

DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
    # Extra columns named like results must do no harm.
    T.StructField("hits", T.StringType()), T.StructField("score", T.StringType()), T.StructField("copies", T.StringType())])


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(*texts, source="web"):
        rows = [(i, t, "en", source, len(t or ""), "x", "y", "z") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCS)
    return make


def letters(seed, count, size=6):
    """Made-up words, different for each seed."""
    state, found = seed * 7919 + 17, []
    for _ in range(count):
        word = ""
        for _ in range(size):
            state = (state * 1103515245 + 12345) % 2147483648
            word += chr(97 + state // 65536 % 26)
        found.append(word)
    return found


@pytest.fixture(scope="session")
def words():
    return letters
