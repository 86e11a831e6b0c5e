import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """A small table with NULLs, blank, long and repeated texts, and columns named like the operators' own."""
    long = " ".join(f"word{i % 997}" for i in range(30_000))
    rows = [
        (1, "The quick brown fox jumps over the lazy dog near the river bank today", "a"),
        (2, "The quick brown fox jumps over the lazy dog near the river bank today", "a"),
        (3, None, "b"),
        (4, "", None),
        (5, " \n\t ", "b"),
        (6, long, "a"),
        (6, long, "a"),
        (7, "one", "c"),
        (8, "día único, straße 日本語 😀 ﬁn", None),
        (None, "a row without an id", "a"),
        (9, None, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return docs.selectExpr("*", "1 as score", "'x' as node", "2 as size", "'y' as bucket", "3L as key", "'z' as host")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
