import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: nulls in any column, empty and long texts, repeats, and clashing columns."""
    rows = [
        (1, "The cat sat on the mat, and the dog lay in the sun.", "en", 1),
        (1, "The cat sat on the mat, and the dog lay in the sun.", "en", 1),
        (2, None, None, None),
        (3, "", "en", 2),
        (None, "a text without an id, on its own", "en", 3),
        (4, " \n\t ", "fr", 4),
        (5, "word " * 30_000, "en", 5),
        (6, "é́ <|endoftext|> 中文　x  y\x1c\x85z 😀", None, 6),
    ]
    names = "doc_id bigint, text string, score string, shard int"
    return spark.createDataFrame(rows, names)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
