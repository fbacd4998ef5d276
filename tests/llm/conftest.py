import pytest

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Builds a documents table from (doc_id, text, source) rows."""

    def build(rows):
        full = [(i, text, "en", source, len(text or "")) for i, text, source in rows]
        return spark.createDataFrame(full, DOCUMENT_COLUMNS)

    return build


def odd_texts(text: str) -> list[tuple]:
    """Made-up rows: nulls, empty and very long texts, repeated ids and repeated rows."""
    return [
        (1, text, "a"),
        (1, text, "a"),
        (1, "another text under the same id", "b"),
        (2, None, "a"),
        (3, "", None),
        (4, " \t\n ", "b"),
        (None, text, None),
        (None, None, None),
        (5, "word " * 30_000, "a"),
        (6, "x" * 100_000, "b"),
        (7, "É ß 漢字 \U0001f600 \x00 end", "c"),
    ]
