import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes a documents table from ``(doc_id, text[, lang[, source]])``."""
    def make(rows, extra: str = ""):
        full = [(row[0], row[1], row[2] if len(row) > 2 else "en", row[3] if len(row) > 3 else "a",
                 None if row[1] is None else len(row[1])) for row in rows]
        table = spark.createDataFrame(full, DOCUMENTS)
        for name in extra.split():  # columns that clash with names used inside the operators
            table = table.selectExpr("*", f"'x' as {name}")
        return table

    return make
