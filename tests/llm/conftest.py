import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, host string, row int"

WORDS = [f"word{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}" for i in range(600)]


def passage(first, n):
    """Made-up text: n different words."""
    return " ".join(WORDS[(first + i) % len(WORDS)] for i in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows invented for tests: null, empty and very long texts, equal texts, a
    repeated row, a null id, and columns named like those that operators add."""
    texts = [None, "", "   \n\t", "one", passage(0, 80), passage(0, 80), passage(0, 79) + " Last", "é 漢字 " + passage(90, 60),
             "same words here\n" * 40, passage(7, 30_000), passage(200, 120).upper(), "x" * 5000]
    rows = [(i, t, "en" if i % 2 else None, None if i == 4 else f"src{i % 2}", None, "s", "h", i) for i, t in enumerate(texts)]
    rows += [rows[4], (None, passage(300, 70), None, None, 1, None, None, None)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
