import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, lang, source) rows."""
    def make(rows):
        full = [(*r, *("en", "src")[len(r) - 2:], None)[:5] if len(r) < 4 else (*r, None) for r in rows]
        return spark.createDataFrame(full, DOCS)
    return make


#: Texts that trip careless code: missing, empty, blank, one word, other scripts, very long.
ODD_TEXTS = [None, "", " \t\n ", "word", "two words", "こんにちは \U0001F600 café",
             "same same same same", "line\nline\n\nline\n", "long " * 30000]
