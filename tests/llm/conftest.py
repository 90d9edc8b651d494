"""Small document tables with the odd rows that every operator has to take."""

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, removed string, q string"


@pytest.fixture
def docs_of(spark):
    """Documents from (doc_id, text) pairs, with extra columns whose names clash with internal ones."""
    def make(*rows):
        return spark.createDataFrame([(k, t, "en", None, len(t or ""), "own", "own") for k, t in rows], DOCS)
    return make


@pytest.fixture
def shared_texts():
    """Texts (made up for the tests) with copies, near copies, shared passages, empty and null ones."""
    words = [f"w{i * 7919 % 1009}" for i in range(4000)]
    passage = " ".join(words[:60])
    long = " ".join(words) + "."
    return [
        (1, passage + ". Then the first own ending follows here."),
        (2, "Another beginning of a text. " + passage + ". Second ending."),
        (3, passage + ". Then the first own ending follows here."),
        (4, None), (5, ""), (6, " \n\t "), (7, "short text"), (8, "short text"),
        (9, long), (10, long.replace("w7 ", "w8 ", 1)), (11, "é" * 80), (12, "x" + "é" * 70),
        (None, passage), (13, passage), (13, passage),
    ]
