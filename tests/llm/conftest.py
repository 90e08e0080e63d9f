import pytest

#: Rows made up for the tests: nulls, empty and blank texts, repeated rows, one id with two texts,
#: markup symbols, other scripts, and a column named like one that operators add.
ODD = [
    (1, None, "en"), (2, "", None), (3, " \t\n ", "en"), (4, "one", "de"), (4, "one", "de"), (4, "another text", "de"),
    (None, "no id here", "en"), (5, "a passage of many words that stands here and in others too, word for word, to the end", "en"),
    (6, "before it, a passage of many words that stands here and in others too, word for word, to the end. After", "en"),
    (7, "don't  stop\n\nIt's 12.5%<|endoftext|> 　漢字 é\x1c🙂 x", "fr"), (8, "la " * 3000, "fr"),
]


@pytest.fixture(scope="session")
def odd(spark):
    rows = [(i, t, lang, None if t is None else len(t), "own") for i, t, lang in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, n_words string")


@pytest.fixture(scope="session")
def empty(odd):
    return odd.limit(0)
