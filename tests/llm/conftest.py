import os

import pytest

WORDS = [f"w{i}" for i in range(4000)]


def passage(start, n, step=1):
    """Invented text of n different words."""
    return " ".join(WORDS[(start + i * step) % len(WORDS)] for i in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null, empty, short, long, copied, nearly copied and repeated rows."""
    base, shared = passage(0, 200), passage(1000, 60)
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "One two"), (4, base), (5, base), (6, base.upper() + " end"),
            (7, passage(300, 120) + "\n" + shared), (8, shared + "\n" + passage(500, 120, 3)),
            (9, passage(2000, 30000, 7)), (10, "x" * 3000), (11, "a b c d e f " * 40), (11, "a b c d e f " * 40),
            (12, "été  ▁ 梦\n\n<|endoftext|> it's 12kg")]
    return spark.createDataFrame([(i, t, None, i) for i, t in rows], "doc_id long, text string, source string, Content long")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
