"""Small document tables with the rows that break careless operators. All texts are made up for the tests."""

import random

import pytest

from trafficlens.llm.workers import share_code

# Column names that the operators use themselves, to show that other columns do not disturb them.
CLASHING = ["row", "text_key", "bucket", "words", "kept", "n_words", "part", "_words", "node", "_rejected", "_dropped", "_hit", "rejected", "dropped", "hit"]


@pytest.fixture(scope="session")
def documents(spark):
    """documents(texts): a table with doc_id 0.., the columns of a corpus and clashing extra ones."""
    share_code(spark)

    def build(texts, ids=None):
        schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)
        ids = list(range(len(texts))) if ids is None else ids
        rows = [(i, t, "en" if i else None, "s", len(t or ""), *CLASHING) for i, t in zip(ids, texts)]
        return spark.createDataFrame(rows, schema).repartition(3)

    return build


@pytest.fixture(scope="session")
def prose():
    """prose(n, seed): n invented words."""

    def write(n, seed, vocabulary=5000):
        draw = random.Random(seed)
        return " ".join(f"w{draw.randrange(vocabulary):x}ord" for _ in range(n))

    return write


@pytest.fixture(scope="session")
def odd_texts(prose):
    """Null, empty, blank, one word, odd white space, other scripts, a very long text and repeated rows."""
    return [None, "", " \t\n ", "word", "a\x0bb\x1cc d\r\ne", "Ünïcode ΣΑΣ İx 漢字 é 🙂 <|endoftext|>", prose(40_000, 1), "same text here", "same text here"]
