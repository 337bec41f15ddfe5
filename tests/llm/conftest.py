import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n long, count long, hashes string, root long"


@pytest.fixture(scope="session")
def vocabularies() -> str:
    import os
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """Made-up texts: null, empty, blank, very long, repeated, copied and partly copied."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    long, base = prose(30_000), prose(200)
    words = base.split()
    texts = {1: None, 2: "", 3: " \n\t ", 4: "one", 5: base, 6: base, 7: base.upper(), 8: long, 9: "a" * 5000,
             10: "ab " * 4000, 11: " ".join(words[:90] + ["new"] + words[91:]), 12: prose(40) + " " + " ".join(words[50:90]) + " " + prose(40),
             13: long[5000:9000], 14: "日本語のテキスト 🙂 " * 30, 15: "one"}
    texts |= {i: prose(rng.randint(1, 150)) for i in range(16, 60)}
    texts |= {60 + k: " ".join(words[:k * 4] + [f"edit{k}"] + words[k * 4 + 1:]) for k in range(1, 40)}
    return texts


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with columns whose names the operators also use, null in some rows."""
    rows = [(i, t, ["en", "de", None][i % 3], ["hot", "hot", None, "b"][i % 4], None, i, "x", None) for i, t in odd_texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
