"""Small invented texts for the tests of the training-data operators."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row string, words long"


def invented(rng: random.Random, n: int, letters: str = "abcdefghij") -> list[str]:
    return ["".join(rng.choice(letters) for _ in range(rng.randint(3, 7))) for _ in range(n)]


@pytest.fixture(scope="session")
def texts():
    """Texts by id with copies, near copies, a shared passage and odd rows."""
    rng = random.Random(5)
    out = {i: " ".join(invented(rng, rng.randint(60, 160))) for i in range(30)}
    out[30] = out[3]
    words = out[4].split()
    out[31] = " ".join([*words[:20], "changed", *words[21:]])
    shared = " ".join(invented(rng, 70))
    out[32] = " ".join(invented(rng, 40)) + ". " + shared
    out[33] = shared.upper() + "\n" + " ".join(invented(rng, 90))
    out |= {40: None, 41: "", 42: " \n\t ", 43: "$$$ !!", 44: "one", 45: "one", 46: "É é ñ 中文 …", 47: " ".join(invented(rng, 9000))}
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table whose extra columns have names that the operators use too."""
    rows = [(i, t, "x", f"s{i % 3}", 0, "extra", 7) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
