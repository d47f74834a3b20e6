import random

import pytest

SCHEMA = "doc_id long, text string, n_words string, _spans int"


@pytest.fixture(scope="session")
def rows():
    """Made-up texts: copies, shared passages and lines, odd spaces, nulls, repeated rows and ids."""
    pick = random.Random(3)
    vocabulary = ["".join(pick.choices("abcdeéß", k=pick.randint(1, 6))) for _ in range(300)]
    text = lambda n: " ".join(pick.choices(vocabulary, k=n))
    passage, line = text(60), "A line that many texts share."
    out = [(i, f"{text(pick.randint(0, 80))}\n{line if i % 3 else ''}\n{passage if i % 4 == 0 else text(20)} {text(9)}") for i in range(60)]
    out += [(100 + i, out[i][1].upper() if i % 2 else out[i][1]) for i in range(10)]
    return [*out, out[5], (5, "another text under a known id"), (200, None), (201, ""), (202, " \n\t "), (203, "x" * 5000),
            (204, "w " * 3000), (None, line), (None, None)]


@pytest.fixture(scope="session")
def documents(spark, rows):
    """The texts with two more columns whose names operators use themselves."""
    return spark.createDataFrame([(*r, "other", 1) for r in rows], SCHEMA).repartition(3).persist()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
