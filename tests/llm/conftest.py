"""Documents that the tests build, odd rows included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, start long, items string, n int"


def words(n: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefgh", k=pick.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Invented texts: copies, near copies, shared and periodic passages, null, empty and long ones."""
    pick, base, shared = random.Random(1), words(160, 2), words(45, 3)
    made: dict[int, str | None] = {1: None, 2: "", 3: " \t\n", 4: "one", 5: "a b c d", 6: "A b C d", 7: " ".join(["x y z"] * 40)}
    for i in range(10, 60):
        near = [w if pick.random() > 0.03 else f"new{i}{j}" for j, w in enumerate(base)]
        made[i] = " ".join(near)
    made[60] = made[61] = " ".join(words(300, 4))
    for i in range(70, 80):
        made[i] = "\n".join([" ".join(words(30, i)), " ".join(shared), "é" * i, " ".join(words(12, i + 100))])
    made[90] = " ".join(words(20000, 5))
    return made


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as a table with further columns whose names the operators use too."""
    rows = [(i, text, None, "s", None, 7, "x", None) for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).checkpoint()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
