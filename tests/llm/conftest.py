"""Small tables for the corpus operators, with odd rows among them. All texts are made up."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id bigint, text string, lang string, _row string, words int, seed int, part string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int | None, str | None]:
    """Texts by id: NULL, empty, blank, very long, copies, near copies and shared passages."""
    base, shared = prose(1, 200), prose(2, 30)
    words = base.split()
    return {
        1: base, 2: base.replace(" ", " \n", 3), 3: " ".join([*words[:100], "changed", *words[101:]]),
        4: None, 5: "", 6: " \t\n", 7: prose(3, 30_000), 8: f"{prose(4, 50)} {shared} {prose(5, 40)}",
        9: f"{prose(6, 20)}\n{shared}", 10: "one", 11: "one two three", 12: "one two three", 13: "ha " * 500, 14: prose(7, 120),
    }


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "x", i, 0, "p") for i, t in texts.items()], COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
