"""Small documents with odd rows: nulls, empty and long texts, copies, and a column that clashes with results."""

from __future__ import annotations

import random

import pytest

WORDS = ["stone", "river", "Lamp", "quiet", "seven", "paper", "glass", "north", "of", "the", "and", "a", "moss", "été"]


@pytest.fixture(scope="session")
def texts():
    rng = random.Random(4)
    draw = lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))
    shared, base = draw(45), draw(120).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(5, 60, 9)]
    lines = "\n".join([draw(12), "a", "", draw(30), draw(12)])
    rows = [None, "", "  \n ", "one", "one", "Two words", draw(3000), lines, lines.upper(), *near, " ".join(base)]
    rows += [f"{draw(30)} {shared} {draw(20)}\n{lines}" for _ in range(8)]
    return rows + ["repeat after me " * 30, "x" * 5000]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with ids that do not follow their order, and a column named like a result."""
    rows = [((i * 37) % 101, t, -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_removed int").repartition(5)
