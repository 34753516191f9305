"""Small document tables with odd rows, shared by the tests of this folder.  All texts are made up."""

from __future__ import annotations

import random

import pytest

WORDS = "the river stone bright walks under seven old towers while rain falls on quiet green fields and birds sing near small houses".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    rng = random.Random(5)
    base = sentence(rng, 120)
    return [
        None, "", " ", "\n\t ", "one", "Two words", base, base, base.upper(), base + " end",
        base.replace("river", "brook", 1), "é ü ñ 日本語 naïve  double  spaces \n\n lines\r\n",
        "x" * 5000, sentence(rng, 6000), "1 2 3 4.5,6 !?", "<|endoftext|> as text",
        *(sentence(rng, rng.randint(3, 90)) for _ in range(30)),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """Shuffled documents, with a column that has the name of an operator's output."""
    rows = [(i * 3 + 1, t, None if i % 5 else "en", "src1", None, "own") for i, t in enumerate(odd_texts)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, score string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint")
