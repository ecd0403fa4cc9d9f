"""Small document tables that the tests build themselves."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bands string"


@pytest.fixture(scope="session")
def corpus(spark):
    """Made-up texts with copies, near copies, shared passages and odd rows.

    The extra column ``bands`` clashes with a name that an operator uses.
    """
    draw = random.Random(5)
    vocabulary = ["".join(draw.choice("aeioulmnrst") for _ in range(draw.randint(2, 8))) for _ in range(400)]
    prose = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    passage = " ".join(prose(50))
    texts = [None, "", "  \n ", "one", "Ünïcode — two", "a" * 700, "ab " * 300]
    texts += [" ".join(prose(draw.randint(3, 200))) for _ in range(40)]
    texts += [" ".join(prose(20)) + " " + passage + " " + " ".join(prose(20)) for _ in range(10)]
    base = prose(120)
    for _ in range(25):
        edited = list(base)
        for _ in range(draw.randint(0, 5)):
            edited[draw.randrange(len(edited))] = draw.choice(vocabulary)
        texts.append(" ".join(edited))
    texts += texts[8:14] + [" ".join(prose(30_000))]
    rows = [(i, t, draw.choice(["en", "fr", None]), draw.choice(["src0", "src1", None]), len(t or ""), "x")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def texts(corpus):
    return {r["doc_id"]: r["text"] or "" for r in corpus.collect()}


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
