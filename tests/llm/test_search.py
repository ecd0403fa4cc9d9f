"""Ranked search against plain scoring of every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from topupflow.llm import ranked_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _expected(texts, items, top):
    counts = {i: Counter(_terms(t)) for i, t in texts.items()}
    n, length = sum(bool(c) for c in counts.values()), sum(c.total() for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    for item, text in items:
        scores = []
        for doc_id, count in counts.items():
            damping = 50 + 50 * count.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                        * (10**9 * count[t] // (1000 * count[t] + 20 * damping)) for t in set(_terms(text)) if count[t])
            scores += [(-score, doc_id)] if score else []
        yield from ((item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1))


@pytest.mark.parametrize("block_items", [2, 2000])
def test_equals_plain_scoring(spark, corpus, texts, monkeypatch, block_items):
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", block_items)
    words = texts[20].split()
    items = [(1, texts[20]), (2, " ".join(words[:3]).upper() + "?"), (3, "one-ünïcode"), (4, "nowhere else"), (5, None), (6, "")]
    found = ranked_search.search(corpus, spark.createDataFrame(items, "item_id long, text string"), top=7)
    assert sorted(map(tuple, found.collect())) == sorted(_expected(texts, items, 7))


def test_odd_rows(spark, corpus, nothing):
    items = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (None, "fox")], "item_id long, text string")
    documents = spark.createDataFrame([(4, "Red, red fox"), (4, "Red, red fox"), (None, "fox"), (9, None), (10, "dog")],
                                      "doc_id long, text string")
    found = [tuple(r) for r in ranked_search.search(documents, items).orderBy("item_id", "rank").collect()]
    assert [r[:3] for r in found] == [(None, 1, None), (None, 2, 4), (None, 3, 4), (1, 1, 4), (1, 2, 4), (1, 3, None)]
    assert ranked_search.search(nothing, items).count() == 0
    assert ranked_search.search(corpus, items.limit(0)).count() == 0
