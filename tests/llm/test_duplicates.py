"""Exact, near and partial duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations
from string import ascii_lowercase

import numpy as np

from topupflow.llm.exact_dedup import build_levels, deduplicate, find_slots
from topupflow.llm.near_dedup import near_duplicates
from topupflow.llm.repeated_passages import remove_repeats


def test_slots_are_minimal_and_perfect():
    digests = np.frombuffer(b"".join(hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(3000)),
                            np.uint8).reshape(-1, 32)
    assert sorted(find_slots(digests, build_levels(digests))) == list(range(3000))


def test_exact_duplicates(corpus, texts, nothing):
    rows = {r["doc_id"]: r for r in deduplicate(corpus).collect()}
    for doc_id, text in texts.items():
        same = [i for i, t in texts.items() if t == text]
        row = rows[doc_id]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(same), len(same), doc_id == max(same))
        assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert deduplicate(nothing).count() == 0


def test_new_texts_group_apart_from_the_history(spark):
    history = spark.createDataFrame([(1, "old"), (2, "old")], "doc_id long, text string")
    arrived = spark.createDataFrame([(7, "old"), (8, "new"), (9, "new")], "doc_id long, text string")
    rows = {r["doc_id"]: (r["keep_id"], r["repeat"]) for r in deduplicate(arrived, history).collect()}
    assert rows == {7: (2, True), 8: (9, False), 9: (9, False)}


def _shingles(text: str) -> set:
    words = re.findall("[^\x20\x09-\x0D]+", text.lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicates(corpus, texts, nothing):
    sets, group = {i: _shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    rows = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(corpus).collect()}
    assert rows == {i: (len(sets[i]), group[i], group[i] == i) for i in texts}
    assert near_duplicates(nothing).count() == 0


def test_repeated_passages(corpus, texts, nothing):
    seen, expected = set(), {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        removed = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                removed[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        kept = bytes(c for c, gone in zip(data, removed, strict=True) if not gone)
        expected[doc_id] = (len(data), sum(removed), len(re.findall(b"\1+", removed)), kept)
    rows = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept_text"]))
            for r in remove_repeats(corpus).collect()}
    assert rows == expected
    assert remove_repeats(nothing).count() == 0


def test_rows_that_share_an_id_lose_their_own_passages(spark):
    passage, other = "".join(random.Random(2).choices(ascii_lowercase, k=150)), "-" * 30
    rows = [(1, passage), (2, other + passage), (2, "short"), (2, None), (3, "short"), (None, passage)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"], bytes(r["kept_text"])) for r in found) == [
        (0, 150, 0, passage.encode()), (1, 150, 0, passage.encode()), (2, 0, 0, b""), (2, 5, 0, b"short"),
        (2, 180, 150, other.encode()), (3, 5, 0, b"short")]
