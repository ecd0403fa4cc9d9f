"""Ranked lexical search that reads terms straight off the documents.

All terms of the searched items form one Aho-Corasick automaton, which is sent
to every task. A term stands between blanks in it, and texts are scanned with
every separator turned into a blank, so only whole terms are found. One scan
counts a text's occurrences of all terms together; no index of the documents is
built or kept. A first scan gathers the corpus statistics, a second one scores.

Each task keeps the best documents of every item that it has met, so a text
copied a million times costs no more than its scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cached_property, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topupflow.llm.tables import read_table, staged

TOP = 50
# Items are searched in blocks of at most so many items and characters (a longer item
# is a block of its own), which bounds what tasks receive and keep.
BLOCK_ITEMS = 2_000
BLOCK_CHARS = 4_000_000
# Texts are scanned in runs of about this many bytes, and scores added up in pieces of so many terms.
SCAN_BYTES = 1 << 19
PIECE = 1 << 19

# Letters and digits of ASCII and all characters beyond it belong to terms.
# Everything else becomes a blank, and A-Z become a-z; in UTF-8 both are single bytes.
BLANKED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
NO_ID = np.iinfo(np.int64).max
MATCHES_SCHEMA = "item int, doc_id long, score long"


def blanked(text: bytes) -> str:
    """The text with terms in lower case and a blank for every other character."""
    return text.translate(BLANKED).decode("utf-8", "replace")


class ItemTerms:
    """The distinct terms of some items, numbered, and the items that hold each."""

    def __init__(self, texts: list[str]):
        held: dict[str, list[int]] = {}
        for item, text in enumerate(texts):
            for term in set(blanked(text.encode()).split(" ")) - {""}:
                held.setdefault(term, []).append(item)
        self.n_items = len(texts)
        self.terms = list(held)
        # Term t occurs in the items of self.items[self.first[t]:self.first[t + 1]].
        self.first = np.cumsum([0, *map(len, held.values())])
        self.items = np.array([i for items in held.values() for i in items], np.int64)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        machine = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            machine.add_word(f" {term} ", number)
        machine.make_automaton()
        return machine

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}

    def counts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often each text holds each term: text, term and occurrences, for those above 0.

        Texts are scanned as one, which is sound as no term spans a blank.
        """
        ends = np.cumsum([len(t) + 1 for t in texts])
        scan = self.automaton.iter(f" {' '.join(texts)} ") if self.terms else ()
        found = np.fromiter(scan, np.dtype([("end", np.int64), ("term", np.int64)]))
        pairs = np.searchsorted(ends, found["end"]) * len(self.terms) + found["term"]
        pairs, occurrences = np.unique(pairs, return_counts=True)
        return *np.divmod(pairs, max(1, len(self.terms))), occurrences

    def sums(self, text: np.ndarray, term: np.ndarray, gain: np.ndarray, n_texts: int) -> np.ndarray:
        """For each text and item, the sum of ``gain`` over the text's terms that the item holds.

        Sums stay far below 2**53, up to which doubles hold integers exactly.
        """
        total = np.zeros(n_texts * self.n_items)
        spread = np.diff(self.first)[term]
        for part in np.array_split(np.arange(len(term)), 1 + spread.sum() // PIECE):
            times = spread[part]
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            item = self.items[np.repeat(self.first[term[part]], times) + nth]
            total += np.bincount(np.repeat(text[part], times) * self.n_items + item, np.repeat(gain[part], times),
                                 minlength=len(total))
        return total.astype(np.int64).reshape(n_texts, self.n_items)


def _scans(batch: pa.RecordBatch) -> Iterator[tuple[list[str], list[int], np.ndarray]]:
    """The batch's texts in runs of bounded size: blanked texts, their numbers of terms, their ids."""
    ids = pc.fill_null(batch.column("doc_id"), NO_ID).to_numpy(zero_copy_only=False)
    texts, lengths, size, at = [], [], 0, 0
    for row, text in enumerate(batch.column("text"), 1):
        data = (text.as_py() or b"").translate(BLANKED)
        inside = np.frombuffer(data, np.uint8) != 0x20
        lengths.append(int(np.count_nonzero(inside[1:] & ~inside[:-1])) + int(inside[:1].sum()))
        texts.append(data.decode("utf-8", "replace"))
        size += len(data)
        if size >= SCAN_BYTES or row == len(ids):
            yield texts, lengths, ids[at:row]
            texts, lengths, size, at = [], [], 0, row


def corpus_statistics(texts: DataFrame, terms) -> tuple[int, int, np.ndarray]:
    """Documents that hold any term at all, terms in them, and documents per searched term.

    ``terms`` is a broadcast ``ItemTerms``. Tasks add up what they read, and
    Spark adds up the tasks: one row per searched term comes back.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched = terms.value
        holding, documents, length = np.zeros(len(searched.terms), np.int64), 0, 0
        for batch in batches:
            for run, lengths, _ in _scans(batch):
                documents += sum(n > 0 for n in lengths)
                length += sum(lengths)
                holding += np.bincount(searched.counts(run)[1], minlength=len(holding))
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict({
            "term": pa.array([-2, -1, *seen], pa.int32()), "n": pa.array([documents, length, *holding[seen]], pa.int64())})

    found = dict(texts.mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n")).collect())
    return found.get(-2) or 0, found.get(-1) or 0, np.array([found.get(t, 0) for t in range(len(terms.value.terms))])


def term_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    """The rarer a term, the more it counts: floor(1000 ln((2N + 2) / (2df + 1)))."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding], np.int64)


class Best:
    """The highest-scoring documents of each item so far; of equal scores the smaller ids."""

    def __init__(self, n_items: int, top: int):
        self.top, self.least = top, np.ones(n_items, np.int64)
        self.rows = np.zeros((0, 3), np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in a matrix of scores, documents by items."""
        document, item = np.nonzero(scores >= self.least)
        rows = np.column_stack([item, ids[document], scores[document, item]])
        rows = np.concatenate([self.rows, rows])
        rows = rows[np.lexsort([rows[:, 1], -rows[:, 2], rows[:, 0]])]
        begin = np.searchsorted(rows[:, 0], np.arange(len(self.least) + 1))
        rank = np.arange(len(rows)) - begin[rows[:, 0]]
        self.rows = rows[rank < self.top]
        last = self.rows[rank[rank < self.top] == self.top - 1]
        self.least[last[:, 0]] = last[:, 2]


def _scored(texts: DataFrame, terms, top: int) -> DataFrame:
    """Each task's ``top`` documents for each item: item, doc_id and score."""
    documents, length, holding = corpus_statistics(texts, terms)
    weights = term_weights(documents, holding)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched = terms.value
        best = Best(searched.n_items, top)
        for batch in batches:
            for run, lengths, ids in _scans(batch):
                text, term, tf = searched.counts(run)
                damping = np.array([50 + 50 * n * documents // max(1, length) for n in lengths], np.int64)
                gain = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * damping[text]))
                best.add(searched.sums(text, term, gain, len(run)), ids)
        yield pa.RecordBatch.from_arrays([pa.array(best.rows[:, 0], pa.int32()), pa.array(best.rows[:, 1]),
                                          pa.array(best.rows[:, 2])], names=["item", "doc_id", "score"])

    return texts.mapInArrow(score, MATCHES_SCHEMA)


def _blocks(items: DataFrame) -> Iterator[list]:
    """The items in blocks of bounded size, each read to the driver by itself."""
    block, size = [], 0
    for row in items.toLocalIterator():
        if block and (len(block) == BLOCK_ITEMS or size + len(row["text"]) > BLOCK_CHARS):
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row["text"])
    if block:
        yield block


def search(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each item, by how often they hold its terms.

    ``documents`` has doc_id and text, ``items`` item_id and text. Terms are runs
    of ASCII letters, digits and characters beyond ASCII; only A-Z are folded.
    Rare terms weigh more, repeats of a term ever less, and long documents are
    damped. Items that share an id are searched as one; null texts hold no
    terms. Repeated document rows count and rank as documents of their own. A
    document without an id ranks behind others with its score.

    Returns item_id, rank (from 1), doc_id and score, for scores above 0.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    merged = items.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text"))
    id_type = items.schema["item_id"].dataType.simpleString()
    found = []
    for block in _blocks(merged):
        terms = spark.sparkContext.broadcast(ItemTerms([row["text"] for row in block]))
        names = spark.createDataFrame([(n, row["item_id"]) for n, row in enumerate(block)], f"item int, item_id {id_type}")
        best = _scored(texts, terms, top)
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
        best = best.withColumn("rank", rank).where(F.col("rank") <= top)
        found.append(staged(best.join(F.broadcast(names), "item").select(
            "item_id", "rank", F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score"), "search"))
    if not found:
        return spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most like each benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
