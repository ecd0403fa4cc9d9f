"""Benchmark passages in training documents, found by spaced seeds.

A spaced seed looks at a run of words through a mask and hashes only the words
at the mask's set places, so a passage is still found when words at the other
places were changed. Seeds of the test items are joined with those of the
documents. Each hit is then verified: the words around it are laid beside the
item's, and some stretch of ``WINDOW`` words must agree in 80 % of its places.
Common word runs alone therefore raise no alarm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.llm.tables import read_table, staged
from topupflow.llm.textarrays import LETTERS, constants, mix, text_blocks

# Wherever three of 16 words were changed, one of these masks fits beside them.
MASKS = ("1111011001", "10110001111", "111000010111", "1011101011")
SPAN = max(map(len, MASKS))
WINDOW = 16
AGREEMENT_PERCENT = 80
# Items that fill no whole stretch have few places for a long mask. Of these, one
# always fits into 8 to 15 words beside as many changed words as are tolerated.
SHORT_MASKS = ("111011", "1101011", "1110011")
SHORTEST_SPACED = 8
# Still shorter items are looked up whole; below five words, agreement says
# nothing about a leak.
SHORTEST_ITEM = 5
CONTEXT = 2 * WINDOW + SPAN
FILTER_BITS = 23


def _masks() -> list[tuple[np.ndarray, range]]:
    """The places each mask looks at, and the lengths of the items that it is for."""
    spaced = [(m, range(WINDOW, 2**31)) for m in MASKS] + [(m, range(SHORTEST_SPACED, WINDOW)) for m in SHORT_MASKS]
    return [(np.flatnonzero(np.frombuffer(m.encode(), np.uint8) == ord("1")), lengths) for m, lengths in spaced] + [
        (np.arange(n), range(n, n + 1)) for n in range(SHORTEST_ITEM, SHORTEST_SPACED)]


def spaced_seeds(words: np.ndarray, first: np.ndarray, mask: np.ndarray, number: int
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Seeds of one mask at every position whose run of words lies in one text."""
    span = int(mask[-1]) + 1
    n = max(0, len(words) - span + 1)
    total = np.full(n, constants(64, 61)[number])
    for place, factor in zip(mask, constants(len(mask), 59), strict=True):
        total += words[place: place + n] * factor
    ends = np.repeat(first[1:], np.diff(first))[:n]
    at = np.flatnonzero(np.arange(n) + span <= ends)
    return mix(total[at]), at


def _contexts(words: np.ndarray, first: np.ndarray, texts: np.ndarray, at: np.ndarray, outside: int
              ) -> pa.Array:
    """The words around each position as a list; places outside the text hold ``outside``."""
    places = at[:, None] + np.arange(-WINDOW, SPAN + WINDOW)
    within = (places >= first[texts][:, None]) & (places < first[texts + 1][:, None])
    around = np.where(within, words[np.clip(places, 0, max(0, len(words) - 1))], np.uint64(outside))
    return pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * CONTEXT,
                                    pa.array(around.ravel().view(np.int64)))


def _seeds_of(table: DataFrame, id_column: str, item_lengths: set[int] | None = None,
              marks: np.ndarray | None = None) -> DataFrame:
    """Seeds of all texts with position, text length in words and surrounding words.

    For documents, ``item_lengths`` says which masks are needed, and ``marks``
    are the places of the items' seeds in a bit array; seeds that miss it have
    no partner and are left out.
    """
    def seeded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = [(number, mask, lengths) for number, (mask, lengths) in enumerate(_masks())
                 if item_lengths is None or any(n in lengths for n in item_lengths)]
        for batch in batches:
            for block in text_blocks(batch):
                begin, end, first = block.words(LETTERS)
                words = mix(block.range_hash(begin, end))
                sizes = np.diff(first)
                for number, mask, lengths in masks:
                    seeds, at = spaced_seeds(words, first, mask, number)
                    texts = np.searchsorted(first, at, "right") - 1
                    if marks is None:
                        used = (sizes[texts] >= lengths.start) & (sizes[texts] < lengths.stop)
                    else:
                        used = np.ones(len(seeds), bool)
                        for shift in (0, 20, 40):
                            left = np.flatnonzero(used)
                            used[left] = marks[(seeds[left] >> np.uint64(shift)) & np.uint64(len(marks) - 1)]
                    seeds, at, texts = seeds[used], at[used], texts[used]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(seeds.view(np.int64)),
                         batch.column(id_column).take(pa.array(texts + block.rows.start)),
                         pa.array((at - first[texts]).astype(np.int64)), pa.array(sizes[texts]),
                         _contexts(words, first, texts, at, 1 if marks is None else 2)],
                        ["seed", id_column, "at", "n_words", "context"])

    return table.select(F.col(id_column).cast("long"), F.lower("text").alias("text")).mapInArrow(
        seeded, f"seed long, {id_column} long, at long, n_words long, context array<long>")


def _filter_marks(seeds: DataFrame) -> np.ndarray:
    """The items' seeds as a bit array of fixed length (8 million places, three per seed)."""
    most = (1 << FILTER_BITS) - 1
    places = seeds.select(F.explode(F.array(*(
        F.shiftrightunsigned("seed", shift).bitwiseAND(F.lit(most)) for shift in (0, 20, 40)))).alias("place"))
    words = (places.groupBy(F.shiftright("place", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("marks")).toPandas())
    marks = np.zeros((most + 1) // 64, np.uint64)
    marks[words["word"].to_numpy(np.int64)] = words["marks"].to_numpy(np.int64).view(np.uint64)
    return np.unpackbits(marks.view(np.uint8), bitorder="little").astype(bool)


def best_agreement(ours: np.ndarray, theirs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Most agreeing places in any stretch of ``WINDOW`` places, and where that stretch begins."""
    sums = np.cumsum(np.pad(ours == theirs, ((0, 0), (1, 0))), axis=1)
    stretches = sums[:, WINDOW:] - sums[:, :-WINDOW]
    begins = stretches.argmax(axis=1)
    return stretches[np.arange(len(begins)), begins], begins


def find_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each pair of a document and a test item that overlap.

    Returns doc_id, item_id, matched_words (the most agreeing words in one
    stretch), and first_word and last_word, the part of the document that holds
    all stretches. Case and punctuation do not count. Texts that are null or
    empty, and items of fewer than five words, match nothing; items of five to
    seven words must occur unchanged. Repeated rows give one pair.
    """
    items = staged(_seeds_of(benchmark, "item_id"), "benchmark-seeds")
    lengths = {row[0] for row in items.select(F.least("n_words", F.lit(WINDOW))).distinct().collect()}
    hits = _seeds_of(documents, "doc_id", lengths, _filter_marks(items))

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ours, theirs = (batch.column(c).flatten().to_numpy().reshape(-1, CONTEXT)
                            for c in ("context", "item_context"))
            matched, begins = best_agreement(ours, theirs)
            needed = np.minimum(WINDOW, batch.column("item_words").to_numpy()) * AGREEMENT_PERCENT
            at = batch.column("at").to_numpy() - WINDOW + begins
            found = pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("item_id"), pa.array(matched.astype(np.int64)),
                 pa.array(np.maximum(at, 0)),
                 pa.array(np.minimum(at + WINDOW, batch.column("n_words").to_numpy()) - 1)],
                ["doc_id", "item_id", "matched", "first", "last"])
            yield found.filter(pa.array(100 * matched >= needed))

    theirs = items.select("seed", "item_id", F.col("n_words").alias("item_words"),
                          F.col("context").alias("item_context"))
    return (hits.join(theirs, "seed").drop("seed")
            .mapInArrow(verified, "doc_id long, item_id long, matched long, first long, last long")
            .groupBy("doc_id", "item_id")
            .agg(F.max("matched").alias("matched_words"), F.min("first").alias("first_word"),
                 F.max("last").alias("last_word")))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every overlap between ``documents`` and the test items in ``benchmark``."""
    return find_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
