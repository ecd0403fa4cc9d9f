"""Removing repeated passages by prefix-free parsing.

A byte is removed if a string of 100 bytes around it also starts earlier in the
corpus. Finding such strings takes the order of all suffixes of the corpus, to
a depth of 100 bytes. Texts full of copies make that cheap:

1. A rolling hash over 32 bytes triggers where it is smallest within the reach
   of a 100-byte string. Triggers cut every text into phrases, and as each
   depends on the bytes around it alone, copies are cut alike. All strings that
   start between two triggers are suffixes of one phrase, which runs on for 100
   bytes beyond its last start, so no phrase is a prefix of another's order.
2. The parse is the list of all phrase occurrences in reading order, and the
   dictionary that of the distinct phrases. An occurrence of a phrase that came
   before is repeated as a whole, with all strings in it.
3. Only phrases that share their trigger but differ elsewhere, near an edit or
   the border of a passage, leave open which of their suffixes are equal. Those
   dictionary suffixes are ordered themselves: first in slices of a few
   neighbouring starts, treated as phrases are, then one by one.

Spark's sort puts equal phrases and suffixes side by side in reading order.
Each step carries a few numbers per phrase, never text, and no step holds a
group in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topupflow.llm.membership import likely_listed, without_listed
from topupflow.llm.tables import read_table, staged
from topupflow.llm.textarrays import TextBlock, mix, text_blocks

LENGTH = 100
TRIGGER_BYTES = 32
# Starts of the strings that hold a given trigger.
REACH = LENGTH - TRIGGER_BYTES + 1
SLICE = 9
# A document is known by its id and a hash of its text, as ids may be repeated.
DOCUMENT = ["doc_id", "text_key"]
PHRASE_SCHEMA = "core long, whole long, doc_id long, text_key long, run long"


class Phrases:
    """Runs of neighbouring string starts, as positions in a block.

    ``core`` is a hash of bytes that all strings of a run hold at the same
    place, ``whole`` one of everything they cover together.
    """

    def __init__(self, begin: np.ndarray, count: np.ndarray, trigger: np.ndarray,
                 core: np.ndarray, whole: np.ndarray):
        self.begin, self.count, self.trigger, self.core, self.whole = begin, count, trigger, core, whole

    def batch(self, block: TextBlock, documents: pa.RecordBatch) -> pa.RecordBatch:
        """Rows for Spark; a run is packed as start in its text, number of starts, and trigger."""
        texts = np.searchsorted(block.starts, self.begin, "right") - 1
        of_run = pa.array(texts + block.rows.start)
        runs = ((self.begin - block.starts[texts]) << 14) | (self.count << 7) | (self.trigger - self.begin)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.core.view(np.int64)), pa.array(self.whole.view(np.int64)),
             *(documents.column(c).take(of_run) for c in DOCUMENT), pa.array(runs)],
            ["core", "whole", *DOCUMENT, "run"])


def _whole_hash(block: TextBlock, begin: np.ndarray, count: np.ndarray, trigger: np.ndarray) -> np.ndarray:
    shape = (count << 7 | trigger - begin).astype(np.uint64)
    return mix(block.range_hash(begin, begin + count - 1 + LENGTH) + shape * np.uint64(0xD1342543DE82EF95))


def parse(block: TextBlock) -> Phrases:
    """Cut the texts of a block into phrases at their triggers."""
    n = len(block.data)
    at = np.arange(max(0, n - TRIGGER_BYTES + 1))
    # The smallest hash wins, the leftmost of equal ones.
    smallest = mix(block.range_hash(at, at + TRIGGER_BYTES)) & np.uint64(0xFFFFFFFF << 32) | at.astype(np.uint64)
    width = 1
    while width < REACH:
        step = min(width, REACH - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    # String starts: all that leave LENGTH bytes to the end of their text.
    lengths = np.diff(block.starts)
    long_enough = lengths >= LENGTH
    changes = np.zeros(n + 1, np.int8)
    changes[block.starts[:-1][long_enough]] = 1
    changes[block.starts[1:][long_enough] - LENGTH + 1] -= 1
    starts = np.flatnonzero(np.cumsum(changes[:-1], dtype=np.int8))
    triggers = (smallest[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (triggers[1:] != triggers[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    begin, trigger = starts[first], triggers[first]
    count = np.diff(np.append(first, len(starts)))
    return Phrases(begin, count, trigger, mix(block.range_hash(trigger, trigger + TRIGGER_BYTES)),
                   _whole_hash(block, begin, count, trigger))


def slice_suffixes(block: TextBlock, begin: np.ndarray, count: np.ndarray, trigger: np.ndarray) -> Phrases:
    """Cut runs into slices of at most nine starts, placed by their distance from the trigger."""
    far, near = trigger - begin, trigger - begin - count + 1
    slices = far // SLICE - near // SLICE + 1
    run = np.repeat(np.arange(len(begin)), slices)
    number = near[run] // SLICE + np.arange(len(run)) - np.repeat(np.cumsum(slices) - slices, slices)
    far, near = np.minimum(far[run], number * SLICE + SLICE - 1), np.maximum(near[run], number * SLICE)
    trigger = trigger[run]
    begin, count = trigger - far, far - near + 1
    shared = trigger - number * SLICE
    core = mix(block.range_hash(shared, shared - SLICE + 1 + LENGTH) + number.astype(np.uint64))
    return Phrases(begin, count, trigger, core, _whole_hash(block, begin, count, trigger))


def single_suffixes(block: TextBlock, begin: np.ndarray, count: np.ndarray, trigger: np.ndarray) -> Phrases:
    """Each string start of the runs by itself, known by the hashes of its two halves."""
    run = np.repeat(np.arange(len(begin)), count)
    start = begin[run] + np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    half = start + LENGTH // 2
    return Phrases(start, np.ones(len(start), np.int64), start,
                   mix(block.range_hash(start, half)), mix(block.range_hash(half, start + LENGTH)))


def settle(phrases: DataFrame) -> DataFrame:
    """Phrases that are ``repeated`` as a whole, and those that are still open.

    An open one shares its core with a phrase that differs elsewhere. All others
    are new to the corpus and drop out.
    """
    same_core = Window.partitionBy("core")
    earlier = Window.partitionBy("core", "whole").orderBy(*DOCUMENT, "run")
    return (phrases.withColumn("open", F.min("whole").over(same_core) != F.max("whole").over(same_core))
            .withColumn("repeated", F.rank().over(earlier) > 1)
            .where("repeated or open").select(*DOCUMENT, "run", "repeated"))


def _texts_with_runs(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """Whole texts of the documents in ``runs``, each with the list of its runs."""
    listed = runs.groupBy(DOCUMENT).agg(F.sort_array(F.collect_list("run")).alias("runs"))
    return likely_listed(documents, runs, *DOCUMENT).join(listed, DOCUMENT)


def _runs_of(batch: pa.RecordBatch, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, number of starts and trigger of the runs listed for a block's texts."""
    lists = batch.column("runs").slice(block.rows.start, len(block))
    runs = lists.flatten().to_numpy()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    begin = np.repeat(block.starts[:-1], sizes) + (runs >> 14)
    return begin, runs >> 7 & 127, begin + (runs & 127)


def _refine(documents: DataFrame, settled: DataFrame, cut: Callable[..., Phrases], purpose: str) -> DataFrame:
    """Settle the open runs again after cutting them further."""
    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, fold_case=False, block_bytes=1 << 18):
                yield cut(block, *_runs_of(batch, block)).batch(block, batch)

    texts = _texts_with_runs(documents, settled.where("not repeated"))
    return staged(settle(texts.mapInArrow(phrases, PHRASE_SCHEMA)), purpose)


def repeated_runs(documents: DataFrame) -> DataFrame:
    """Runs of string starts whose strings all start earlier in the corpus too."""
    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, fold_case=False):
                yield parse(block).batch(block, batch)

    parsed = staged(settle(documents.mapInArrow(phrases, PHRASE_SCHEMA)), "phrases")
    sliced = _refine(documents, parsed, slice_suffixes, "slices")
    single = _refine(documents, sliced, single_suffixes, "suffixes")
    return parsed.union(sliced).union(single).where("repeated").select(*DOCUMENT, "run")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """What is left of every text without its repeated passages.

    Returns doc_id, n_bytes, n_removed, n_spans (unbroken removed stretches),
    kept_sha256, and kept_text, the remaining bytes. The corpus is read in order
    of doc_id. Null texts count as empty. Different texts under one doc_id are read
    in a fixed order, and rows that repeat both do not count as earlier than each
    other. Rows without a doc_id are left whole.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
                                 ).withColumn("text_key", F.xxhash64("text"))
    runs = repeated_runs(documents.where("doc_id is not null"))

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, fold_case=False):
                begin, count, _ = _runs_of(batch, block)
                changes = np.bincount(begin, minlength=len(block.data) + 1)
                changes -= np.bincount(begin + count - 1 + LENGTH, minlength=len(block.data) + 1)
                removed = np.cumsum(changes[:-1]) > 0
                rows = []
                for start, end in zip(block.starts[:-1], block.starts[1:], strict=True):
                    gone = removed[start:end]
                    kept = block.data[start:end][~gone].tobytes()
                    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                    rows.append((end - start, gone.sum(), spans, hashlib.sha256(kept).hexdigest(), kept))
                columns = [pa.array(c, t) for c, t in zip(
                    zip(*rows, strict=True), [pa.int64()] * 3 + [pa.string(), pa.binary()], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.rows.start, len(block)), *columns],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    text = F.col("text").cast("binary")
    untouched = without_listed(documents, runs, *DOCUMENT).select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.sha2(text, 256).alias("kept_sha256"), text.alias("kept_text"))
    return _texts_with_runs(documents, runs).mapInArrow(
        cleaned, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text binary"
    ).union(untouched)


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a hash of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).drop("kept_text")
