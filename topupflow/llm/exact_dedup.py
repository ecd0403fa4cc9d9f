"""Exact duplicates by a minimal perfect hash over known text digests.

A history of texts is kept as an index of numbered slots: a minimal perfect
hash gives each distinct digest a slot of its own, which holds the full digest
and where its winning row is. The hash itself stores no digests, so it also
sends unknown texts to some slot; comparing the digest there byte by byte tells
repeats from new texts. New texts are then grouped among themselves.

The index is split into shards by digest, each built and read by one task. A
shard holds distinct digests only, so copies of one text never fill it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.llm.tables import read_table, staged
from topupflow.llm.textarrays import mix

DIGEST_BYTES = 32
BITS_PER_KEY = 2
DIGESTS_PER_SHARD = 200_000
INDEX_SCHEMA = "shard int, levels array<binary>, digests binary, winners binary, copies binary"


def text_digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 text as 32 bytes; null counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def digest_winners(documents: DataFrame) -> DataFrame:
    """One row per distinct text: digest, largest doc_id and number of rows."""
    return (documents.select("doc_id", text_digest(F.col("text")).alias("digest"))
            .groupBy("digest").agg(F.max("doc_id").alias("winner"), F.count("*").alias("copies")))


def _places(digests: np.ndarray, depth: int, size: int) -> np.ndarray:
    """Where digests fall in the bit array of a level; each level hashes another eight bytes."""
    part = np.ascontiguousarray(digests[:, 8 * (depth % 4):][:, :8]).view(np.uint64).ravel()
    return (mix(part + np.uint64(depth + 1)) % np.uint64(size)).astype(np.int64)


def build_levels(digests: np.ndarray) -> list[np.ndarray]:
    """Bit arrays of a minimal perfect hash for distinct digests, given as rows of bytes.

    At each level, the digests left over hash into a fresh bit array. Those
    that meet no other keep their bit; the others go on to the next level.
    """
    levels: list[np.ndarray] = []
    while len(digests):
        size = BITS_PER_KEY * len(digests) + 1
        places = _places(digests, len(levels), size)
        hits = np.bincount(places, minlength=size)
        levels.append(hits == 1)
        digests = digests[hits[places] > 1]
    return levels


def find_slots(digests: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The slot of each digest, numbered from 0 without gaps over the built ones.

    A digest that was not built in gets any slot, or -1.
    """
    slots = np.full(len(digests), -1, np.int64)
    left, before = np.arange(len(digests)), 0
    for depth, bits in enumerate(levels):
        places = _places(digests[left], depth, len(bits))
        found = bits[places]
        ranks = np.cumsum(bits)
        slots[left[found]] = before + ranks[places[found]] - 1
        left, before = left[~found], before + int(ranks[-1])
    return slots


def _digest_rows(column: pa.Array) -> np.ndarray:
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, np.uint8).reshape(-1, DIGEST_BYTES)


def _shard(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(n_shards)).cast("int").alias("shard")


def build_index(winners: DataFrame, n_shards: int) -> DataFrame:
    """Index the distinct digests of ``digest_winners``, one row per shard."""
    def build(table: pa.Table) -> pa.Table:
        digests = _digest_rows(table.column("digest"))
        levels = build_levels(digests)
        order = np.argsort(find_slots(digests, levels))
        numbers = [table.column(c).to_numpy()[order].astype(np.int64).tobytes() for c in ("winner", "copies")]
        return pa.table({
            "shard": pa.array([table.column("shard")[0].as_py()], pa.int32()),
            "levels": pa.array([[len(x).to_bytes(8, "little") + np.packbits(x).tobytes() for x in levels]],
                               pa.list_(pa.binary())),
            "digests": pa.array([digests[order].tobytes()], pa.binary()),
            "winners": pa.array([numbers[0]], pa.binary()), "copies": pa.array([numbers[1]], pa.binary())})

    # A text whose rows all lack an id has no locator; -1 stands for it.
    return (winners.select(_shard(n_shards), "digest", F.coalesce("winner", F.lit(-1)).alias("winner"), "copies")
            .groupBy("shard").applyInArrow(build, INDEX_SCHEMA))


def look_up(digests: DataFrame, index: DataFrame, n_shards: int) -> DataFrame:
    """Each distinct ``digest`` with the winner and copies of its slot, null for unknown ones."""
    def probe(asked: pa.Table, shard: pa.Table) -> pa.Table:
        wanted = _digest_rows(asked.column("digest"))
        winners = copies = np.zeros(len(wanted), np.int64)
        known = np.zeros(len(wanted), bool)
        if shard.num_rows and len(wanted):
            row = shard.to_pylist()[0]
            levels = [np.unpackbits(np.frombuffer(x[8:], np.uint8), count=int.from_bytes(x[:8], "little")).astype(bool)
                      for x in row["levels"]]
            held = np.frombuffer(row["digests"], np.uint8).reshape(-1, DIGEST_BYTES)
            slots = np.maximum(find_slots(wanted, levels), 0)
            known = (held[slots] == wanted).all(axis=1)
            winners, copies = (np.frombuffer(row[c], np.int64)[slots] for c in ("winners", "copies"))
        return pa.table({"digest": asked.column("digest"), "winner": pa.array(winners, mask=~known),
                         "copies": pa.array(copies, mask=~known)})

    return (digests.select(_shard(n_shards), "digest").groupBy("shard")
            .cogroup(index.groupBy("shard")).applyInArrow(probe, "digest binary, winner long, copies long"))


def deduplicate(documents: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Which row stays for every document, against a history of documents.

    A text known to ``history`` is a repeat of the winner there; other texts
    are grouped among themselves. Without a history, the documents are their
    own. The row with the largest doc_id of a text wins. Null texts equal empty
    ones; rows that repeat a doc_id and text all count as copies; rows without
    a doc_id never win against rows with one.

    Returns doc_id, keep_id, group_size, kept, text_sha256 and ``repeat``
    (whether the history knew the text), one row per input row.
    """
    winners = staged(digest_winners(documents), "text-digests")
    known = winners if history is None else staged(digest_winners(history), "history-digests")
    n_shards = 1 + known.count() // DIGESTS_PER_SHARD
    found = (look_up(winners, build_index(known, n_shards), n_shards)
             .withColumnsRenamed({"winner": "known_winner", "copies": "known_copies"}))
    decided = winners.join(found, "digest").select(
        "digest", F.col("known_copies").isNotNull().alias("repeat"),
        F.coalesce(F.nullif("known_winner", F.lit(-1)), "winner").alias("keep_id"),
        F.coalesce("known_copies", "copies").alias("group_size"))
    return (documents.select("doc_id", text_digest(F.col("text")).alias("digest"))
            .join(decided, "digest")
            .select("doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"),
                                                                  F.lit(False)).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256"), "repeat"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return deduplicate(read_table(spark, data_dir, "documents"))


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
