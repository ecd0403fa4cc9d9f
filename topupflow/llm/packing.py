"""Documents as packed rows of token ids for training.

Each text becomes token ids, cut into pieces where it is longer than a training
row. Pieces are packed by best fit, longest first: each goes into the row with
the least room that still suffices, which a tree over room sizes finds in
logarithmic time. Every task packs the documents it reads in bounded runs, so
nothing is shuffled and no piece is lost.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.llm.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PADDING = 50_256
# Longer texts are encoded part by part; the parts' ids decode to the same text. The
# tokenizer's stack overflows at about a million blanks in a row.
ENCODED_CHARS = 1 << 18


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's contents."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


class RoomTree:
    """Open rows by the room they have left, with a search for the tightest fit.

    A segment tree over all sizes from 0 to the row length; a node is true if
    any size below it has open rows.
    """

    def __init__(self, length: int):
        self.width = 1 << length.bit_length()
        self.any_open = bytearray(2 * self.width)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        node = room + self.width
        while node and not self.any_open[node]:
            self.any_open[node] = 1
            node >>= 1

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return a row with the least room of at least ``size``, and its room."""
        node = size + self.width
        while not self.any_open[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node if self.any_open[2 * node] else 2 * node + 1
        room = node - self.width
        row = self.rows[room].pop()
        if not self.rows[room]:
            self.any_open[node] = 0
            node >>= 1
            while node and not (self.any_open[2 * node] or self.any_open[2 * node + 1]):
                self.any_open[node] = 0
                node >>= 1
        return row, room


def pack_best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Rows of piece numbers, each row's sizes adding up to ``length`` at most."""
    packed: list[list[int]] = []
    tree = RoomTree(length)
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        row, room = tree.take_tightest(size) or (len(packed), length)
        if row == len(packed):
            packed.append([])
        packed[row].append(piece)
        if room > size:
            tree.add(row, room - size)
    return packed


def token_parts(encoding: tiktoken.Encoding, text: str) -> Iterator[np.ndarray]:
    """The token ids of a text, in parts of bounded length."""
    for at in range(0, len(text), ENCODED_CHARS):
        yield np.array(encoding.encode_ordinary(text[at: at + ENCODED_CHARS]), np.uint16)


def _packed_batches(pieces: list[tuple], length: int) -> Iterator[pa.RecordBatch]:
    rows = pack_best_fit(np.array([len(p[2]) for p in pieces]), length)
    for at in range(0, len(rows), 256):
        chosen = rows[at: at + 256]
        ids = np.full((len(chosen), length), PADDING, np.uint16)
        positions = np.zeros((len(chosen), length), np.uint16)
        ends, docs, starts = [], [], []
        for k, row in enumerate(chosen):
            filled = [0]
            for piece in row:
                tokens = pieces[piece][2]
                ids[k, filled[-1]: filled[-1] + len(tokens)] = tokens
                positions[k, filled[-1]: filled[-1] + len(tokens)] = np.arange(len(tokens))
                filled.append(filled[-1] + len(tokens))
            ends.append(filled)
            docs.append([pieces[p][0] for p in row])
            starts.append([pieces[p][1] for p in row])
        yield pa.RecordBatch.from_arrays(
            [pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(ends, pa.list_(pa.int32())),
             pa.array([x.tobytes() for x in positions], pa.binary()), pa.array(docs, pa.list_(pa.int64())),
             pa.array(starts, pa.list_(pa.int64()))],
            ["input_ids", "cumulative_lengths", "position_ids", "doc_ids", "first_tokens"])


def pack_documents(documents: DataFrame, rank_file: str, length: int = 2048, run_tokens: int = 1 << 21) -> DataFrame:
    """Packed rows of ``length`` token ids that hold every token of every document.

    input_ids and position_ids are little-endian 16-bit numbers; positions start
    again at 0 with each segment, and the end is padded. Segment i spans
    ``cumulative_lengths[i]`` to ``[i + 1]`` and holds document ``doc_ids[i]``
    from its token ``first_tokens[i]``. Null and empty texts have no tokens and
    so no segment; repeated rows are packed each. ``run_tokens`` bounds what a
    task holds before it packs.
    """
    with open(rank_file, "rb") as file:
        ranks = file.read()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks)
        pieces, held = [], 0
        for batch in batches:
            for doc_id, cell in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                before = 0
                for tokens in token_parts(encoding, cell.as_py() or ""):
                    for start in range(0, len(tokens), length):
                        pieces.append((doc_id, before + start, tokens[start: start + length]))
                    before, held = before + len(tokens), held + len(tokens)
                    if held >= run_tokens:
                        yield from _packed_batches(pieces, length)
                        pieces, held = [], 0
        yield from _packed_batches(pieces, length)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        packed, "input_ids binary, cumulative_lengths array<int>, position_ids binary, doc_ids array<long>, "
                "first_tokens array<long>")


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` as packed rows, with the tokenizer in ``TOKENIZER_DIR``."""
    return pack_documents(read_table(spark, data_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
