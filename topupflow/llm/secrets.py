"""Secrets in whole texts, by known patterns and by compression novelty.

Three patterns find credentials of known shapes. Other secrets have no shape,
but they have a place, near words such as *key* or *password*, and they cannot
be guessed from anything around them. So each string in such a place is
compressed with a zstandard dictionary made of the surrounding text and of the
identifiers that are common in such places throughout the corpus. A path, a
variable name or a word shrinks; a secret costs nearly all of its bytes.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.llm.tables import read_table, staged

KINDS = ("assign", "access", "hex", "novel")
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
LONG_HEX = re.compile(r"[0-9a-f]{32,}")
SENSITIVE_WORDS = ("key", "secret", "token", "passw", "credential", "auth", "bearer", "private", "pwd")
SENSITIVE = re.compile("|".join(SENSITIVE_WORDS), re.IGNORECASE | re.ASCII)
# A string starts after anything that cannot be part of it, such as the = of NAME=value,
# or after a line break written as \n; = belongs to it only as padding at its end.
STRING = re.compile(r"(?:(?<![A-Za-z0-9+/_-])(?!(?<=\\)[nrt])|(?<=\\[nrt]))"
                    r"[A-Za-z0-9+/_-]{8,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
# Shorter strings than this count only where they are assigned to something.
FREE_LENGTH = 12
ASSIGNMENT = re.compile(r"""[=:]\s*["']?\Z""")
# Words and short numbers with separators, as in a path, a slug or a variable's name.
WORDS = re.compile(r"(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4})(?:[-_/+]+(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4}))*[-_/+]*")
# How far after a sensitive word a string may start.
REACH = 40
# What stands between the lines of a wrapped key or the parts of a signed token.
CONTINUED = re.compile(r"[ \t\r]*\n[ \t]*|(?:\\r)?\\n|\.")
SURROUNDING = 400
# Share of a candidate's bytes that compression must fail to save.
LEAST_NOVELTY = 0.85
LONGEST_PIECE = 63
MAX_IDENTIFIERS = 4000
WHOLE_NAME = "(?<![A-Za-z0-9_+])[A-Za-z_]{4,40}(?![A-Za-z0-9_+])"


def known_spans(text: str, lowered: str) -> list[tuple[int, int, int]]:
    """Start, kind number and end of each string of a known shape."""
    spans = []
    if any(word in lowered for word in ("passw", "secret", "token", "api")):
        spans += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in LONG_HEX.finditer(text)]
    return sorted(spans)


def may_be_random(value: str, assigned: bool) -> bool:
    """Whether a string mixes letters and digits, or both cases, more than names do."""
    if WORDS.fullmatch(value):
        return False
    lower, upper, digit = (any(map(f, value)) for f in (str.islower, str.isupper, str.isdigit))
    if len(value) < FREE_LENGTH:
        return assigned and lower and upper and digit
    # In names made of words, the case changes about twice in six letters.
    turns = sum(a.islower() != b.islower() for a, b in pairwise(value))
    return digit and (lower or upper) or lower and upper and turns >= 0.4 * (len(value) - 1)


def candidates(text: str, lowered: str) -> list[dict]:
    """Strings that may be random in sensitive places, with the text around them.

    Every string that starts within reach of a sensitive word counts, also on a
    later line, and so do the further lines or parts of a string that counts.
    """
    if not any(word in lowered for word in SENSITIVE_WORDS):
        return []
    places = [m.end() for m in SENSITIVE.finditer(text)]
    found, last_end = [], None
    for m in STRING.finditer(text, places[0]) if places else ():
        start, end = m.span()
        if not may_be_random(m[0], ASSIGNMENT.search(text, max(0, start - 3), start) is not None):
            continue
        near = start - places[bisect_right(places, start) - 1] <= REACH
        if near or last_end is not None and CONTINUED.fullmatch(text, last_end, start):
            around = text[max(0, start - SURROUNDING): start] + " " + text[end: end + SURROUNDING]
            found.append({"start": start, "value": m[0], "around": around.replace(m[0], " ")})
            last_end = end
    return found


def scan(documents: DataFrame) -> DataFrame:
    """doc_id, known spans and candidates of every whole text."""
    schema = ("doc_id long, known array<struct<start: long, kind: int, end: long>>, "
              "candidates array<struct<start: long, value: string, around: string>>")
    known_type = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
    candidate_type = pa.list_(pa.struct([("start", pa.int64()), ("value", pa.string()), ("around", pa.string())]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, possible = [], []
            for cell in batch.column("text"):
                text = cell.as_py() or ""
                lowered = text.lower()
                known.append([dict(zip(("start", "kind", "end"), s, strict=True)) for s in known_spans(text, lowered)])
                possible.append(candidates(text, lowered))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(known, known_type), pa.array(possible, candidate_type)],
                ["doc_id", "known", "candidates"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scanned, schema)


def common_identifiers(scanned: DataFrame) -> bytes:
    """The words and names most common around candidates, the commonest last.

    Names with digits are left out whole: a secret that was copied into many
    documents, or a wrapped one that surrounds each of its lines, must not
    become part of the dictionary.
    """
    words = scanned.select(F.explode("candidates.around").alias("around")).select(
        F.explode(F.regexp_extract_all("around", F.lit(WHOLE_NAME), F.lit(0))).alias("word"))
    top = words.groupBy("word").count().where("count > 1").orderBy(F.desc("count"), "word").limit(MAX_IDENTIFIERS)
    return " ".join(row[0] for row in reversed(top.collect())).encode()


def novelty(value: str, around: str, identifiers: bytes) -> float:
    """Bytes that ``value`` adds to the compressed text, as a share of its length.

    Long values are compressed in pieces. From 64 bytes on, zstandard also saves
    bits on letters that merely come from a small alphabet, as in a hexadecimal
    key, although nothing predicts them.
    """
    dictionary = zstandard.ZstdCompressionDict(identifiers + b" " + around.encode("utf-8", "replace"),
                                               dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=False)
    data = value.encode()
    n_pieces = math.ceil(len(data) / LONGEST_PIECE)
    cuts = [len(data) * k // n_pieces for k in range(n_pieces + 1)]
    added = sum(len(compressor.compress(data[a:b])) for a, b in pairwise(cuts))
    return (added - n_pieces * len(compressor.compress(b""))) / len(data)


def find_secrets(documents: DataFrame) -> DataFrame:
    """Secrets of every document: counts by kind and all spans.

    Spans are ``kind:start:end`` in code points, end exclusive, ordered by start
    and then kind (assign, access, hex, novel); a string can have several kinds.
    base_sha256 is the hash of the known shapes' spans alone. Null texts count
    as empty and have none; repeated rows are reported each.
    """
    scanned = staged(scan(documents), "secret-candidates")
    identifiers = common_identifiers(scanned)
    schema = ("doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, "
              "n_novel long")

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                known = [(s["start"], s["kind"], s["end"]) for s in row["known"]]
                novel = [(c["start"], 3, c["start"] + len(c["value"])) for c in row["candidates"]
                         if novelty(c["value"], c["around"], identifiers) >= LEAST_NOVELTY]
                base, spans = (",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(x))
                               for x in (known, known + novel))
                counts = [sum(s[1] == k for s in known) for k in range(3)]
                rows.append((row["doc_id"], *counts, hashlib.sha256(base.encode()).hexdigest(), spans, len(novel)))
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
            names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_novel"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return scanned.mapInArrow(reported, schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every row of ``documents``."""
    return find_secrets(read_table(spark, data_dir, "documents"))
