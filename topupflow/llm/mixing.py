"""Mixing a corpus to target weights by iterative proportional fitting.

Targets say which share of the words each source, language and topic should
have, one list per dimension. Raking finds cell weights that meet all lists at
once: the words of every combination of levels are scaled to one dimension's
targets after the other, again and again, until all hold. No cell can give more
words than it has. The ratio of a cell's weight to its words is the chance with
which each of its documents is sampled.

Sources are many and change with the corpus, so those that a mix does not name
get targets by a rule: in proportion to the square root of their words. A source
that fills a third of the corpus is cut back, whichever it is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.llm.tables import read_table

OTHER = "*"
# What marks a text's topic; the first that applies counts, else it is prose.
TOPIC_MARKS = {
    "legal": ("icensed under", "opyright", "All rights reserved"),
    "table": (" | ",),
}


@dataclass(frozen=True)
class Mix:
    """Target shares per dimension; ``*`` stands for all levels not named.

    Languages and topics that are not named count as one level. Each source is
    a level, and those not named get their own parts of the share of ``*``.
    ``kept_share`` is how much of all words the sample should have.
    """

    source: dict[str, float]
    lang: dict[str, float]
    topic: dict[str, float]
    kept_share: float


BALANCED = Mix(source={OTHER: 1.0},
               lang={"en": 0.55, "fr": 0.16, "de": 0.16, "es": 0.12, OTHER: 0.01},
               topic={"legal": 0.03, "table": 0.07, OTHER: 0.90}, kept_share=0.7)


def topic() -> Column:
    """A document's topic by the phrases in its whole text."""
    text, found = F.coalesce("text", F.lit("")), F.lit("prose")
    for name, marks in reversed(TOPIC_MARKS.items()):
        some = F.lit(False)
        for mark in marks:
            some = some | text.contains(mark)
        found = F.when(some, name).otherwise(found)
    return found


def word_count() -> Column:
    """Words of the text, counted by the spaces between them."""
    text = F.trim(F.coalesce("text", F.lit("")))
    return F.when(text == "", 0).otherwise(1 + F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))))


def rake(words: np.ndarray, targets: list[np.ndarray], total: float, rounds: int = 200) -> np.ndarray:
    """Cell weights that sum to ``total`` and meet the target share of every level.

    ``words`` has one axis per dimension. Levels without words drop out and the
    shares of the others grow in proportion. No weight exceeds its cell's words,
    so targets that ask for more than there is are met as far as possible.
    """
    weights = words.astype(float)
    for _ in range(rounds):
        before = weights.copy()
        for axis, shares in enumerate(targets):
            others = tuple(k for k in range(words.ndim) if k != axis)
            wanted = np.where(words.sum(axis=others) > 0, shares, 0)
            have = weights.sum(axis=others)
            factor = np.divide(wanted * total, have * max(wanted.sum(), 1e-12), out=np.zeros_like(have),
                               where=have > 0)
            weights = weights * np.expand_dims(factor, others)
        weights = np.minimum(weights, words)
        if np.abs(weights - before).sum() <= 1e-9 * max(total, 1):
            break
    return weights


def deal_by_root(words: np.ndarray, total: float) -> np.ndarray:
    """``total`` words dealt out by the square root of each source's words.

    A source that has fewer gives all, and the others make up for it.
    """
    dealt, roots = np.zeros(len(words)), np.sqrt(words)
    order = np.argsort(words)
    # Roots of this source and all larger ones.
    remaining = np.cumsum(roots[order][::-1])[::-1]
    for k, rest in zip(order, remaining, strict=True):
        if words[k] > 0:
            dealt[k] = min(words[k], total * roots[k] / rest)
            total -= dealt[k]
    return dealt


def source_targets(names: list[str | None], words: np.ndarray, mix: Mix) -> np.ndarray:
    """The target share of each source, given the words it has."""
    total = mix.kept_share * words.sum()
    named = np.array([name in mix.source and name != OTHER for name in names], bool)
    shares = np.array([mix.source[name] if known else 0.0 for name, known in zip(names, named, strict=True)])
    shares[~named] = deal_by_root(words[~named], mix.source.get(OTHER, 0.0) * total) / max(total, 1e-12)
    return shares


def _level(value: Column, shares: dict[str, float]) -> Column:
    """The index of a level in its list of targets; that of ``*``, or one more, if it is not named."""
    names = [*shares]
    found = F.lit(names.index(OTHER) if OTHER in names else len(names))
    for number, name in enumerate(names):
        found = F.when(value == name, number).otherwise(found) if name != OTHER else found
    return found


def sampling_chances(documents: DataFrame, mix: Mix) -> DataFrame:
    """The calibrated chance of each cell: of_source, lang_level, topic_level, chance.

    Only word totals of the cells reach the driver, a few per source. A level
    that is not named in a list without ``*`` has a target of nothing.
    """
    cell = ["of_source", "lang_level", "topic_level"]
    totals = documents.select(
        F.col("source").alias("of_source"), _level(F.col("lang"), mix.lang).alias("lang_level"),
        _level(topic(), mix.topic).alias("topic_level"), word_count().alias("words"),
    ).groupBy(cell).agg(F.sum("words").alias("words")).toArrow().sort_by([(c, "ascending") for c in cell])
    sources = totals["of_source"].combine_chunks().dictionary_encode(null_encoding="encode")
    at = sources.indices.to_numpy(), totals["lang_level"].to_numpy(), totals["topic_level"].to_numpy()
    words = np.zeros((len(sources.dictionary), *(len(s) + (OTHER not in s) for s in (mix.lang, mix.topic))))
    words[at] = totals["words"].to_numpy()
    targets = [source_targets(sources.dictionary.to_pylist(), words.sum(axis=(1, 2)), mix)] + [
        np.array([*s.values()] + [0.0] * (OTHER not in s)) for s in (mix.lang, mix.topic)]
    weights = rake(words, targets, mix.kept_share * words.sum())
    # Documents without words weigh nothing; their cell decides, and is kept if it has no words at all.
    chances = np.divide(weights, words, out=np.ones(words.shape), where=words > 0)
    return documents.sparkSession.createDataFrame(totals.select(cell).append_column("chance", pa.array(chances[at])))


def _with_chance(documents: DataFrame, mix: Mix) -> DataFrame:
    """Each document as the struct ``row``, with its ``chance`` and whether it is ``sampled``."""
    chances = F.broadcast(sampling_chances(documents, mix))
    cells = documents.select(
        F.struct("*").alias("row"), F.col("source").alias("source"), _level(F.col("lang"), mix.lang).alias("lang"),
        _level(topic(), mix.topic).alias("topic"), _drawn().alias("drawn"))
    same = (cells["source"].eqNullSafe(chances["of_source"]) & (cells["lang"] == chances["lang_level"])
            & (cells["topic"] == chances["topic_level"]))
    return cells.join(chances, same, "left").select(
        "row", "chance", (F.col("drawn") < F.col("chance")).alias("sampled"))


def _drawn() -> Column:
    """An even draw from 0 to 1 that a rerun repeats."""
    return F.pmod(F.xxhash64("doc_id", "text", F.lit("mix")), F.lit(2**40)) / float(2**40)


def sample_mix(documents: DataFrame, mix: Mix) -> DataFrame:
    """The sampled documents with all their columns."""
    return _with_chance(documents, mix).where("sampled").select("row.*")


def mixing_plan(documents: DataFrame, mix: Mix) -> DataFrame:
    """Per document: source, lang, topic, words, its chance, and whether it is sampled."""
    described = documents.select("doc_id", "source", "lang", "text", topic().alias("topic"),
                                 word_count().alias("n_words"))
    return _with_chance(described, mix).select(
        *(f"row.{c}" for c in ("doc_id", "source", "lang", "topic", "n_words")), "chance", "sampled")


def balanced_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sampling decision for every document under the balanced mix."""
    return mixing_plan(read_table(spark, data_dir, "documents"), BALANCED)
