"""Toxicity scores from confirmed toxic examples and unlabelled text.

Moderators confirm toxic documents but rarely vouch that a text is clean, so
the classifier learns from positives and unlabelled text only. Its loss is the
non-negative positive-unlabelled risk: with the class prior p, the share of
toxic text hidden in the unlabelled sample is subtracted from the loss on the
negative side, and training steps back whenever that corrected loss falls
below zero, which is where a plain estimator starts to overfit.

The features are words and word beginnings, hashed into buckets and weighted
by how much commoner they are in toxic documents than in the whole corpus. The
fit itself runs in numpy on a sample of bounded size; scoring covers every whole
text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.llm.tables import read_table
from topupflow.llm.textarrays import LETTERS, TextBlock, mix, text_blocks

BUCKET_BITS = 20
PREFIX_BYTES = range(4, 10)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier: weights of the chosen feature buckets, and a bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def table(self) -> np.ndarray:
        dense = np.zeros(1 << BUCKET_BITS, np.float32)
        dense[self.buckets] = self.weights
        return dense


def word_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature buckets of a block's words and word beginnings, the text of each, and words per text."""
    begin, end, first = block.words(LETTERS)
    counts = np.diff(first)
    texts = np.repeat(np.arange(len(counts)), counts)
    hashes, owners = [block.range_hash(begin, end)], [texts]
    for size in PREFIX_BYTES:
        longer = end - begin > size
        start = begin[longer]
        hashes.append(block.range_hash(start, start + size) + np.uint64(size))
        owners.append(texts[longer])
    buckets = mix(np.concatenate(hashes)) >> np.uint64(64 - BUCKET_BITS)
    return buckets.astype(np.int64), np.concatenate(owners), counts


def _damping(counts: np.ndarray) -> np.ndarray:
    """Long texts repeat every word more often; divide by the root of their length."""
    return 5 / np.sqrt(counts + 10)


def score_texts(batch: pa.RecordBatch, model: ToxicityModel, table: np.ndarray) -> np.ndarray:
    """The score from 0 to 1 of each text of a batch; a text without words gets the bias's score."""
    scores = np.zeros(batch.num_rows)
    for block in text_blocks(batch):
        buckets, owners, counts = word_features(block)
        total = np.bincount(owners, table[buckets], len(block)) * _damping(counts) + model.bias
        scores[block.rows] = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
    return scores


def fit_risk(values: np.ndarray, rows: np.ndarray, columns: np.ndarray, positive: np.ndarray,
             unlabelled: np.ndarray, n_columns: int, prior: float, steps: int = 300, rate: float = 0.05
             ) -> tuple[np.ndarray, float]:
    """Minimise the non-negative positive-unlabelled risk of a linear classifier.

    The sparse matrix is given by ``values`` at (``rows``, ``columns``). A row of
    the unlabelled sample may also be a confirmed one. The loss is the sigmoid
    loss and the steps are Adam's.
    """
    n, n_pos, n_unl = len(positive), max(1, positive.sum()), max(1, unlabelled.sum())
    weights = np.append(np.full(n_columns, 0.1), -2.0)
    mean, square = np.zeros(n_columns + 1), np.zeros(n_columns + 1)
    for step in range(1, steps + 1):
        margin = weights[-1] + np.bincount(rows, values * weights[columns], n)
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        slope = chance * (1 - chance)
        negative_risk = chance[unlabelled].sum() / n_unl - prior * chance[positive].sum() / n_pos
        on_positive, on_unlabelled = prior * slope * positive / n_pos, slope * unlabelled / n_unl
        pull = on_unlabelled - 2 * on_positive if negative_risk >= 0 else on_positive - on_unlabelled
        gradient = np.append(np.bincount(columns, values * pull[rows], n_columns)
                             + 1e-5 * weights[:-1], pull.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def training_sample(documents: DataFrame, labels: DataFrame, max_positive: int, max_unlabelled: int
                    ) -> DataFrame:
    """Text of at most so many confirmed documents and of an unlabelled sample of all.

    The flags ``positive`` and ``unlabelled`` say which; a document can be both.

    Both are picked by a hash of the document id, so a rerun picks the same.
    The list of picked ids is bounded by the two parameters and is broadcast.
    """
    def picked(ids: DataFrame, most: int, positive: bool) -> DataFrame:
        return (ids.where("doc_id is not null").select("doc_id").distinct()
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
                .select("doc_id", F.lit(positive).alias("positive"), F.lit(not positive).alias("unlabelled")))

    confirmed = picked(labels.where("toxic = 1"), max_positive, True)
    ids = (confirmed.union(picked(documents, max_unlabelled, False))
           .groupBy("doc_id").agg(F.max("positive").alias("positive"), F.max("unlabelled").alias("unlabelled")))
    return documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id").drop("doc_id")


def feature_counts(documents: DataFrame, among: np.ndarray | None = None) -> pd.DataFrame:
    """In how many documents each feature ``bucket`` occurs: ``n_docs``, at most a million rows.

    Bucket -1 stands for the number of documents. ``among`` lists the buckets to
    count, if not all; others only cost time.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = np.zeros(1 << BUCKET_BITS, np.int64), 0
        wanted = np.full(1 << BUCKET_BITS, among is None)
        if among is not None:
            wanted[among[among >= 0]] = True
        for batch in batches:
            seen += batch.num_rows
            for block in text_blocks(batch):
                buckets, owners, _ = word_features(block)
                used = wanted[buckets]
                pairs = np.unique(owners[used] << BUCKET_BITS | buckets[used])
                np.add.at(counts, pairs & ((1 << BUCKET_BITS) - 1), 1)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(found, -1)), pa.array(np.append(counts[found], seen))], ["bucket", "n_docs"])

    return (documents.select("text").mapInArrow(counted, "bucket long, n_docs long")
            .groupBy("bucket").agg(F.sum("n_docs").alias("n_docs")).toPandas())


def train(documents: DataFrame, labels: DataFrame, max_positive: int = 20_000,
          max_unlabelled: int = 20_000, max_features: int = 20_000) -> ToxicityModel:
    """Train on documents whose label is toxic and a sample of all ``documents``.

    Features are chosen and weighed by their counts over all ``documents``.
    Only labels of 1 are learnt from; the share of ones among the labels is
    the class prior. Without any confirmed document, every text scores low.
    """
    known = labels.where("toxic is not null").agg(F.avg("toxic")).first()[0]
    prior = min(0.9, max(0.001, float(known or 0)))
    sample = training_sample(documents, labels, max_positive, max_unlabelled)

    toxic = feature_counts(sample.where("positive"))
    toxic = toxic[toxic["n_docs"] >= 3]
    counts = toxic.merge(feature_counts(documents, toxic["bucket"].to_numpy()), on="bucket", suffixes=("_toxic", ""))
    # Bucket -1 carries the number of documents.
    totals = counts[counts["bucket"] == -1]
    counts = counts[counts["bucket"] >= 0]
    if counts.empty:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -3.0)
    counts["lift"] = (np.log((counts["n_docs_toxic"] + 0.5) / (totals["n_docs_toxic"].item() + 1))
                      - np.log((counts["n_docs"] + 0.5) / (totals["n_docs"].item() + 1)))
    counts["use"] = counts["lift"] * np.sqrt(counts["n_docs_toxic"])
    chosen = (counts[counts["lift"] > 1].sort_values(["use", "bucket"], ascending=[False, True])
              .head(max_features).sort_values("bucket"))
    if chosen.empty:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -3.0)
    buckets, lifts = chosen["bucket"].to_numpy(), chosen["lift"].to_numpy()

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.full(1 << BUCKET_BITS, -1, np.int32)
        slots[buckets] = np.arange(len(buckets))
        for batch in batches:
            for block in text_blocks(batch):
                features, owners, counts = word_features(block)
                used = slots[features] >= 0
                pairs, times = np.unique(owners[used] << BUCKET_BITS | slots[features[used]], return_counts=True)
                rows, columns = pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)
                values = (times * lifts[columns] * _damping(counts)[rows]).astype(np.float32)
                ends = np.searchsorted(rows, np.arange(len(block) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(block.rows.start, len(block)) for c in ("positive", "unlabelled")),
                     pa.ListArray.from_arrays(ends, pa.array(columns.astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(values))],
                    ["positive", "unlabelled", "columns", "values"])

    rows = sample.mapInArrow(vectors, "positive boolean, unlabelled boolean, columns array<int>, values array<float>"
                             ).toArrow()
    columns = rows.column("columns").combine_chunks()
    weights, bias = fit_risk(
        rows.column("values").combine_chunks().flatten().to_numpy().astype(np.float64),
        np.repeat(np.arange(len(columns)), columns.value_lengths().to_numpy(zero_copy_only=False)),
        columns.flatten().to_numpy(), *(rows.column(c).to_numpy().astype(bool) for c in ("positive", "unlabelled")),
        len(buckets), prior)
    return ToxicityModel(buckets, weights * lifts, bias)


def held_out_fold(folds: int = 5) -> Column:
    """True for the share of documents kept apart to judge the classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` for every row, null and empty texts included."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.table()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score_texts(batch, model, table))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scored, "doc_id long, score double")


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Documents that score below the threshold, with all their columns."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.table()
        for batch in batches:
            yield batch.filter(pa.array(score_texts(batch, model, table) < threshold))

    return documents.mapInArrow(kept, documents.schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier that never saw the held-out fold.

    Columns: doc_id, held_out, score, and predicted (1 from a score of 0.5).
    """
    documents, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    seen = ~held_out_fold()
    model = train(documents.where(seen), labels.where(seen))
    return score(documents, model).select(
        "doc_id", held_out_fold().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
