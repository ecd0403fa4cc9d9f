"""Near-duplicate documents by fast similarity sketches.

Two documents are linked when their sets of five-word shingles overlap by 75 %
or more, and linked documents form groups.

Each set gets a sketch of fixed length in which two sets agree at about the
share of their overlap. A sketch is filled in rounds: every shingle is hashed
to a place and a value, and a place keeps its smallest value, values of earlier
rounds first. A long text fills all places in a round or two. In the second
half of the rounds all shingles go for one given place, so that even a set of
one shingle fills every coordinate. Sketches are cut into bands; sets that
agree on a whole band are candidates, and every link is confirmed on the full
sets of whole texts.

Equal sets are first folded into one. Within a band's bucket, all members are
compared with one hub, the member that shares most buckets with others. Only
members that are then still in different groups are compared with each other:
first by longer sketches, which tell an overlap of 75 % from one of 65 % with
near certainty, then on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topupflow.llm.components import connected_components
from topupflow.llm.membership import likely_listed
from topupflow.llm.tables import read_table, staged
from topupflow.llm.textarrays import TextBlock, constants, mix, shingle_hashes, text_blocks

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# A link at 75 % shares one of 64 bands of 6 with a chance above 0.999996.
BANDS, BAND_ROWS = 64, 6
PLACES = BANDS * BAND_ROWS
# One bit of each of so many coordinates. Two sets with an overlap of s agree in
# a share of (1 + s) / 2 of them; 84.5 % is four standard deviations below what
# a link at 75 % gives.
LONG_PLACES = 2048
LEAST_EQUAL_BITS = round(0.845 * LONG_PLACES)
_UNFILLED = np.uint64(2**64 - 1)


def shingle_sets(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, the text of each, and a key unique to both."""
    begin, end, first = block.words()
    hashes, owners = shingle_hashes(mix(block.range_hash(begin, end)), first, SHINGLE_WORDS)
    keys, at = np.unique(mix(hashes + owners.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)),
                         return_index=True)
    return hashes[at], owners[at], keys


def sketch_sets(hashes: np.ndarray, owners: np.ndarray, n_sets: int, n_places: int = PLACES) -> np.ndarray:
    """Fast similarity sketches, one row of ``n_places`` coordinates per set."""
    sketches = np.full((n_sets, n_places), _UNFILLED)
    flat, owners = sketches.ravel(), owners.astype(np.int64)
    for step in range(2 * n_places):
        drawn = mix(hashes + np.uint64((step + 1) * 0x9E3779B97F4A7C15 & (2**64 - 1)))
        if step < n_places:
            places = ((drawn >> np.uint64(40)) * np.uint64(n_places) >> np.uint64(24)).astype(np.int64)
        else:
            places = step - n_places
        values = np.uint64(step << 40) | drawn & np.uint64(2**40 - 1)
        np.minimum.at(flat, owners * n_places + places, values)
        # Later values are larger and change no filled place, so an occasional look suffices.
        if step < 4 or step % 8 == 0:
            unfilled = (sketches == _UNFILLED).any(axis=1)[owners]
            hashes, owners = hashes[unfilled], owners[unfilled]
            if not len(hashes):
                break
    return sketches


def sketch_documents(documents: DataFrame) -> DataFrame:
    """doc_id, size of the shingle set, a 128-bit key of the set, and its band hashes.

    Texts without words have size 0 and no bands.
    """
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = constants(PLACES, 41).reshape(BANDS, BAND_ROWS)
        numbers = constants(BANDS, 43)
        for batch in batches:
            for block in text_blocks(batch, max_texts=4000):
                hashes, owners, _ = shingle_sets(block)
                sizes = np.bincount(owners, minlength=len(block))
                set_keys = np.zeros((2, len(block)), np.uint64)
                np.add.at(set_keys[0], owners, hashes)
                np.add.at(set_keys[1], owners, mix(hashes + np.uint64(1)))
                filled = np.flatnonzero(sizes)
                numbered = np.cumsum(sizes > 0) - 1
                coordinates = sketch_sets(hashes, numbered[owners], len(filled))
                bands = mix((coordinates.reshape(-1, BANDS, BAND_ROWS) * factors).sum(axis=2, dtype=np.uint64)
                            + numbers)
                ends = np.append(0, np.cumsum(sizes > 0) * BANDS).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.rows.start, len(block)), pa.array(sizes),
                     pa.array(set_keys[0].view(np.int64)), pa.array(set_keys[1].view(np.int64)),
                     pa.ListArray.from_arrays(ends, pa.array(bands.ravel().view(np.int64)))],
                    ["doc_id", "n_shingles", "key_a", "key_b", "bands"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketched, "doc_id long, n_shingles long, key_a long, key_b long, bands array<long>")


def long_sketches(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and the ``bits`` of a longer sketch for the listed documents."""
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, max_texts=500):
                hashes, owners, _ = shingle_sets(block)
                coordinates = sketch_sets(hashes, owners, len(block), LONG_PLACES)
                bits = np.packbits(mix(coordinates) >> np.uint64(63) == 1, axis=1).view(np.int64)
                ends = np.arange(len(block) + 1, dtype=np.int32) * bits.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.rows.start, len(block)),
                     pa.ListArray.from_arrays(ends, pa.array(bits.ravel()))], ["doc_id", "bits"])

    return (likely_listed(documents.select(F.col("doc_id").cast("long"), "text"), ids, "doc_id")
            .join(ids, "doc_id").dropDuplicates(["doc_id"]).mapInArrow(sketched, "doc_id long, bits array<long>"))


def confirm_links(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets overlap enough."""
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b"))
    texts = likely_listed(documents.select(F.col("doc_id").cast("long"), "text"), ids, "doc_id")

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left in text_blocks(batch, "text_a"):
                rows = batch.slice(left.rows.start, len(left))
                right = next(text_blocks(rows, "text_b", block_bytes=2**62))
                owners, keys = shingle_sets(left)[1:]
                others, other_keys = shingle_sets(right)[1:]
                _, shared, _ = np.intersect1d(keys, other_keys, assume_unique=True, return_indices=True)
                common = np.bincount(owners[shared], minlength=len(left))
                union = (np.bincount(owners, minlength=len(left)) + np.bincount(others, minlength=len(left)) - common)
                linked = (common > 0) & (100 * common >= SIMILARITY_PERCENT * union)
                yield rows.select(["a", "b"]).filter(pa.array(linked))

    with_a = pairs.join(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a")
    with_both = with_a.join(texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b")
    return with_both.select("a", "b", "text_a", "text_b").mapInArrow(confirmed, "a long, b long")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """The near-duplicate group of every document.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group)
    and kept (whether the document is that one). Null, empty and wordless texts
    are linked with nothing. Rows without a doc_id join no group: they are kept
    and have no component_id. Rows that repeat a doc_id share its group.
    """
    sketches = staged(sketch_documents(documents), "sketches")
    sets = sketches.where("n_shingles > 0 and doc_id is not null").groupBy("key_a", "key_b").agg(
        F.min("doc_id").alias("first_id"))
    first = sketches.join(sets.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id")
    bucket = Window.partitionBy("band")
    members = staged(
        first.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
        .withColumn("others", F.count("*").over(bucket) - 1).where("others > 0"), "band-members")

    similar = (f"100 * least(n_a, n_b) >= {SIMILARITY_PERCENT} * greatest(n_a, n_b)")
    contacts = members.groupBy("doc_id").agg(F.sum("others").alias("contacts"))
    hub = F.max(F.struct("contacts", (-F.col("doc_id")).alias("minus_id"), F.col("n_shingles").alias("n"))).over(bucket)
    spokes = staged(
        members.join(contacts, "doc_id").withColumn("hub", hub)
        .select((-F.col("hub.minus_id")).alias("a"), F.col("doc_id").alias("b"),
                F.col("hub.n").alias("n_a"), F.col("n_shingles").alias("n_b"))
        .where("a != b and " + similar).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct(), "hub-pairs")
    links = staged(confirm_links(spokes, documents), "hub-links")

    groups = connected_components(links)
    grouped = (members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .withColumn("component", F.coalesce("component", "doc_id"))
               .withColumn("apart", F.min("component").over(bucket) != F.max("component").over(bucket))
               .where("apart").select("band", "doc_id", "n_shingles", "component"))
    grouped = staged(grouped, "split-buckets")
    codes = sketches.select("doc_id", F.expr("transform(bands, x -> cast(x >> 32 as int))").alias("codes"))
    apart = grouped.select("doc_id").distinct()
    longer = staged(long_sketches(documents, apart).join(codes, "doc_id").dropDuplicates(["doc_id"]), "long-sketches")
    sketched = grouped.join(longer, "doc_id")
    left, right = (sketched.select("band", F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"),
                                   F.col("component").alias(f"group_{x}"), F.col("bits").alias(f"bits_{x}"),
                                   F.col("codes").alias(f"codes_{x}"))
                   for x in "ab")
    equal_bits = " + ".join(f"bit_count(~(bits_a[{k}] ^ bits_b[{k}]))" for k in range(LONG_PLACES // 64))
    rest = (left.join(right, "band")
            .where(f"a < b and group_a != group_b and {similar} and {equal_bits} >= {LEAST_EQUAL_BITS}"
                   # Of the buckets that two members share, only one reports them.
                   " and array_intersect(codes_a, codes_b)[0] = cast(band >> 32 as int)")
            .select("a", "b").distinct().join(spokes, ["a", "b"], "left_anti"))
    more = staged(confirm_links(staged(rest, "cross-pairs"), documents), "cross-links")

    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    return (sketches.join(sets, ["key_a", "key_b"], "left")
            .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every row of ``documents``."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
