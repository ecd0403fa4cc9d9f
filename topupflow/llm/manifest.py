"""A Merkle manifest of a dataset: one root digest, and a proof for every record.

Each record is a leaf, the digest of its fields. The leaves of a language form a
binary hash tree, and the roots of all languages form another. Whoever holds the
root can check any record with its proof alone, the digests beside its path.

Trees are handled in superblocks of 1024 neighbouring nodes. Going up, a
superblock is reduced to one node, and these nodes form the next, much smaller
stage. Going down, each superblock is cogrouped with the nodes that its proofs
need from outside it. One task then has everything for its leaves: it finishes the
local tree, joins the proofs and folds them. No task and no driver step holds more
than a superblock, however large a language is.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topupflow.llm.tables import read_table, staged

HEIGHT = 10  # Levels of a superblock's tree, which has up to 2**HEIGHT leaves.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

OUTER_SCHEMA = "tree string, block long, subroot string, root string, path array<string>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 over all fields: ``-`` for null, else the UTF-8 length, a colon and the value."""
    def written(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(written, fields)).cast("binary"), 256)


def digest(*nodes: str) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def with_positions(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each node's ``position`` in its ``tree``, from 0, and the tree's ``size``.

    Ranges of the order are counted and then numbered each by itself, so a tree
    with most of the nodes spreads over many tasks.
    """
    ranged = staged(nodes.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()), "ranges")
    in_tree = Window.partitionBy("tree")
    earlier = in_tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("tree", "range").count().select(
        "tree", "range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"),
        F.sum("count").over(in_tree).alias("size"))
    inside = Window.partitionBy("tree", "range").orderBy(*order)
    numbered = ranged.join(ranges, ["tree", "range"]).withColumn("position", F.col("before") + F.row_number().over(inside) - 1)
    return staged(numbered.drop("range", "before"), "positions")


def _by_superblock(nodes: DataFrame, height: int):
    return nodes.withColumn("block", F.shiftright("position", height)).groupBy("tree", "block")


def local_tree(nodes: pd.DataFrame, height: int) -> list[list[str]]:
    """The levels of a superblock, from its nodes up; a node without a partner is digested alone."""
    levels = [nodes["node"].tolist()]
    for _ in range(min(height, (int(nodes["size"].iloc[0]) - 1).bit_length())):
        below = levels[-1]
        levels.append([digest(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


def local_path(levels: list[list[str]], place: int) -> list[str]:
    """What a node is digested with on each level, marked ``<`` or ``>`` for its side; '' for nothing."""
    path = []
    for level in levels[:-1]:
        beside = place ^ 1
        path.append(("<" if beside < place else ">") + level[beside] if beside < len(level) else "")
        place >>= 1
    return path


def fold(node: str, path: list[str]) -> str:
    """The root that a node and its path lead to."""
    for step in path:
        node = digest(step[1:], node) if step.startswith("<") else digest(node, step[1:])
    return node


def climb(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The stages of nodes up to one node per tree, ``nodes`` first."""
    def reduce_superblock(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        top = local_tree(block.sort_values("position"), height)[-1]
        size = -(-int(block["size"].iloc[0]) // 2**height)
        return pd.DataFrame({"tree": key[0], "position": key[1], "size": size, "node": top,
                             "below_tree": key[0], "below_block": key[1]})

    stages = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while len(stages) == 1 or largest > 1:
        narrow = stages[-1].select("tree", "position", "size", "node")
        stages.append(staged(_by_superblock(narrow, height).applyInPandas(
            reduce_superblock, "tree string, position long, size long, node string, below_tree string, below_block long"),
            "superblocks"))
        largest = -(-largest // 2**height)
    return stages


def descend(nodes: DataFrame, outer: DataFrame, height: int, are_subroots: bool = False) -> DataFrame:
    """The paths of the superblocks below, from those of the superblocks that ``nodes`` are in."""
    def extend(block: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        levels, (_, _, subroot, root, path) = local_tree(block, height), outside.iloc[0]
        return pd.DataFrame({
            "tree": block["below_tree"], "block": block["below_block"],
            "subroot": block["node"] if are_subroots else subroot, "root": root,
            "path": [local_path(levels, i) + list(path) for i in range(len(block))]})

    return staged(_by_superblock(nodes, height).cogroup(outer.groupBy("tree", "block"))
                  .applyInPandas(extend, OUTER_SCHEMA), "paths")


def prove(leaves: DataFrame, outer: DataFrame, height: int) -> DataFrame:
    """Each leaf with the digest of its proof, and the root that ``presented`` leads to with it."""
    def finish(block: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        levels, (_, _, subroot, root, path) = local_tree(block, height), outside.iloc[0]
        paths = [local_path(levels, i) + list(path) for i in range(len(block))]
        return pd.DataFrame({
            "id": block["id"], "leaf": block["node"], "subroot": subroot, "root": root,
            "proof_sha256": [digest(*(step[1:] for step in p)) for p in paths],
            "folded_root": [fold(leaf, p) for leaf, p in zip(block["presented"], paths, strict=True)]})

    return _by_superblock(leaves, height).cogroup(outer.groupBy("tree", "block")).applyInPandas(
        finish, "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string")


def build_manifest(documents: DataFrame, presented: Column | None = None, height: int = HEIGHT) -> DataFrame:
    """The manifest of ``documents``, and whether ``presented`` records pass it.

    ``presented`` gives the ``record_digest`` of each record as someone hands it
    over, by default as it is here. Documents are ordered by doc_id in their
    language, languages by their UTF-8 bytes, null first in both. Null fields
    differ from empty ones. Rows that repeat an id are leaves of their own.

    Returns doc_id, leaf, subroot (of the language), root, proof_sha256 (of the
    digests beside the path, from the leaf up), folded_root and verified.
    """
    spark, leaf = documents.sparkSession, record_digest(*map(F.col, FIELDS))
    leaves = with_positions(documents.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), "doc_id",
        F.col("doc_id").cast("string").alias("id"), leaf.alias("node"),
        (leaf if presented is None else presented).alias("presented")), "doc_id", "node")
    *inner, subroots = climb(leaves.drop("doc_id"), height)
    subroots = with_positions(subroots.select(F.lit("").alias("tree"), "node", "below_tree", "below_block"), "below_tree")
    *upper, top = climb(subroots, height)
    root = top.select("node").first()
    outer = spark.createDataFrame([("", 0, None, root[0], [])] if root else [], OUTER_SCHEMA)
    for stage in reversed(upper):
        outer = descend(stage, outer, height, are_subroots=stage is subroots)
    for stage in reversed(inner[1:]):
        outer = descend(stage, outer, height)
    return prove(inner[0], outer, height).select(
        F.col("id").cast(documents.schema["doc_id"].dataType).alias("doc_id"), "leaf", "subroot", "root", "proof_sha256",
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def tamper_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of the documents, tried on a copy in which every seventh length or so is off by one."""
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    n_chars = F.col("n_chars") + F.when(altered, 1).otherwise(0)
    fields = [n_chars if name == "n_chars" else F.col(name) for name in FIELDS]
    return build_manifest(read_table(spark, data_dir, "documents"), record_digest(*fields))
