"""Trie of conversations that begin alike, built by halving depths.

A prefix is named without walking it turn by turn: all conversations are cut at
half their depth, what lies above the cut names the root of what follows below,
and both halves are cut again the same way, all of them at once. After as many steps as the
depth has binary digits, every turn knows the name of the prefix before it. Totals
take the same cuts backwards: the totals of lower tries are grafted onto the
nodes above their cut, from single levels up to the whole depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.session import materialize

# Conversation ids are put into lists of this id range each before lists are joined.
_ID_RANGE = 1 << 16
_TOTALS = ("n_leaves", "saved_bytes")


@dataclass
class PrefixTrie:
    """``nodes``: one row per distinct opening of conversations. ``ends``: where each conversation ends.

    A node is named by its smallest member and its depth. Columns of nodes: conv_id,
    depth, parent_conv_id, n_convs (members), n_children, n_leaves (childless nodes in its
    subtree, itself included) and saved_bytes (bytes of text that its subtree
    repeats). Columns of ends: node, depth, conv_id.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame) -> PrefixTrie:
    """Build the trie of ``turns(conv_id, turn, role, text)`` for the ids in ``conversations(conv_id)``.

    Turns are ordered by ``turn``, nulls first, then by role and text. A null role
    or text counts as empty; repeated rows are turns of their own. Conversations without turns end at the
    root, which has depth 0. Without any conversation there are no nodes.
    """
    paths = materialize(spark, _paths(spark, turns), "trie-paths")
    deepest = paths.agg(F.max("depth")).first()[0] or 0
    n_convs, smallest = conversations.agg(F.count_distinct("conv_id"), F.min("conv_id")).first()
    ends = paths.where("is_last").select("node", "depth", "conv_id")
    unheard = conversations.select("conv_id").where("conv_id is not null").distinct().join(
        ends.select("conv_id"), "conv_id", "left_anti")
    ends = ends.union(unheard.select(F.lit(smallest).cast("long"), F.lit(0), "conv_id"))

    own = paths.where("conv_id = node").select("node", "depth", "parent", "n_convs", "n_bytes")
    children = own.groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = own.join(children, ["node", "depth"], "left").fillna(0, ["n_children"])
    nodes = materialize(spark, nodes, "trie-nodes")
    totals = _graft(spark, paths, nodes, deepest)
    below = nodes.drop("n_bytes").join(totals, ["node", "depth"]).select(
        F.col("node").alias("conv_id"), "depth", F.coalesce("parent", F.lit(smallest)).alias("parent_conv_id"),
        "n_convs", "n_children", *_TOTALS)
    root = below.where("depth = 1").agg(
        F.lit(smallest).cast("long").alias("conv_id"), F.lit(0).alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        F.lit(n_convs).cast("long").alias("n_convs"), F.count("*").alias("n_children"),
        F.coalesce(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.coalesce(F.sum("saved_bytes"), F.lit(0)).alias("saved_bytes"))
    return PrefixTrie(root.where("conv_id is not null").union(below), ends)


def _paths(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """One row per turn: the node it leads to, that node's parent and size, and whether the conversation ends there."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), role, text))
    named = materialize(spark, turns.where("conv_id is not null").select(
        "conv_id", place.alias("depth"), F.xxhash64(role, text).alias("turn_1"), F.xxhash64(F.lit(1), text, role).alias("turn_2"),
        F.octet_length(text).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("root_1"), F.lit(0).cast("long").alias("root_2")),
        "trie-turns")
    size = 1 << max((named.agg(F.max("depth")).first()[0] or 1) - 1, 0).bit_length()
    while size > 1:
        named = _cut_at_half(named, size)
        size //= 2
    key = ["depth", "root_1", "root_2", "turn_1", "turn_2"]
    groups = named.groupBy(*key).agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs"))
    along = Window.partitionBy("conv_id").orderBy("depth")
    return named.join(groups, key).select(
        "conv_id", "depth", "node", "n_convs", "n_bytes", F.lag("node").over(along).alias("parent"),
        F.lead("node").over(along).isNull().alias("is_last"))


def _cut_at_half(turns: DataFrame, size: int) -> DataFrame:
    """Cut tries of ``size`` levels in two: what lies above the cut names the roots of the lower ones.

    A sequence's name is the sum without carry of hashes that hold each turn's
    place, 128 bits in all, so equal names mean equal sequences.
    """
    place = (F.col("depth") - 1) % size
    trie = Window.partitionBy("conv_id", F.floor((F.col("depth") - 1) / size))
    for i in (1, 2):
        above = F.bit_xor(F.when(place < size // 2, F.xxhash64(F.lit(i), place, "turn_1", "turn_2"))).over(trie)
        turns = turns.withColumn(f"above_{i}", above)
    return turns.select("conv_id", "depth", "turn_1", "turn_2", "n_bytes", *(
        F.when(place < size // 2, F.col(f"root_{i}")).otherwise(F.xxhash64(f"root_{i}", f"above_{i}")).alias(f"root_{i}")
        for i in (1, 2)))


def _graft(spark: SparkSession, paths: DataFrame, nodes: DataFrame, deepest: int) -> DataFrame:
    """Sum leaves and repeated bytes over each node's subtree: ``(node, depth, n_leaves, saved_bytes)``."""
    totals = nodes.select("node", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_bytes"))
    parents = nodes.select("node", "depth", "parent")
    height = 1
    while height < deepest:
        # Lower tries begin right below each cut; their totals go to every node of the upper trie on the way there.
        trie = F.floor((F.col("depth") - 1) / height)
        lower = totals.where((F.col("depth") - 1) % (2 * height) == height).join(parents, ["node", "depth"]).groupBy(
            F.col("parent").alias("conv_id"), (trie - 1).alias("trie")).agg(*(F.sum(c).alias(c) for c in _TOTALS))
        upper = paths.select("conv_id", trie.alias("trie"), "node", "depth")
        grafted = lower.join(upper, ["conv_id", "trie"]).select("node", "depth", *_TOTALS)
        totals = totals.union(grafted).groupBy("node", "depth").agg(*(F.sum(c).alias(c) for c in _TOTALS))
        totals = materialize(spark, totals, "trie-totals")
        height *= 2
    return totals


def digest_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ending conversations, as ascending ids with commas: ``(conv_id, depth, ends_sha256)``.

    Ids are listed per range first, so that a node with very many reaches its
    task as few rows, which are hashed one after the other.
    """
    part = F.floor(F.col("conv_id") / _ID_RANGE)
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    lists = ends.groupBy("node", "depth", part.alias("part")).agg(ids.alias("ids"))
    return lists.repartition("node", "depth").sortWithinPartitions("node", "depth", "part").mapInArrow(
        _digest, "conv_id long, depth int, ends_sha256 string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, done, current, state = ["conv_id", "depth", "ends_sha256"], [], None, None
    for batch in batches:
        for node, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("node", "depth", "ids"))):
            if current == (node, depth):
                state.update(b",")
            else:
                if current:
                    done.append((*current, state.hexdigest()))
                current, state = (node, depth), hashlib.sha256()
            state.update(ids.encode())
        if done:
            yield _rows(done, names)
            done = []
    if current:
        yield _rows([(*current, state.hexdigest())], names)


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.string()))], names)


def trie_report(spark: SparkSession, turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """All nodes, each with the digest of the conversations that end there."""
    trie = build_prefix_trie(spark, turns, conversations)
    nothing = hashlib.sha256().hexdigest()
    return trie.nodes.join(digest_ends(trie.ends), ["conv_id", "depth"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))
