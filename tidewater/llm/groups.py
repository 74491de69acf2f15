"""Components of texts that are alike, from keys that candidates share.

Two texts are candidates if they share a key.  A key that many texts share may
join a large group of copies or texts that only have a passage in common, so
pairs are never listed.  Each text first meets one head that it shares most keys
with, which settles most groups of copies.  Where texts of different components
still share a key, blocks of texts are compared with blocks by matrix products,
and every text of a group meets all texts outside its component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.graph import components
from tidewater.llm.prefilter import likely_in
from tidewater.llm.shares import join_back, shares_held
from tidewater.llm.words import row_slices

#: Turns a column of texts into the distinct items of every text, the row of each item, and the number of items by row.
Sets = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]

#: Characters of text on either side of a block, where every text counts for some more.
BLOCK_CHARS, TEXT_CHARS = 1 << 20, 512


def overlaps(left: pa.Array, right: pa.Array, sets: Sets) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of the intersections and of the unions of two columns of texts, row by row."""
    (ia, ra, na), (ib, rb, nb) = sets(left), sets(right)
    items, rows = np.concatenate([ia, ib]), np.concatenate([ra, rb])
    order = np.lexsort((items, rows))
    items, rows = items[order], rows[order]
    both = np.bincount(rows[1:][(items[1:] == items[:-1]) & (rows[1:] == rows[:-1])], minlength=len(left))
    return both, na + nb - both


def _confirm(batches: Iterator[pa.RecordBatch], sets: Sets, percent: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in row_slices([batch["text"], batch["other_text"]]):
            part = batch.slice(a, b - a)
            both, either = overlaps(part["text"], part["other_text"], sets)
            yield part.filter(pa.array(100 * both >= percent * either)).select(["node", "other"])


def _joined_by(left: pa.Array, right: pa.Array, sets: Sets, percent: float) -> np.ndarray:
    """For every text of ``left`` and then of ``right``, a position that it is linked to over pairs of both sides."""
    (ia, ra, na), (ib, rb, nb) = sets(left), sets(right)
    shared = np.intersect1d(ia, ib)
    both = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(shared), 4096):
        some = shared[at : at + 4096]
        held = []
        for items, rows, n in ((ia, ra, len(left)), (ib, rb, len(right))):
            column = np.minimum(np.searchsorted(some, items), len(some) - 1)
            there = some[column] == items
            matrix = np.zeros((n, len(some)), np.float32)
            matrix[rows[there], column[there]] = 1
            held.append(matrix)
        both += held[0] @ held[1].T
    linked = 100 * both >= percent * (na[:, None] + nb[None, :] - both)
    root = np.arange(len(left) + len(right))
    while True:
        of_left, of_right = root[: len(left)], root[len(left) :]
        new_left = np.minimum(of_left, np.where(linked, of_right[None, :], len(root)).min(axis=1))
        new_right = np.minimum(of_right, np.where(linked, new_left[:, None], len(root)).min(axis=0))
        after = np.concatenate([new_left, new_right])
        if (after == root).all():
            return root
        root = after


def _linked_in_block(block: pa.Table, sets: Sets, percent: float) -> pa.Table:
    sides = [block.filter(block[side]) for side in ("left", "right")]
    names = np.concatenate([np.asarray(t["node"]) for t in sides])
    if len(sides[0]) and len(sides[1]):
        root = _joined_by(*(t["text"].combine_chunks() for t in sides), sets, percent)
    else:
        root = np.arange(len(names))
    linked = names != names[root]
    return pa.table({"node": names[linked], "other": names[root][linked]})


def _undecided(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts that share a segment with one of another component, by the ``group`` that such segments join them to, and the group's extent.

    A text is in one group however many segments it shares, so it travels once.
    """
    named = buckets.join(labels.select("node", "component"), "node")
    mixed = named.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.min("node").alias("first"), shares_held("node").alias("held"))
    apart = join_back(named, mixed.filter("low != high").select("bucket", "first", "held"), ["bucket"], "node")
    members = components(apart, "node", "first").withColumnRenamed("component", "group").join(labels, "node").checkpoint()
    parts = members.groupBy("group", "component").agg(F.sum("chars").alias("chars"), shares_held("node").alias("held"))
    groups = parts.groupBy("group").agg(
        F.sum("chars").alias("all_chars"), F.max_by("component", F.struct("chars", "component")).alias("main"),
        (F.sum("chars") - F.max("chars")).alias("rest_chars"), F.bit_or("held").alias("held"))
    return join_back(members, groups, ["group"], "node")


def _blocks(members: DataFrame) -> DataFrame:
    """Deal groups to blocks in which every member outside the largest component meets every other member.

    A text that stands on both sides of a block travels there once.
    """
    rest, whole = (F.ceil(F.col(c) / BLOCK_CHARS) for c in ("rest_chars", "all_chars"))
    place = F.xxhash64("node")
    placed = members.select("group", "node", (F.col("component") != F.col("main")).alias("outside"), rest.alias("rest"), whole.alias("whole"),
                            F.pmod(place, rest).alias("own_across"), F.pmod(place, whole).alias("own_down"))
    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)) for n in ("rest", "whole")]
    right = placed.withColumn("across", every[0]).select(
        "group", "node", (F.col("outside") & (F.col("across") == F.col("own_across"))).alias("left"), F.lit(True).alias("right"),
        "across", F.col("own_down").alias("down"))
    left = placed.filter("outside").withColumn("down", every[1]).filter("down != own_down").select(
        "group", "node", F.lit(True).alias("left"), F.lit(False).alias("right"), F.col("own_across").alias("across"), "down")
    return left.union(right)


def alike_components(keys: DataFrame, texts: Callable[[DataFrame], DataFrame], sets: Sets, percent: float) -> DataFrame:
    """Return ``node, component`` for nodes that links lead to others: the smallest node that they lead to.

    ``keys`` holds ``node, bucket``, one row for every key of a node.  Two texts are
    linked if they share a key and the intersection of their sets has at least
    ``percent`` percent of the union.  ``texts`` gives ``node, text``, once each, for a
    table of nodes; only those that share a key are asked for.
    """
    # Most keys occur once, so rows stay narrow and travel once until those are gone.
    shared = keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), shares_held("node").alias("held")).filter("n > 1").drop("n").checkpoint()
    buckets = join_back(likely_in(keys, "bucket", shared), shared, ["bucket"], "node").checkpoint()
    whole = texts(buckets.select("node").distinct()).persist()

    # One head for all keys that it has, so that the members of a large group meet few of them.
    heads = buckets.groupBy("bucket").agg(F.min_by("node", F.xxhash64("node")).alias("head"), shares_held("node").alias("held"))
    met = join_back(buckets, heads, ["bucket"], "node").filter("node != head").groupBy("node", "head").agg(F.count(F.lit(1)).alias("times"))
    first = met.groupBy("node").agg(F.max_by("head", F.struct("times", "head")).alias("other"))
    other = whole.select(F.col("node").alias("other"), F.col("text").alias("other_text"))
    both = first.join(other, "other").join(whole, "node")
    links = both.mapInArrow(lambda b: _confirm(b, sets, percent), "node long, other long").checkpoint()
    labels = whole.select("node", (F.length("text") + TEXT_CHARS).alias("chars")).join(components(links, "node", "other"), "node", "left")
    labels = labels.withColumn("component", F.coalesce("component", "node"))

    blocks = _blocks(_undecided(buckets, labels)).join(whole, "node").groupBy("group", "across", "down")
    in_blocks = blocks.applyInArrow(lambda t: _linked_in_block(t, sets, percent), "node long, other long")
    joined = components(links.union(in_blocks), "node", "other")
    whole.unpersist()
    return joined
