"""Connected components of a large graph of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shares import join_back, shares_held
from tidewater.llm.words import U64, mix
from tidewater.session import checkpoint_dir

#: Links that one task joins at a time.
CHUNK = 1 << 20


def local_roots(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of some links with one node of its component, the first in a random order."""
    nodes = np.unique(np.concatenate([left, right]))
    # Roots in the order of ids would shorten a long chain by one node in every round.
    nodes = nodes[np.argsort(mix(nodes.view(U64)))]
    by_id = np.argsort(nodes)
    ends = [by_id[np.searchsorted(nodes, side, sorter=by_id)] for side in (left, right)]
    root = np.arange(len(nodes))
    while True:
        a, b = (root[end] for end in ends)
        if (a == b).all():
            return nodes, nodes[root]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        held.append([np.asarray(c) for c in batch.columns])
        size += len(batch)
        if size >= CHUNK:
            yield _star(held)
            held, size = [], 0
    if size:
        yield _star(held)


def _star(held: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(map(pa.array, local_roots(*map(np.concatenate, zip(*held))))), ["node", "root"])


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``node, component``: the smallest node that each node is linked to over any path.

    Tasks join up to ``CHUNK`` links at a time and name a root for each node.  A
    node with roots from several tasks links these roots, and such links are
    joined in the next round; there are fewer each time.  Only their number
    reaches the driver.  Rows with a null end are ignored; without links the
    result is empty.
    """
    checkpoint_dir(links.sparkSession)
    links = links.select(F.col(left).cast("long").alias("node"), F.col(right).cast("long").alias("other")).dropna().checkpoint()
    rounds = []
    while (n := links.count()) or not rounds:
        stars = links.coalesce(max(1, n // CHUNK)).mapInArrow(_stars, "node long, root long")
        roots = stars.groupBy("node").agg(F.collect_set("root").alias("roots")).checkpoint()  # at most one for each task
        rounds.append(roots.select("node", F.col("roots")[0].alias("root")))
        links = roots.filter("size(roots) > 1").select(F.explode("roots").alias("node"), F.col("roots")[0].alias("other")).filter("node != other")
    labels = rounds.pop()
    while rounds:
        later = labels.select(F.col("node").alias("root"), F.col("root").alias("later"))
        labels = rounds.pop().join(later, "root", "left").select("node", F.coalesce("later", "root").alias("root"))
    least = labels.groupBy("root").agg(F.min("node").alias("component"), shares_held("node").alias("held"))
    return join_back(labels, least, ["root"], "node").select("node", "component")
