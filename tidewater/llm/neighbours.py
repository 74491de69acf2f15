"""Approximate nearest neighbours by cosine, with one navigable small-world graph per shard.

Equal vectors are stored once, with the ids that can rank.  Distinct vectors
are dealt evenly to shards of a bounded size.  Each shard is one row: its
vectors and, for every layer of its graph, flat arrays of neighbours.  Blocks of
queries and shards are stored once, every task reads some of both, and the best
of every shard are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.words import MULTIPLIER, U64, mix
from tidewater.session import checkpoint_dir

#: Vectors in a shard, queries searched together, and blocks of queries that a task reads.
SHARD, BLOCK, TASK_BLOCKS = 8192, 512, 4
#: Links of a node in upper layers (twice as many in the lowest), and the width of the search there.
LINKS, WIDTH = 16, 256

_INDEX = "shard int, size int, members array<array<long>>, vectors binary, layers array<struct<nodes:binary,links:binary>>"


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _nearest(x: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest others of every row, nearest first, in blocks of rows."""
    out = np.empty((len(x), count), np.int32)
    for a in range(0, len(x), 512):
        near = x[a : a + 512] @ x.T
        near[np.arange(len(near)), np.arange(a, a + len(near))] = -np.inf
        best = np.argpartition(-near, count - 1, axis=1)[:, :count]
        order = np.argsort(-np.take_along_axis(near, best, axis=1), axis=1, kind="stable")
        out[a : a + 512] = np.take_along_axis(best, order, axis=1)
    return out


def _links(x: np.ndarray, links: int) -> np.ndarray:
    """Neighbour arrays of one layer, -1 where a node has fewer.

    A near node is linked unless it lies closer to a node already linked, so
    links point in all directions; backward links fill the other half.
    """
    n, room = len(x), min(2 * links, len(x) - 1)
    out = np.full((n, 2 * links), -1, np.int32)
    if room < 1:
        return out
    near = _nearest(x, room)
    for a in range(0, n, 1024):
        mine = near[a : a + 1024]
        around = x[mine]
        own = np.einsum("nkd,nd->nk", around, x[a : a + 1024])
        between = around @ around.transpose(0, 2, 1)
        taken = np.zeros(mine.shape, bool)
        for k in range(room):
            closest = np.where(taken[:, :k], between[:, k, :k], -np.inf).max(axis=1, initial=-np.inf)
            taken[:, k] = (own[:, k] >= closest) & (taken[:, :k].sum(axis=1) < links)
        order = np.argsort(~taken, axis=1, kind="stable")[:, :links]  # pruned ones fill what is left
        out[a : a + 1024, : order.shape[1]] = np.take_along_axis(mine, order, axis=1)
    to, source = out[:, :links].ravel(), np.repeat(np.arange(n), links)
    source, to = source[to >= 0], to[to >= 0]
    order = np.argsort(to, kind="stable")
    source, to = source[order], to[order]
    place = np.arange(len(to)) - np.searchsorted(to, to)
    fits = place < links
    out[to[fits], links + place[fits]] = source[fits]
    return out


def build_layers(x: np.ndarray, links: int = LINKS) -> list[tuple[np.ndarray, np.ndarray]]:
    """The graph over unit vectors ``x``, top layer first: the nodes of each layer and their neighbour arrays.

    A node reaches each further layer with chance 1 in ``links``, by a fixed
    hash of its place, so a shard that is built again is the same.
    """
    chance = mix(np.arange(len(x), dtype=U64) * U64(MULTIPLIER)).astype(np.float64) / 2.0**64
    top = np.floor(-np.log(np.maximum(chance, 1e-18)) / np.log(links)).astype(int)
    layers = []
    for level in range(top.max(initial=0), -1, -1):
        nodes = np.flatnonzero(top >= level).astype(np.int32)
        near = _links(x[nodes], links)
        layers.append((nodes, np.where(near >= 0, nodes[near], -1).astype(np.int32)))
    return layers


def _beam(x: np.ndarray, asked: np.ndarray, links: np.ndarray, start: np.ndarray, width: int, steps: int = 4) -> np.ndarray:
    """Search one layer for all queries at once; returns ``width`` nodes per query, best first, -1 for none.

    ``links`` has a row for every vector of the shard.  Each step opens the
    ``steps`` best nodes not yet opened, until the best ``width`` are all open.
    """
    q = len(asked)
    width = max(width, start.shape[1])
    seen = np.zeros((q, len(x) + 1), bool)
    seen[:, -1] = True
    nodes = np.full((q, width), -1, np.int32)
    nodes[:, : start.shape[1]] = start
    near = np.full((q, width), -np.inf, np.float32)
    near[:, : start.shape[1]] = np.where(start >= 0, np.einsum("qkd,qd->qk", x[start], asked), -np.inf)
    np.put_along_axis(seen, start, True, axis=1)
    is_open = nodes < 0
    active = np.arange(q)
    while len(active):
        waiting = np.where(is_open[active], -np.inf, near[active])
        best = np.argpartition(-waiting, min(steps, width) - 1, axis=1)[:, :steps]
        some = np.isfinite(np.take_along_axis(waiting, best, axis=1))
        go = some.any(axis=1)
        active, best, some = active[go], best[go], some[go]
        if not len(active):
            break
        rows = active[:, None]
        opened = np.where(some, nodes[rows, best], -1)
        is_open[rows, best] = True
        found = np.where(opened[:, :, None] >= 0, links[opened], -1).reshape(len(active), -1)
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[seen[rows, found]] = -1
        seen[rows, found] = True
        score = np.where(found >= 0, np.einsum("qkd,qd->qk", x[found], asked[active]), -np.inf).astype(np.float32)
        all_near = np.concatenate([near[active], score], axis=1)
        keep = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
        near[active] = np.take_along_axis(all_near, keep, axis=1)
        nodes[active] = np.take_along_axis(np.concatenate([nodes[active], found], axis=1), keep, axis=1)
        is_open[active] = np.take_along_axis(np.concatenate([is_open[active], found < 0], axis=1), keep, axis=1)
    order = np.argsort(-near, axis=1, kind="stable")
    return np.take_along_axis(nodes, order, axis=1)


def search_layers(x: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], asked: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """Descend from the top layer; each layer's best nodes start the search of the next."""
    at = np.tile(layers[0][0][:1], (len(asked), 1))
    for i, (nodes, near) in enumerate(layers):
        links = np.full((len(x), near.shape[1]), -1, np.int32)
        links[nodes] = near
        at = _beam(x, asked, links, at, width if i == len(layers) - 1 else 8)
    return at


def _build(table: pa.Table) -> pa.Table:
    vectors = np.asarray(table["vector"].combine_chunks().flatten(), np.float64).reshape(len(table), -1)
    layers = build_layers(_unit(vectors).astype(np.float32))
    stored = [{"nodes": a.tobytes(), "links": b.tobytes()} for a, b in layers]
    return pa.table({
        "shard": pa.array(table["shard"][:1].to_pylist(), pa.int32()), "size": pa.array([vectors.shape[1]], pa.int32()),
        "members": pa.array([table["members"].to_pylist()], pa.list_(pa.list_(pa.int64()))), "vectors": pa.array([vectors.tobytes()], pa.binary()),
        "layers": pa.array([stored], pa.list_(pa.struct([("nodes", pa.binary()), ("links", pa.binary())]))),
    })


def _valid(vectors: DataFrame, ident: str, vector: str) -> DataFrame:
    """Ids and vectors without those that have no direction."""
    named = vectors.select(F.col(ident).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return named.filter(F.col("id").isNotNull() & finite & F.exists("vector", lambda v: v != 0))


def build_index(vectors: DataFrame, ident: str = "vec_id", vector: str = "embedding", keep: int = 6, shard: int = SHARD) -> DataFrame:
    """Index every vector: one row per shard.

    Of equal vectors the ``keep`` smallest ids are stored, which is enough for
    searches of up to ``keep - 1`` neighbours.  Vectors that are null, all zero
    or hold null or non-finite numbers take no part, nor do rows with a null
    id.  Vectors of different lengths lie in different shards.
    """
    checkpoint_dir(vectors.sparkSession)
    same = Window.partitionBy("key_a", "key_b").orderBy("id")
    keyed = _valid(vectors, ident, vector).select("*", F.xxhash64("vector").alias("key_a"), F.xxhash64(F.lit(1), "vector").alias("key_b"))
    firsts = keyed.distinct().withColumn("n", F.row_number().over(same)).filter(F.col("n") <= keep)
    distinct = firsts.groupBy("key_a", "key_b").agg(F.first("vector").alias("vector"), F.sort_array(F.collect_list("id")).alias("members")).checkpoint()
    shards = -(-distinct.count() // shard)
    dealt = distinct.withColumn("shard", F.pmod(F.hash("key_b"), F.lit(max(1, shards)))).withColumn("size", F.size("vector"))
    return dealt.select("size", "shard", "members", "vector").groupBy("size", "shard").applyInArrow(_build, _INDEX)


def _search(batches: Iterator[pa.RecordBatch], count: int, width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch[name][i] for name in batch.schema.names}
            size = row["size"].as_py()
            vectors = np.frombuffer(row["vectors"].as_py(), np.float64).reshape(-1, size)
            asked = row["asked"].values
            ids = np.asarray(asked.field("id"))
            wanted = np.asarray(asked.field("vector").flatten()).reshape(len(ids), size)
            unit, x = _unit(wanted), _unit(vectors)
            layers = [
                (nodes := np.frombuffer(layer["nodes"], np.int32), np.frombuffer(layer["links"], np.int32).reshape(len(nodes), -1))
                for layer in row["layers"].as_py()
            ]
            found = search_layers(x.astype(np.float32), layers, unit.astype(np.float32), width)
            lengths, members, hits = np.linalg.norm(vectors, axis=1), row["members"].as_py(), []
            for q, nodes, one in zip(ids.tolist(), found, wanted):
                nodes = nodes[nodes >= 0]
                scores = vectors[nodes] @ one / (lengths[nodes] * np.linalg.norm(one))
                last = np.sort(scores)[-min(len(scores), count + 1)]  # each node has an id that is not the query's, but for one
                near = [(-s, m) for node, s in zip(nodes.tolist(), scores.tolist()) if s >= last for m in members[node] if m != q]
                hits += [(q, m, -s) for s, m in sorted(near)[:count]]
            columns = zip(*hits) if hits else [[]] * 3
            kinds = (pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["query_id", "vec_id", "score"])


def nearest(queries: DataFrame, index: DataFrame, ident: str = "vec_id", vector: str = "embedding", count: int = 5, width: int = WIDTH) -> DataFrame:
    """The ``count`` nearest vectors found for each query: ``query_id, rank, vec_id, score``.

    A query never finds its own id.  Scores are cosines of the original vectors
    in double precision; ties go to the smaller id.  Every shard is searched,
    so work is the number of queries times the number of shards.
    """
    asked = _valid(queries, ident, vector).dropDuplicates(["id"])
    blocks = max(1, -(-asked.count() // BLOCK))
    size = F.size("vector").alias("size")
    packed = asked.groupBy(size, F.pmod(F.hash("id"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("id", "vector")).alias("asked"))
    packed = packed.repartition(-(-blocks // TASK_BLOCKS)).checkpoint()
    # Copies of the queries for every shard would outgrow the table, and a broadcast of them the driver.
    pairs = index.checkpoint().hint("shuffle_replicate_nl").join(packed, "size")
    found = pairs.mapInArrow(lambda b: _search(b, count, width), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
