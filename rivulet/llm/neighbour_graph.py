"""Approximate nearest neighbours by cosine, with neighbour graphs.

Equal vectors form one node. Nodes are dealt to shards by a hash, and each shard
gets a graph by NN-descent. It improves a first graph in passes: every node
introduces its neighbours, in both directions, to each other, and each keeps the
nearest it has met, until a pass changes few edges. Queries walk the graph of
every shard greedily: they start at their own node, or in other shards at the
nearest of a few entry nodes, and look at the neighbours of the nearest nodes
found so far, until they have looked behind all of these. The best nodes of all
walks are compared again on the original vectors in double precision.

Building the graphs takes time in proportion to the nodes. Between tasks,
vectors travel as one signed byte per component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.texts import read_documents, written
from rivulet.session import ship_code

NEIGHBOURS = 32             # of each node in the graph
REVERSE = 32                # nodes that point at a node and take part in its introductions
CHANGED = 0.01              # share of new edges in a pass below which the graph is done
INTRODUCED = 5              # nearest of one introduction that a node takes away
SHARD = 16_000              # nodes of a shard, about
BLOCK = 400                 # nodes that are compared with each other for the first graph, at most
DIVISIONS = 4               # of a shard into blocks
HOSTS = 256                 # nodes whose introductions are made in one step
ENTRIES = 512               # nodes of a shard that queries from other shards are compared with first
ENTERED = 16                # nearest of them, where the walk starts
ASKED = 5_000               # queries that search a shard in one task, at most about
TOGETHER = 128              # queries that walk side by side
EXPANDED = 64               # nodes that a walk looks behind in one step
WIDTH = 320                 # nearest nodes found that a walk has looked behind when it ends
COMPARED = 40               # best nodes of a query that are compared exactly
QUERY_EVERY = 50


def usable(vector) -> bool:
    """Whether a vector has a direction: no nulls, no infinities, not all zero."""
    if vector is None or not len(vector):
        return False
    x = np.array(vector, dtype=float)
    return bool(np.isfinite(x).all() and x.any())


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(i, np.array(v, dtype=float)) for i, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                if i is not None and usable(v)]
        codes = [np.round(127 * x / np.abs(x).max()).astype(np.int8).tobytes() for _, x in rows]
        yield pa.RecordBatch.from_pydict({
            "id": pa.array([i for i, _ in rows], pa.int64()),
            "same": pa.array([xxhash.xxh3_128_digest((x + 0.0).tobytes()) for _, x in rows], pa.binary()),
            "code": pa.array(codes, pa.binary())})


def _units(codes) -> np.ndarray:
    x = np.frombuffer(b"".join(codes), dtype=np.int8).reshape(len(codes), -1).astype(np.float32)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _lists(host: np.ndarray, other: np.ndarray, near: np.ndarray, most: int, count: int) -> np.ndarray:
    """One row for each of ``count`` hosts: its ``most`` nearest others, then -1."""
    order = np.lexsort((other, -near, host))
    host, other = host[order], other[order]
    rank = np.arange(len(host)) - np.searchsorted(host, host)
    lists = np.full((count, most), -1, dtype="i4")
    lists[host[rank < most], rank[rank < most]] = other[rank < most]
    return lists


def _both_ways(node: np.ndarray, other: np.ndarray, near: np.ndarray, count: int) -> np.ndarray:
    """Each node's neighbours and up to ``REVERSE`` nodes that have it as one, then -1."""
    back = _lists(other, node, near, REVERSE, count)
    host, rank = np.nonzero(back >= 0)
    pairs = np.unique(np.concatenate([node * count + other, host * count + back[host, rank]]))
    return _lists(pairs // count, pairs % count, np.zeros(len(pairs)), NEIGHBOURS + REVERSE, count)


def _introduce(guests: np.ndarray, units: np.ndarray, most: int) -> tuple:
    """(node, other, near): the ``most`` nearest of each guest among the guests of the same row."""
    met = units[guests]
    near = met @ met.transpose(0, 2, 1)
    near[np.broadcast_to((guests < 0)[:, None, :], near.shape)] = -2
    near[:, np.arange(guests.shape[1]), np.arange(guests.shape[1])] = -2
    most = min(most, guests.shape[1])
    best = np.argpartition(-near, most - 1, axis=2)[:, :, :most]
    near = np.take_along_axis(near, best, axis=2)
    node = np.broadcast_to(guests[:, :, None], best.shape)
    other = np.take_along_axis(np.broadcast_to(guests[:, None, :], (*guests.shape, guests.shape[1])), best, axis=2)
    real = (node >= 0) & (near > -2)
    return node[real].astype("i8"), other[real].astype("i8"), near[real]


def _keep_nearest(node: np.ndarray, other: np.ndarray, near: np.ndarray, count: int) -> tuple:
    """The ``NEIGHBOURS`` nearest of each node, each once, and their first places in the arrays."""
    place = np.unique(node * count + other, return_index=True)[1]
    place = place[np.lexsort((-near[place], node[place]))]
    place = place[np.arange(len(place)) - np.searchsorted(node[place], node[place]) < NEIGHBOURS]
    return node[place], other[place], near[place], place


def _descend(units: np.ndarray) -> tuple:
    """(node, other, near): the graph over the rows of ``units``, by NN-descent."""
    count = len(units)
    # Random planes halve the nodes until each part is one block, anew in each division, so that blocks overlap.
    draw, first = np.random.default_rng(0), []
    for _ in range(DIVISIONS):
        parts = [np.arange(count)]
        while len(parts[0]) > BLOCK:
            planes = draw.normal(size=(len(parts), units.shape[1])).astype("f4")
            parts = [half for part, plane in zip(parts, planes)
                     for half in np.array_split(part[np.argsort(units[part] @ plane)], 2)]
        first += [_introduce(part[None, :], units, NEIGHBOURS) for part in parts]
    node, other, near, _ = _keep_nearest(*map(np.concatenate, zip(*first)), count)
    new = np.ones(len(node), dtype=bool)
    while new.sum() > CHANGED * len(new):
        ways = _both_ways(node, other, near, count)
        # Guests who have all met before learn nothing.
        fresh = np.zeros(count, dtype=bool)
        fresh[node[new]] = fresh[other[new]] = True
        # Hosts with about as many guests go together, so that few places stay empty.
        guests = (ways >= 0).sum(axis=1)
        hosts = np.argsort(guests, kind="stable")
        hosts = hosts[fresh[hosts] & (guests[hosts] > 1)]
        met = [_introduce(ways[some, :guests[some[-1]]], units, INTRODUCED)
               for some in (hosts[at:at + HOSTS] for at in range(0, len(hosts), HOSTS))]
        # Nothing farther than the last neighbour of a full list gets in.
        last = np.full(count, -2, dtype="f4")
        full = np.arange(len(node)) - np.searchsorted(node, node) == NEIGHBOURS - 1
        last[node[full]] = near[full]
        met = [[x[m[2] > last[m[0]]] for x in m] for m in met]
        known = len(node)
        node, other, near = (np.concatenate(column) for column in zip((node, other, near), *met))
        node, other, near, place = _keep_nearest(node, other, near, count)
        new = place >= known
    return node, other, near


def _in_shards(nodes: DataFrame, node: str, shards: int) -> DataFrame:
    return nodes.withColumn("shard", F.pmod(F.xxhash64(node), F.lit(shards)).cast("int"))


def build_graph(nodes: DataFrame) -> DataFrame:
    """(node, other, near): the graphs over the shards of ``nodes`` (node, code)."""
    def build(shard: pa.Table) -> pa.Table:
        ids = shard["node"].to_numpy()
        node, other, near = _descend(_units(shard["code"].to_pylist()))
        return pa.table({"node": ids[node], "other": ids[other], "near": near.astype("f4")})

    shards = nodes.count() // SHARD + 1
    return written(_in_shards(nodes, "node", shards).repartition(shards, "shard").groupBy("shard").applyInArrow(
        build, "node long, other long, near float"), "neighbours")


def _walk(ways: np.ndarray, units: np.ndarray, asked: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, nearness) that a walk for each row of ``asked`` finds from its nodes in ``start``, nearest first.

    Both have -1 and -inf where less is found.
    """
    rows = np.arange(len(asked))[:, None]
    seen = np.zeros((len(asked), len(units) + 1), dtype=bool)        # the last column stands for -1
    found, near = np.full((len(asked), 1), -1, dtype="i4"), np.full((len(asked), 1), -np.inf, dtype="f4")
    behind, next_ = np.ones((len(asked), 1), dtype=bool), start
    turn = np.zeros(seen.shape, dtype="i4")
    while True:
        # Of a node that is met twice in one step, one place stays.
        place = np.broadcast_to(np.arange(next_.shape[1], dtype="i4"), next_.shape)
        turn[rows, next_] = place
        who, at = np.nonzero((next_ >= 0) & ~seen[rows, next_] & (turn[rows, next_] == place))
        seen[who, next_[who, at]] = True
        scores = np.full(next_.shape, -np.inf, dtype="f4")
        scores[who, at] = np.einsum("ij,ij->i", asked[who], units[next_[who, at]])
        found, near = np.hstack([found, next_]), np.hstack([near, scores])
        behind = np.hstack([behind, scores == -np.inf])
        if near.shape[1] > WIDTH:
            best = np.argpartition(-near, WIDTH - 1, axis=1)[:, :WIDTH]
            found, near, behind = (np.take_along_axis(x, best, axis=1) for x in (found, near, behind))
        best = np.argsort(-near, axis=1)
        found, near, behind = (np.take_along_axis(x, best, axis=1) for x in (found, near, behind))
        now = ~behind & (np.cumsum(~behind, axis=1) <= EXPANDED)
        if not now.any():
            return np.where(near > -np.inf, found, -1), near
        behind |= now
        who, at = np.nonzero(now)
        next_ = np.full((len(asked), EXPANDED, ways.shape[1]), -1, dtype="i4")
        next_[who, np.cumsum(now, axis=1)[who, at] - 1] = ways[found[who, at]]
        next_ = next_.reshape(len(asked), -1)


def search_graph(graph: DataFrame, nodes: DataFrame, queries: DataFrame) -> DataFrame:
    """(query, node): the nearest that greedy walks for the nodes in ``queries`` (query) find in all shards."""
    shards, blocks = nodes.count() // SHARD + 1, queries.count() // ASKED + 1

    def search(shard: pa.Table, asked: pa.Table) -> pa.Table:
        parts = [(np.empty(0, "i8"), np.empty(0, "i8"), np.empty(0, "f4"))]
        if shard.num_rows and asked.num_rows:
            shard = shard.sort_by("node")
            ids, units = shard["node"].to_numpy(), _units(shard["code"].to_pylist())
            others = shard["others"].combine_chunks()
            node = np.repeat(np.arange(len(ids)), others.value_lengths().to_numpy())
            other = np.searchsorted(ids, others.flatten().to_numpy())
            ways = _both_ways(node, other, np.einsum("ij,ij->i", units[node], units[other]), len(ids))
            entries = np.random.default_rng(0).permutation(len(ids))[:ENTRIES]
            names, wanted = asked["query"].to_numpy(), _units(asked["query_code"].to_pylist())
            for at in range(0, len(names), TOGETHER):
                name, unit = names[at:at + TOGETHER], wanted[at:at + TOGETHER]
                start = entries[np.argsort(-(unit @ units[entries].T), axis=1)[:, :ENTERED]]
                own = np.minimum(np.searchsorted(ids, name), len(ids) - 1)
                here = ids[own] == name
                start[here] = -1
                start[here, 0] = own[here]
                found, near = _walk(ways, units, unit, start)
                found[ids[found] == name[:, None]] = -1
                who, rank = np.nonzero((found >= 0) & (np.cumsum(found >= 0, axis=1) <= COMPARED))
                parts.append((name[who], ids[found[who, rank]], near[who, rank]))
        return pa.table(dict(zip(("query", "node", "near"), map(np.concatenate, zip(*parts)))))

    lists = graph.groupBy("node").agg(F.collect_list("other").alias("others"))
    linked = nodes.join(lists, "node", "left").select("node", "code", F.coalesce("others", F.array().cast("array<long>")).alias("others"))
    sent = _in_shards(linked, "node", shards).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    codes = nodes.select(F.col("node").alias("query"), F.col("code").alias("query_code"))
    asked = queries.join(codes, "query").select(
        "query", "query_code", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    tasks = min(10_000, shards * blocks)
    found = sent.repartition(tasks, "shard", "block").groupBy("shard", "block").cogroup(
        asked.repartition(tasks, "shard", "block").groupBy("shard", "block")).applyInArrow(
        search, "query long, node long, near float")
    best = Window.partitionBy("query").orderBy(F.desc("near"), "node")
    return written(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= COMPARED).select(
        "query", "node"), "neighbours")


def _cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            a, b = (np.array(batch.column(i).to_pylist(), dtype=float) for i in (2, 3))
            # Squares of very small or large components would leave the range of doubles.
            a, b = (x / np.abs(x).max(axis=1, keepdims=True) for x in (a, b))
            cosine = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(cosine)],
                                             names=["query", "node", "score"])


def nearest_vectors(vectors: DataFrame, is_query, count: int = 5, vec_id: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` nearest rows found for each query row.

    ``is_query`` is a condition on the column ``id``. Every row but the query's own
    is a candidate; ties go to the smaller id. Rows with a null id, or a vector
    that is null, zero or has null or non-finite components, take no part. All
    vectors have the same number of components. Other columns are ignored. Fewer
    candidates than ``count`` are all returned; an empty table gives no rows.
    """
    ship_code(vectors.sparkSession)
    source = vectors.select(F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{vector}`").alias("vector"))
    rows = written(source.mapInArrow(_nodes, "id long, same binary, code binary"), "neighbours")
    # A node is named by the smallest id of its equal vectors.
    nodes = written(rows.groupBy("same").agg(F.min(F.struct("id", "code")).alias("first")).select(
        "same", F.col("first.id").alias("node"), "first.code"), "neighbours")
    named = rows.select("id", "same").join(nodes.select("same", "node"), "same").select("id", "node")
    by_id = Window.partitionBy("node").orderBy("id")
    # A query needs at most so many of the equal vectors of a node, and one more if it is among them.
    members = written(named.withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= count + 1).select(
        "node", F.col("id").alias("member")), "neighbours")
    queries = written(named.where(is_query).select(F.col("id").alias("query_id"), F.col("node").alias("query")), "neighbours")
    graph_nodes = nodes.select("node", "code")
    walked = queries.select("query").distinct()
    near = search_graph(build_graph(graph_nodes), graph_nodes, walked).union(walked.select("query", "query"))
    original = source.join(nodes.select(F.col("node").alias("id")), "id", "left_semi")
    pairs = near.join(original.withColumnRenamed("id", "node"), "node").join(
        original.select(F.col("id").alias("query"), F.col("vector").alias("query_vector")), "query")
    scored = pairs.select("query", "node", "vector", "query_vector").mapInArrow(
        _cosines, "query long, node long, score double")
    # Few nodes per distinct query vector go on, so that many equal queries stay cheap.
    best = Window.partitionBy("query").orderBy(F.desc("score"), "member")
    listed = scored.join(members, "node").withColumn("n", F.row_number().over(best)).where(F.col("n") <= count + 1)
    mine = Window.partitionBy("query_id").orderBy(F.desc("score"), "member")
    return queries.join(listed.select("query", "member", "score"), "query").where("member <> query_id").withColumn(
        "rank", F.row_number().over(mine)).where(F.col("rank") <= count).select(
        "query_id", "rank", F.col("member").alias("vec_id"), "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(read_documents(spark, folder, "embeddings"), F.col("id") % QUERY_EVERY == 0)
