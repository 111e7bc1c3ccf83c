"""Exact search for the largest inner products, with ball trees.

Components become integers in steps of 1/``STEPS``, so scores are exact. Rows are
dealt to shards by a hash, and each shard gets a ball tree: its rows are halved
again and again, and every node keeps the centre and radius of a ball around
its rows. A ball bounds the inner products of the rows in it.

Queries go down a tree level by level and drop the branches whose bound is below
the lowest of their best scores so far. They visit the leaves that remain in the
order of their bounds, in doubling steps, so that one matrix product serves all
queries that are at the same leaf. Shards are searched in waves of growing size;
each wave starts from the scores that the earlier ones reached.
"""

from __future__ import annotations

import io

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.texts import read_documents, written
from rivulet.llm.vectors import as_matrix, is_finite
from rivulet.session import ship_code

STEPS = 256
LARGEST = 2.0 ** 62         # components beyond this many steps count as this many
SHARD = 50_000              # vectors of a shard, about
BLOCK = 20_000              # queries that search a shard together, at most about
LEAF = 200                  # vectors of a leaf, at most
WAVE = 8                    # how many times more shards than all before it a wave has
QUERY_EVERY = 50

_FOUND = "query_id long, vec_id long, score long"


class BallTree:
    """A balanced ball tree: the nodes of level n cut the ordered rows into 2**n equal parts."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]):
        self.ids, self.rows, self.levels = ids, rows, levels

    @staticmethod
    def cuts(count: int, level: int) -> np.ndarray:
        return np.arange(2 ** level + 1) * count // 2 ** level

    @classmethod
    def build(cls, ids: np.ndarray, rows: np.ndarray) -> BallTree:
        order, points, levels = np.arange(len(rows)), rows.astype(float), []
        depth = max(0, int(np.ceil(np.log2(max(1, len(rows)) / LEAF))))
        for level in range(depth + 1):
            cuts, balls = cls.cuts(len(rows), level), []
            for a, b in zip(cuts, cuts[1:]):
                part = points[order[a:b]]
                centre = part.mean(axis=0)
                away = np.linalg.norm(part - centre, axis=1)
                balls.append((centre, away.max()))
                if level < depth:
                    # Halve the rows along the line between two that lie far apart.
                    one = part[np.argmax(away)]
                    other = part[np.argmax(np.linalg.norm(part - one, axis=1))]
                    half = cls.cuts(len(rows), level + 1)[2 * len(balls) - 1] - a
                    order[a:b] = order[a:b][np.argpartition(part @ (other - one), half)]
            levels.append((np.array([c for c, _ in balls]), np.array([r for _, r in balls])))
        return cls(ids[order], rows[order], levels)

    def to_bytes(self) -> bytes:
        file = io.BytesIO()
        small = not self.rows.size or np.abs(self.rows).max() < 2 ** 15
        np.savez(file, ids=self.ids, rows=self.rows.astype("i2" if small else "i8"),
                 **{f"{name}{n}": x for n, level in enumerate(self.levels) for name, x in zip(("centre", "radius"), level)})
        return file.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> BallTree:
        with np.load(io.BytesIO(data)) as saved:
            levels = [(saved[f"centre{n}"], saved[f"radius{n}"]) for n in range((len(saved.files) - 2) // 2)]
            return cls(saved["ids"], saved["rows"].astype("i8"), levels)

    def leaf_bounds(self, queries: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """(query, leaf): no row of the leaf scores higher; -inf in branches that can't reach the query's floor."""
        points = queries.astype(float)
        length = np.linalg.norm(points, axis=1)[:, None]
        bounds = np.full((len(queries), 1), np.inf)
        for centres, radii in self.levels:
            bounds = np.repeat(bounds, len(centres) // bounds.shape[1], axis=1)
            wanted = np.flatnonzero((bounds > -np.inf).any(axis=0))
            # The last part makes up for rounding.
            reach = radii[wanted] + 1e-12 * (np.linalg.norm(centres[wanted], axis=1) + radii[wanted])
            mine = np.minimum(bounds[:, wanted], points @ centres[wanted].T + length * reach)
            bounds[:, wanted] = np.where(mine < floor[:, None], -np.inf, mine)
        return bounds

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, count: int) -> pd.DataFrame:
        """Each query's ``count`` best rows that score at least its ``floor``; its own id is left out."""
        bounds = self.leaf_bounds(queries, floor)
        order = np.argsort(-bounds, axis=1, kind="stable")
        cuts = self.cuts(len(self.rows), len(self.levels) - 1)
        largest = [float(np.abs(x).max()) if x.size else 0.0 for x in (queries, self.rows)]
        # Products in double precision are exact up to 2**53, and much faster.
        kind = float if largest[0] * largest[1] * queries.shape[1] < 2.0 ** 53 else "i8"
        rows, asked = self.rows.astype(kind), queries.astype(kind)
        floor, best, first, step = floor.copy(), np.empty((3, 0), dtype="i8"), 0, 1
        while first < order.shape[1]:
            now = order[:, first:first + step]
            open_ = np.take_along_axis(bounds, now, axis=1) >= np.maximum(floor, np.finfo(float).min)[:, None]
            if not open_.any():
                break
            who, leaf = np.nonzero(open_)[0], now[open_]
            by_leaf = np.argsort(leaf, kind="stable")
            who, leaf = who[by_leaf], leaf[by_leaf]
            starts = np.flatnonzero(np.diff(leaf, prepend=-1))
            parts = [best]
            for a, b in zip(starts, [*starts[1:], len(leaf)]):
                begin, end = cuts[leaf[a]], cuts[leaf[a] + 1]
                scores = asked[who[a:b]] @ rows[begin:end].T
                q, r = np.nonzero((scores >= floor[who[a:b], None]) & (self.ids[begin:end] != query_ids[who[a:b], None]))
                parts.append(np.array([who[a:b][q], self.ids[begin:end][r], scores[q, r].astype("i8")]))
            best, floor = _keep_best(np.concatenate(parts, axis=1), floor, count)
            first, step = first + step, 2 * step
        return pd.DataFrame({"query_id": query_ids[best[0]], "vec_id": best[1], "score": best[2]})


def _just_below(scores: np.ndarray) -> np.ndarray:
    """The scores in double precision, rounded so that none of them counts as less."""
    return np.nextafter(scores.astype(float), -np.inf)


def _keep_best(found: np.ndarray, floor: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` best of (query, id, score) for each query, and the floors they set."""
    found = found[:, np.lexsort((found[1], ~found[2], found[0]))]     # ~ turns the order of integers round
    starts = np.flatnonzero(np.diff(found[0], prepend=-1))
    rank = np.arange(found.shape[1]) - np.repeat(starts, np.diff([*starts, found.shape[1]]))
    floor = floor.copy()
    last = found[:, rank == count - 1]
    floor[last[0]] = _just_below(last[2])
    return found[:, rank < count], floor


def _integers(column: pa.Array, components: int) -> np.ndarray:
    return np.clip(np.floor(STEPS * as_matrix(column, components)), -LARGEST, LARGEST).astype("i8")


def largest_inner_products(vectors: DataFrame, is_query, count: int = 5, vec_id: str = "vec_id",
                           vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` rows with the highest scores for each query row.

    ``is_query`` is a condition on the column ``id``. The score is the inner product of
    both vectors in whole steps; beyond 64 bits it wraps around. Every row with another
    id is a candidate, ties go to the smaller id, and fewer candidates than
    ``count`` are all returned. Rows with a null id, or a vector that is null or holds
    null or non-finite components, take no part; short vectors end in zeros. A
    repeated row is a candidate once, and a repeated query is answered once. Other
    columns are ignored; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    ship_code(spark)
    source = vectors.select(F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{vector}`").alias("vector")).where(
        F.col("id").isNotNull() & is_finite("vector"))
    total, size = source.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not size:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    shards = total // SHARD + 1

    def build(shard: pa.Table) -> pa.Table:
        ids, rows = shard["id"].to_numpy(), _integers(shard["vector"].combine_chunks(), size)
        # Of equal vectors, a query needs the first few ids, and one more if it is among them.
        order = np.lexsort((ids, *rows.T))
        ids, rows = ids[order], rows[order]
        other = np.append(True, (rows[1:] != rows[:-1]).any(axis=1))
        new = other | np.append(True, ids[1:] != ids[:-1])
        ids, rows, other = ids[new], rows[new], other[new]
        starts = np.flatnonzero(other)
        few = np.arange(len(ids)) - np.repeat(starts, np.diff([*starts, len(ids)])) <= count
        tree = BallTree.build(ids[few], rows[few])
        return pa.table({"shard": pa.array(shard["shard"][:1].to_pylist(), pa.int32()), "tree": pa.array([tree.to_bytes()], pa.binary())})

    dealt = source.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    trees = written(dealt.groupBy("shard").applyInArrow(build, "shard int, tree binary"), "ball-trees")
    # Equal ids with unequal vectors would be one query: the smallest vector asks.
    queries = source.where(is_query).groupBy("id").agg(F.min("vector").alias("vector"))
    queries = written(queries.withColumnRenamed("id", "query_id"), "ball-trees")
    blocks = max(spark.sparkContext.defaultParallelism, queries.count() // BLOCK + 1)

    def search(tree: pa.Table, asked: pa.Table) -> pa.Table:
        found = pd.DataFrame({c: np.empty(0, dtype="i8") for c in ("query_id", "vec_id", "score")})
        if tree.num_rows and asked.num_rows:
            floor = _just_below(asked["floor"].to_numpy())
            found = BallTree.from_bytes(tree["tree"][0].as_py()).search(
                asked["query_id"].to_numpy(), _integers(asked["vector"].combine_chunks(), size), floor, count)
        return pa.Table.from_pandas(found, preserve_index=False)

    best = spark.createDataFrame([], _FOUND)
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    done = 0
    while done < shards:
        upto = min(shards, done + max(1, WAVE * done))
        full = best.groupBy("query_id").agg(F.min("score").alias("floor"), F.count("*").alias("n")).where(F.col("n") == count)
        asked = queries.join(full.select("query_id", "floor"), "query_id", "left").select(
            "query_id", "vector", F.coalesce(F.col("floor").cast("double"), F.lit(float("-inf"))).alias("floor"),
            F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"),
            F.explode(F.sequence(F.lit(done), F.lit(upto - 1))).alias("shard"))
        sent = trees.where(F.col("shard").between(done, upto - 1)).withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        tasks = min(10_000, blocks * (upto - done))
        found = sent.repartition(tasks, "shard", "block").groupBy("shard", "block").cogroup(
            asked.repartition(tasks, "shard", "block").groupBy("shard", "block")).applyInArrow(search, _FOUND)
        best = written(best.union(found).withColumn("rank", F.row_number().over(by_score)).where(
            F.col("rank") <= count).select("query_id", "vec_id", "score"), "ball-trees")
        done = upto
    return best.select("query_id", F.row_number().over(by_score).alias("rank"), "vec_id", "score")


def embeddings_with_largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding."""
    return largest_inner_products(read_documents(spark, folder, "embeddings"), F.col("id") % QUERY_EVERY == 0)
