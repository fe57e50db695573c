"""Exact search for the vectors with the largest inner product.

Vectors are dealt to shards of bounded size, and each shard is a tree of
balls. Within a ball of centre c and radius r no vector scores more than
q.c + |q| r with a query q, so the search visits the more promising ball
first and leaves out those that cannot reach the query's k-th best score.
Queries travel in blocks. A block first meets one shard; the k-th scores that
it finds there go along to all the others, which prune with them.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwatch.llm.frames import cut_lineage

LEAF = 128
NOTHING = -(2.0**62)


def scaled(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    """Whole-number vectors (id, values, is_query) from those without a NULL,
    NaN or infinite component."""
    for batch in batches:
        ids, vectors, query = (c.to_pylist() for c in batch.columns)
        whole = [None if v is None or None in v else np.floor(scale * np.array(v, np.float64)) for v in vectors]
        kept = [i for i, v in enumerate(whole) if v is not None and ids[i] is not None and np.isfinite(v).all()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([ids[i] for i in kept], pa.int64()), pa.array([whole[i].tobytes() for i in kept], pa.binary()), pa.array([bool(query[i]) for i in kept], pa.bool_())],
            names=["id", "values", "is_query"],
        )


def pack(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def unpack(data: bytes) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(data)))


def build_tree(shard: pd.DataFrame) -> bytes:
    """Rows in tree order, and its nodes: first row, end, left child (the right
    one follows it; 0 for a leaf), centre and radius."""
    ids, rows = shard["id"].to_numpy(), np.stack([np.frombuffer(v, np.float64) for v in shard["values"]])
    order, nodes, todo = np.arange(len(ids)), [(0, len(ids), 0)], [0]
    centres, radii = {}, {}
    while todo:
        node = todo.pop()
        first, end, _ = nodes[node]
        own = rows[order[first:end]]
        centres[node] = own.mean(axis=0)
        away = np.linalg.norm(own - centres[node], axis=1)
        radii[node] = away.max()
        if end - first > LEAF and radii[node] > 0:
            pole = own[away.argmax()]
            other = own[np.linalg.norm(own - pole, axis=1).argmax()]
            side = own @ (other - pole)
            order[first:end] = order[first:end][np.argsort(side, kind="stable")]
            middle = (first + end) // 2
            nodes[node] = first, end, len(nodes)
            todo += [len(nodes), len(nodes) + 1]
            nodes += [(first, middle, 0), (middle, end, 0)]
    places = range(len(nodes))
    return pack(ids=ids[order], rows=rows[order], nodes=np.array(nodes), centres=np.stack([centres[i] for i in places]), radii=np.array([radii[i] for i in places]))


def search(tree: dict[str, np.ndarray], queries: dict[str, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Best scores and ids of each query, at least as good as its ``floor``."""
    ids, wanted, floor = queries["ids"], queries["rows"], queries["floor"]
    reach = np.linalg.norm(wanted, axis=1)
    scores, found = np.full((len(ids), k), NOTHING), np.full((len(ids), k), np.iinfo(np.int64).max)

    def bound(node: int, some: np.ndarray) -> np.ndarray:
        return wanted[some] @ tree["centres"][node] + reach[some] * tree["radii"][node]

    todo = [(0, np.arange(len(ids)))]
    while todo:
        node, some = todo.pop()
        highest = bound(node, some)
        least = np.maximum(scores[some, -1], floor[some])
        some = some[highest + 1e-9 * np.abs(highest) + 1e-6 >= least]
        if not len(some):
            continue
        first, end, child = tree["nodes"][node]
        if child:
            near, far = sorted((child, child + 1), key=lambda c: bound(c, some).mean(), reverse=True)
            todo += [(far, some), (near, some)]
            continue
        for start in range(first, end, 1024):
            names, rows = tree["ids"][start : min(end, start + 1024)], tree["rows"][start : min(end, start + 1024)]
            reached = np.where(names == ids[some, None], NOTHING, wanted[some] @ rows.T)
            both = np.hstack([scores[some], reached]), np.hstack([found[some], np.broadcast_to(names, reached.shape)])
            best = np.lexsort((both[1], -both[0]), axis=1)[:, :k]
            scores[some], found[some] = (np.take_along_axis(x, best, axis=1) for x in both)
    return scores, found


def search_shards(k: int):
    """A function for ``mapInArrow`` from (tree, queries) to (query_id, vec_id, score)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, queries in zip(batch.column(0), batch.column(1)):
                asked = unpack(queries.as_py())
                scores, found = search(unpack(tree.as_py()), asked, k)
                real = (scores > NOTHING) & (scores >= asked["floor"][:, None])
                names = np.repeat(asked["ids"], k)[real.ravel()]
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(found[real]), pa.array(scores[real].astype(np.int64))], names=["query_id", "vec_id", "score"])

    return run


def exact_top_k(
    vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding", shard_rows: int = 8192, block_rows: int = 1024
) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's ``k`` best other rows.

    Components become floor(``scale`` * x); scores are whole numbers, exact up
    to 2**53. Equal scores go to the smaller id. Vectors that are NULL or hold
    a NULL, NaN or infinity, and rows without an id, take no part; rows that
    repeat an id count as one vector each, and none of them is compared with a
    query of the same id. All vectors must have the same length."""
    chosen = vectors.select(F.col(id_col).cast("long"), F.col(vector_col).cast("array<double>"), is_query)
    rows = cut_lineage(chosen.mapInArrow(lambda batches: scaled(batches, scale), "id long, values binary, is_query boolean"))
    total, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = max(1, -(-total // shard_rows)), max(1, -(-asked // block_rows))

    trees = rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard")).applyInPandas(
        lambda key, shard: pd.DataFrame({"shard": [key[0]], "tree": [build_tree(shard)]}), "shard long, tree binary"
    )
    trees = cut_lineage(trees)
    queries = rows.where("is_query").select("id", "values", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).alias("block"))

    def gather(block: pd.DataFrame) -> bytes:
        floor = block["floor"].to_numpy(np.float64) if "floor" in block else np.full(len(block), NOTHING)
        return pack(ids=block["id"].to_numpy(), rows=np.stack([np.frombuffer(v, np.float64) for v in block["values"]]), floor=floor)

    def packed(some: DataFrame) -> DataFrame:
        return some.groupBy("block").applyInPandas(lambda key, block: pd.DataFrame({"block": [key[0]], "queries": [gather(block)]}), "block long, queries binary")

    def found(some: DataFrame) -> DataFrame:
        return some.join(trees, "shard").select("tree", "queries").mapInArrow(search_shards(k), "query_id long, vec_id long, score long")

    home = F.pmod("block", F.lit(shards))
    first = cut_lineage(found(packed(queries).withColumn("shard", home)))
    reached = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    told = queries.join(reached, queries["id"] == reached["query_id"], "left").select("id", "values", "block", F.coalesce(F.col("floor").cast("double"), F.lit(NOTHING)).alias("floor"))
    others = packed(told).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where(F.col("shard") != home)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return first.union(found(others)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
