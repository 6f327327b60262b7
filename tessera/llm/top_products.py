"""Exact top-k search by inner product with the threshold algorithm.

Candidates lie in blocks. A block keeps, for each dimension, the list of its vectors sorted by that component. A search
walks all lists from both ends and scores what it meets in full. What it hasn't met yet lies between the walked ends in
every dimension, which bounds its score; the search stops when that bound cannot reach the k-th best score.

Floating-point numbers hold these scores exactly unless vectors are very long. Pairs with such a vector are scored in
whole numbers, without lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.tables import stored

#: Vectors in a block of candidates, and in a block of queries.
CANDIDATES = 16384
QUERIES = 256
#: Square of the length from which on a vector is very long. Products of shorter ones leave room for a place in the block.
LONG = 2.0**44
_PACKED = "length long, block long, ids binary, vectors binary, lists binary"
_NOTHING = np.iinfo(np.int64).min


def _pack(table: pa.Table) -> pa.Table:
    """One row for the vectors of a block, by id, with the sorted list of each dimension."""
    table = table.sort_by("vec_id").combine_chunks()
    vectors = table.column("vector").combine_chunks().flatten().to_numpy().astype(np.float64).reshape(table.num_rows, -1)
    lists = np.argsort(-vectors, axis=0, kind="stable").astype(np.int32)
    columns = {"length": table.column("length")[:1], "block": table.column("block")[:1]}
    packed = {"ids": table.column("vec_id").to_numpy(), "vectors": vectors, "lists": lists}
    return pa.table(columns | {k: pa.array([v.tobytes()], pa.binary()) for k, v in packed.items()})


def search(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, lists: np.ndarray, k: int) -> np.ndarray:
    """The k best candidates of each query, as score * n + (n - 1 - place), so that equal scores go to the first place.

    ``own`` is the place of the query among the candidates, or -1. Entries without a candidate are the lowest integer.
    """
    n, dims = vectors.shape
    best = np.full((len(queries), k), _NOTHING)
    rising, falling = np.maximum(queries, 0), np.minimum(queries, 0)
    active, met, depth, axes = np.arange(len(queries)), np.zeros(n, bool), 0, np.arange(dims)
    while len(active) and not met.all():
        to = min(n, max(1, 4 * depth))
        ends = np.zeros(n, bool)
        ends[lists[depth:to]] = True
        ends[lists[n - to : n - depth]] = True
        fresh = np.flatnonzero(ends & ~met) if dims else np.arange(n)
        met[fresh] = True
        keys = (queries[active] @ vectors[fresh].T).astype(np.int64) * n + (n - 1 - fresh)
        keys[own[active, None] == fresh] = _NOTHING
        keys = np.concatenate((best[active], keys), axis=1)
        best[active] = np.partition(keys, keys.shape[1] - k, axis=1)[:, -k:]
        depth = to
        bound = rising[active] @ vectors[lists[to - 1], axes] + falling[active] @ vectors[lists[n - to], axes]
        active = active[bound >= best[active].min(axis=1) // n]
    return best


def search_exact(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of each query, scored in whole numbers of any size: numbers of the queries, places and scores.

    Scores beyond 64 bits count as the largest or smallest number of 64 bits.
    """
    reach = np.abs(queries).max(initial=0.0) * np.abs(vectors).max(initial=0.0) * max(1, vectors.shape[1])
    if reach < 2.0**62:
        scores = queries.astype(np.int64) @ vectors.astype(np.int64).T
    else:
        whole = [np.array([[int(x) for x in row] for row in part], object).reshape(part.shape) for part in (queries, vectors)]
        limits = np.iinfo(np.int64)
        scores = np.clip(np.dot(whole[0], whole[1].T), limits.min, limits.max).astype(np.int64)
    found = []
    for number, row in enumerate(scores):
        others = np.flatnonzero(np.arange(len(row)) != own[number])
        best = others[np.lexsort((others, ~row[others]))[:k]]
        found.append((np.full(len(best), number), best, row[best]))
    return tuple(map(np.concatenate, zip(*found)))


def _search_blocks(k: int, exact: bool):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, asked = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
                queries = np.frombuffer(row["queries"]).reshape(len(asked), -1)
                place = np.minimum(np.searchsorted(ids, asked), len(ids) - 1)
                own = np.where(ids[place] == asked, place, -1)
                if exact:
                    query, found, scores = search_exact(queries, own, vectors, k)
                else:
                    keys = search(queries, own, vectors, np.frombuffer(row["lists"], np.int32).reshape(vectors.shape), k)
                    query, rank = np.nonzero(keys != _NOTHING)
                    keys = keys[query, rank]
                    found, scores = len(ids) - 1 - keys % len(ids), keys // len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(asked[query]), pa.array(ids[found]), pa.array(scores)], ["query_id", "vec_id", "score"])

    return find


def top_products(vectors: DataFrame, k: int = 20, every: int = 20, scale: float = 64.0) -> DataFrame:
    """For each vector whose vec_id is divisible by ``every``, the k others with the highest inner product.

    Takes (vec_id, embedding). Components count as floor(scale * x), so scores are exact integers. Returns query_id,
    rank (from 1), vec_id and score; equal scores go to the smaller vec_id, and queries with fewer than k others return
    all. Rows take no part if vec_id or the vector is null, or if it holds a null or a number that isn't finite. Vectors are compared with those of the same length. Rows that repeat a
    vec_id count once, with the smallest vector. Other columns are ignored.
    """
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = stored(
        vectors.where(F.col("vec_id").isNotNull() & finite)
        .select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumns({"length": F.size("vector").cast("long"), "is_long": squares >= LONG})
    )

    def blocks(part: DataFrame, size: int) -> tuple[DataFrame, int]:
        number = -(-part.count() // size) or 1
        numbered = part.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(number)))
        return numbered.groupBy("length", "block").applyInArrow(_pack, _PACKED), number

    def found(asked: DataFrame, among: DataFrame, exact: bool) -> DataFrame:
        candidates, number = blocks(among, CANDIDATES)
        queries, _ = blocks(asked, QUERIES)
        # every block of queries goes to every block of candidates
        places = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(number - 1).cast("long"))).alias("block")
        sent = queries.select("length", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), places)
        return sent.join(candidates, ["length", "block"]).mapInArrow(_search_blocks(k, exact), "query_id long, vec_id long, score long")

    asked = rows.where(F.col("vec_id") % every == 0)
    short, long = "not is_long", "is_long"
    pairs = found(asked.where(short), rows.where(short), False)
    if not rows.where(long).isEmpty():
        pairs = pairs.unionByName(found(asked, rows.where(long), True)).unionByName(found(asked.where(long), rows.where(short), True))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
