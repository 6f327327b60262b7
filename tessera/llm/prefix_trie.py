"""Shared beginnings of conversations: a trie of their turns, with totals over every subtree.

A node is a sequence of first turns that at least one conversation starts with. Totals over subtrees are rolled up in
bands of ``height`` depths: a node adds its own figures to its ancestors down to the top of its band only. The tops of all bands
form a tree of their own, which is ``height`` times lower and is rolled up in the same way; the completed totals of a top
then go to the ancestors in the band above it. So a node makes ``height`` rows at most, and a trie of depth d takes about
2 * log(d) / log(height) steps.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored

#: Depths in a band.
HEIGHT = 16
#: Bytes of a node's key, a digest of all turns down to it.
KEY = 16
ROOT = bytes(KEY)
_PATHS = "conv_id long, depth long, key binary, up array<binary>, size long, last boolean"
#: Conversations are taken in blocks of so many ids where the ids of a node are put in order.
ID_BLOCK = 4096


def _walk(height: int):
    """Emit the nodes that each conversation passes, from the root on; its rows arrive one after the other, in order.

    ``up`` holds, for each level of bands that the node is part of, the keys of its ancestors there, top first. Only they are
    remembered, so memory grows with the logarithm of a conversation's length.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, depth, key, above = None, 0, ROOT, {}
        held: list = []
        found: list[list] = []
        for batch in batches:
            one, two = (batch.column(k).to_numpy().astype("<i8").tobytes() for k in (2, 3))
            for row, (conv_id, turn, size) in enumerate(zip(*(batch.column(k).to_pylist() for k in (0, 1, 4)))):
                if conv_id != current:
                    if held:
                        found.append([*held, True])
                    current, depth, key = conv_id, 0, ROOT
                    above = defaultdict(lambda: [ROOT])
                    held = [conv_id, 0, ROOT, [], 0]
                if turn:
                    found.append([*held, False])
                    at = slice(8 * row, 8 * row + 8)
                    key = hashlib.blake2b(key + one[at] + two[at], digest_size=KEY).digest()
                    depth += 1
                    up, step, level = [], 1, 0
                    while depth % step == 0:
                        up.append(b"".join(above[level]))
                        step, level = step * height, level + 1
                        if depth % step:
                            above[level - 1].append(key)
                        else:
                            above[level - 1] = [key]
                    held = [conv_id, depth, key, up, size]
            if len(found) > 10_000:
                yield _batch(found)
                found = []
        if held:
            found.append([*held, True])
        if found:
            yield _batch(found)

    return walk


def _batch(rows: list[list]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.binary()), pa.int64(), pa.bool_()]
    names = ["conv_id", "depth", "key", "up", "size", "last"]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)


def _paths(turns: DataFrame, conversations: DataFrame | None, height: int) -> DataFrame:
    """The nodes that each conversation passes. Only digests and lengths of the turns are dealt out, no texts."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    slim = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.lit(True).alias("is_turn"),
        F.xxhash64(role, text).alias("one"),
        F.xxhash64(F.lit("second"), role, text).alias("two"),
        F.octet_length(text).cast("long").alias("size"),
        "turn",
    )
    if conversations is not None:
        no_turn = {"is_turn": F.lit(False), "one": F.lit(0).cast("long"), "two": F.lit(0).cast("long"), "size": F.lit(0).cast("long")}
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        slim = slim.unionByName(ids.withColumns(no_turn), allowMissingColumns=True)
    placed = slim.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "one", "two")
    return placed.drop("turn").mapInArrow(_walk(height), _PATHS)


def _keys(joined: Column) -> Column:
    """The single keys of a string of keys."""
    places = F.sequence(F.lit(1), F.octet_length(joined), F.lit(KEY))
    return F.transform(places, lambda at: F.substring(joined, at, F.lit(KEY)))


def _subtree_sums(nodes: DataFrame, names: list[str], height: int, deepest: int) -> DataFrame:
    """(key, *names): the sum of each figure over the node and everything below it."""
    sums = [F.sum(name).alias(name) for name in names]
    within, figures, level, reach = [], nodes, 0, height
    while True:
        # the top of a band passes nothing on yet; ``up`` has an entry more for it than for the rest of its band
        ancestors = F.when(F.size("up") == level + 1, F.concat(F.get("up", F.lit(level)), "key")).otherwise(F.col("key"))
        within.append(stored(figures.select(F.explode(_keys(ancestors)).alias("key"), *names).groupBy("key").agg(*sums)))
        if reach > deepest:
            break
        level, reach = level + 1, reach * height
        tops = nodes.where((F.size("up") > level) | (F.col("depth") == 0)).select("key", "up")
        figures = tops.join(within[-1], "key")
    totals = within.pop()
    while within:
        tops = nodes.where(F.size("up") > level).select("key", "up").join(totals, "key")
        level -= 1
        below = tops.select(F.explode(_keys(F.get("up", F.lit(level)))).alias("key"), *names)
        totals = within.pop().unionByName(below).groupBy("key").agg(*sums)
    return totals


def _id_digests(ids: DataFrame) -> DataFrame:
    """(key, ends_sha256): SHA-256 of each key's ids, ascending, comma-joined. Ids arrive as ordered blocks and aren't gathered."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for new, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if new == key:
                    state.update(b"," + text.encode())
                else:
                    if key is not None:
                        done.append((key, state.hexdigest()))
                    key, state = new, hashlib.sha256(text.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["key", "ends_sha256"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([state.hexdigest()])], ["key", "ends_sha256"])

    blocks = ids.groupBy("key", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    joined = blocks.select("key", F.array_join("ids", ",").alias("ids"), "block").repartition("key").sortWithinPartitions("key", "block")
    return joined.select("key", "ids").mapInArrow(digest, "key binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = HEIGHT) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations, the empty one included.

    Takes (conv_id, turn, role, text). Turns are ordered by number, nulls first; turns with the same number follow each other in a
    fixed order of their contents. A null role or text counts as empty, rows without a conv_id are left out, and other columns
    are ignored. ``conversations`` may name further conv_ids, which have no turns of their own and end at the root. Without
    any conversation there are no nodes.

    Returns conv_id (the smallest that starts so; with depth it identifies the node), depth, parent_conv_id, n_convs, n_children,
    n_leaves (nodes without children in the subtree), saved_tokens (bytes of text that needn't be processed again when the
    subtree's shared beginnings are kept: (n_convs - 1) * size of the last text, summed), n_ends (conversations that end here)
    and ends_sha256 (of their ids, ascending, comma-joined).
    """
    paths = stored(_paths(turns, conversations, height))
    nodes = stored(
        paths.groupBy("key").agg(
            F.min("conv_id").alias("conv_id"),
            F.any_value("depth").alias("depth"),
            F.count("*").alias("n_convs"),
            F.count_if("last").alias("n_ends"),
            F.any_value("size").alias("size"),
            F.any_value("up").alias("up"),
        )
        .withColumn("n_leaves", F.when(F.col("n_ends") == F.col("n_convs"), 1).otherwise(0).cast("long"))
        .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("size"))
        .withColumn("parent", F.substring(F.get("up", F.lit(0)), -KEY, KEY))
    )
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = _subtree_sums(nodes, ["n_leaves", "saved_tokens"], height, deepest)
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    parents = children.join(nodes.select("key", "conv_id"), "key").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    digests = _id_digests(paths.where("last").select("key", "conv_id"))
    none = hashlib.sha256().hexdigest()
    return (
        nodes.drop("n_leaves", "saved_tokens")
        .join(totals, "key")
        .join(children, "key", "left")
        .join(digests, "key", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
            "n_ends", F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"),
        )
    )
