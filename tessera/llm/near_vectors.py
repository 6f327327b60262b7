"""Near-duplicate vectors by an epsilon grid order join.

Vectors are laid out in the order of the grid cells they fall into on their leading principal directions. The sequence
is cut into intervals, each with the box its vectors fill on those directions. The join goes from wide intervals to
narrow ones and drops every pair whose boxes are further apart than two linked vectors can be. Vectors of the pairs
left over are compared one by one, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.graph import components
from tessera.llm.tables import stored

#: Vectors in the narrowest interval, and principal directions that make the grid.
INTERVAL = 1024
DIRECTIONS = 6
#: Vectors that the directions are taken from. They steer the order and the pruning, never the result.
SAMPLE = 5000
#: Narrower intervals that an interval is split into, as a power of two.
_SPLIT = 4


def usable(vector: Column) -> Column:
    """True for vectors of finite numbers that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _principal(classes: DataFrame) -> dict[int, np.ndarray]:
    """Leading principal directions of a bounded sample, for each length of vectors in it."""
    sample = classes.orderBy("node").limit(SAMPLE).select("dims", "vector").toArrow().combine_chunks()
    found = {}
    for dims in set(sample.column("dims").to_pylist()):
        rows = sample.filter(pa.compute.equal(sample.column("dims"), dims)).column("vector").combine_chunks()
        rows = _unit(_matrix(rows))
        found[dims] = np.linalg.svd(rows - rows.mean(axis=0), full_matrices=False)[2][:DIRECTIONS].T
    return found


def _placed(directions: dict[int, np.ndarray], width: float):
    """Add the grid cells of each vector, and its place on the principal directions."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("dims").to_numpy()
            places = np.zeros((batch.num_rows, DIRECTIONS))
            for dims in np.unique(sizes).tolist():
                rows, axes = np.flatnonzero(sizes == dims), directions.get(dims)
                if axes is not None:
                    places[rows, : axes.shape[1]] = _unit(_matrix(batch.column("vector").take(pa.array(rows)))) @ axes
            cells = np.floor(places / width).astype(np.int32)
            lists = np.arange(batch.num_rows + 1, dtype=np.int32) * DIRECTIONS
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.ListArray.from_arrays(lists, pa.array(x.ravel())) for x in (cells, places))],
                [*batch.schema.names, "cells", "places"],
            )

    return place


def _intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the vectors of one interval, label and length into one row, with the box that they fill.

    An interval that holds several labels, or the end of a batch, gives several rows.
    """
    keys = ["interval", "label", "dims"]
    for batch in batches:
        groups = np.stack([batch.column(c).to_numpy() for c in keys])
        edges = np.flatnonzero(np.append(True, (groups[:, 1:] != groups[:, :-1]).any(axis=0))) if batch.num_rows else []
        for start, end in zip(edges, [*edges[1:], batch.num_rows]):
            rows = batch.slice(start, end - start)
            places = _matrix(rows.column("places"))
            packed = [rows.column(c).to_numpy().tobytes() for c in ("node", "copies")]
            packed.append(_matrix(rows.column("vector")).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    *(rows.column(c).slice(0, 1) for c in keys[1:]),
                    *(pa.array([p], pa.binary()) for p in packed),
                    pa.array([places.min(axis=0).tolist()]),
                    pa.array([places.max(axis=0).tolist()]),
                ],
                [*keys[1:], "nodes", "copies", "vectors", "low", "high"],
            )


def _numbered(ordered: DataFrame, size: int) -> DataFrame:
    """Store rows that lie in order and number them, ``size`` rows to a number, however Spark has dealt them."""
    ordered = stored(ordered.withColumn("at", F.monotonically_increasing_id()))
    # Spark numbers rows as partition * 2^33 + place; the rows of earlier partitions close the gaps
    part, place = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    sizes = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    numbered = ordered.withColumn("part", part).join(F.broadcast(before), "part")  # a row per partition
    return numbered.withColumn("interval", F.floor((F.col("before") + place) / size)).drop("part", "before")


def _close_pairs(intervals: DataFrame, reach: float) -> DataFrame:
    """(a, b) of intervals that may hold linked vectors, found from the widest intervals down to the single ones."""
    last = intervals.agg(F.coalesce(F.max("interval"), F.lit(0))).first()[0]
    pairs = intervals.sparkSession.createDataFrame([(0, 0)], "a long, b long")
    for shift in range(_SPLIT * ((last.bit_length() + _SPLIT - 1) // _SPLIT - 1), -1, -_SPLIT):
        boxes = intervals.groupBy("label", "dims", F.shiftright("interval", shift).alias("part")).agg(
            *(F.min(F.col("low")[k]).alias(f"low{k}") for k in range(DIRECTIONS)),
            *(F.max(F.col("high")[k]).alias(f"high{k}") for k in range(DIRECTIONS)),
        )
        one, two = (boxes.select(*(F.col(c).alias(f"{c}_{side}") for c in boxes.columns)) for side in "ab")
        gaps = (
            F.greatest(F.col(f"low{k}_a") - F.col(f"high{k}_b"), F.col(f"low{k}_b") - F.col(f"high{k}_a"), F.lit(0.0))
            for k in range(DIRECTIONS)
        )
        pairs = (
            pairs.join(one, F.shiftright("part_a", _SPLIT) == F.col("a"))
            .join(two, (F.shiftright("part_b", _SPLIT) == F.col("b")) & F.expr("label_a = label_b and dims_a = dims_b"))
            .where("part_a <= part_b")
            .where(sum(gap * gap for gap in gaps) <= reach)
            .select(F.col("part_a").alias("a"), F.col("part_b").alias("b"))
            .distinct()
        )
    return pairs


def _linked(least: float):
    """Compare the vectors of two intervals.

    Emits (a, null, n): vector a has n links here, and (a, b, null): a and b hang together. The latter are as many as
    there are linked vectors, however many pairs these form.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sides = []
                for side in "ab":
                    nodes, copies = (np.frombuffer(row[f"{c}_{side}"], np.int64) for c in ("nodes", "copies"))
                    sides.append((nodes, copies, _unit(np.frombuffer(row[f"vectors_{side}"]).reshape(len(nodes), -1))))
                (node_a, copies_a, one), (node_b, copies_b, two) = sides
                close = one @ two.T >= least
                same = row["a"] == row["b"]
                if same:
                    np.fill_diagonal(close, False)
                rows, columns = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
                if not len(rows):
                    continue
                close = close[np.ix_(rows, columns)]
                node_a, node_b = node_a[rows], node_b[columns]
                counts = [(node_a, close @ copies_b[columns])]
                if not same:
                    counts.append((node_b, copies_a[rows] @ close))
                # every vector takes over the lowest row that it hangs together with
                lowest, before = np.arange(len(rows)), None
                while before is None or (lowest != before).any():
                    before = lowest
                    across = np.where(close, lowest[:, None], len(rows)).min(axis=0)
                    lowest = np.minimum(lowest, np.where(close, across, len(rows)).min(axis=1))
                hangs = [(node_a, node_a[lowest]), (node_b, node_a[across])]
                n_counts, n_hangs = (sum(len(x) for x, _ in part) for part in (counts, hangs))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([x for x, _ in counts + hangs])),
                        pa.concat_arrays([pa.nulls(n_counts, pa.int64()), *(pa.array(b) for _, b in hangs)]),
                        pa.concat_arrays([*(pa.array(n) for _, n in counts), pa.nulls(n_hangs, pa.int64())]),
                    ],
                    ["a", "b", "n"],
                )

    return compare


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least`` and group what hangs together.

    Takes (vec_id, embedding, label) and returns one row per input row: vec_id, n_links (other rows linked directly),
    component_id (smallest vec_id that can be reached) and kept (vec_id = component_id). Rows link with nothing if
    their label or vec_id is null, or their vector is null, empty, all zero or holds a null or a number that isn't finite;
    so do vectors of different lengths. Equal vectors are compared once, and each counts as a link. Other columns
    are ignored.
    """
    able = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding"))
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(able, F.xxhash64("label", "embedding")).alias("node"),
        F.xxhash64("label").alias("label"),
        F.col("embedding").alias("vector"),
    )
    classes = stored(
        rows.where("node is not null")
        .groupBy("node")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"), F.first("label").alias("label"), F.first("vector").alias("vector"))
        .withColumn("dims", F.size("vector").cast("long"))
    )
    reach = 2 - 2 * least + 1e-9  # squared distance of linked unit vectors
    wanted = classes.select("node", "copies", "label", "dims", "vector")
    kind = classes.schema["vector"].dataType.simpleString()
    placed = wanted.mapInArrow(
        _placed(_principal(classes), max(reach, 1e-6) ** 0.5),
        f"node long, copies long, label long, dims long, vector {kind}, cells array<int>, places array<double>",
    )
    order = ["label", "dims", "cells", "places", "node"]
    cut = _numbered(placed.repartitionByRange(*order).sortWithinPartitions(*order), INTERVAL)
    packed = cut.repartitionByRange("interval").sortWithinPartitions("interval", "at").drop("at").mapInArrow(
        _intervals, "label long, dims long, nodes binary, copies binary, vectors binary, low array<double>, high array<double>"
    )
    intervals = _numbered(packed, 1)
    one, two = (
        intervals.select(F.col("interval").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("nodes", "copies", "vectors")))
        for side in "ab"
    )
    found = stored(
        _close_pairs(intervals, reach).join(one, "a").join(two, "b").mapInArrow(_linked(least), "a long, b long, n long")
    )
    links = found.where("b is null").groupBy("a").agg(F.sum("n").alias("n")).withColumnRenamed("a", "node")
    groups = components(found.where("b is not null").select("a", "b"))
    known = (
        classes.select("node", "vec_id", "copies")
        .join(groups, "node", "left")
        .join(links, "node", "left")
        .select("node", "vec_id", F.coalesce("component", "node").alias("component"), (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"))
    )
    smallest = known.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    known = known.join(smallest, "component").select("node", "n_links", "component_id")
    return (
        rows.select("vec_id", "node")
        .join(known, "node", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
