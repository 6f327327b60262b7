"""Near-duplicate documents: one-permutation MinHash proposes pairs, full shingle sets decide on them.

Each text is a set of five-word shingles. One hash per shingle fills all bins of a signature at once; empty
bins copy a filled one, chosen by a hash of the bin and the attempt, so sparse texts keep unbiased signatures.
Bands of bins form buckets. Texts that share a bucket are compared with its centre only, so a bucket makes a star and
not all pairs; a few turns with other centres follow. Buckets whose texts are still apart after that go through an exact prefix join: two sets that
overlap enough share one of their rarest shingles, whatever the order, so no link is lost, and a passage that many
texts have in common proposes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.graph import components
from tessera.llm.tables import stored
from tessera.llm.words import Words, ragged, run_hashes, scramble, slices, split_words, text_bytes

SHINGLE = 5
BINS = 128
BAND = 4
#: Times that buckets with several groups are compared with another centre before the exact join.
TURNS = 2
_SIGNATURE = "doc_id long, text_key long, n_shingles long, node long, buckets array<long>"


def shingle_sets(words: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """All distinct shingle hashes, sorted within each text, and the offsets of the texts in them.

    A text with fewer words than a shingle has its whole sequence as its only shingle; one without words has none.
    """
    counts = words.per_text()
    per_text = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    owner, place = ragged(per_text)
    starts = words.first[owner] + place
    ends = np.minimum(starts + size, words.first[owner + 1])
    hashes = run_hashes(words.hashes(fold_case=True), starts, ends)
    edges = np.concatenate(([0], np.cumsum(per_text)))
    for at, to in zip(edges[:-1].tolist(), edges[1:].tolist()):
        hashes[at:to].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.concatenate(([0], np.cumsum(fresh)))[edges]


def signatures(hashes: np.ndarray, offsets: np.ndarray, bins: int = BINS) -> np.ndarray:
    """One-permutation signatures with optimal densification, one row per (non-empty) set."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    table = np.full((len(offsets) - 1) * bins, np.iinfo(np.uint64).max, np.uint64)
    mixed = scramble(hashes)
    np.minimum.at(table, owner * bins + (mixed % np.uint64(bins)).astype(np.int64), mixed)
    table = table.reshape(-1, bins)
    filled = table != np.iinfo(np.uint64).max
    rows, empty = np.nonzero(~filled & filled.any(axis=1)[:, None])
    attempt = 0
    while len(rows):
        attempt += 1
        donor = scramble(empty.astype(np.uint64) + np.uint64(attempt << 20)) % np.uint64(bins)
        # after many attempts walk round the bins, which always ends
        donor = donor.astype(np.int64) if attempt <= 8 * bins else (empty + attempt) % bins
        found = filled[rows, donor]
        table[rows[found], empty[found]] = table[rows[found], donor[found]]
        rows, empty = rows[~found], empty[~found]
    return table


def _bucket_ids(table: np.ndarray, band: int = BAND) -> np.ndarray:
    parts = table.reshape(len(table), -1, band)
    ids = np.broadcast_to(np.arange(parts.shape[1], dtype=np.uint64), parts.shape[:2])
    for k in range(band):
        ids = scramble(ids * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return ids.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in slices(batch):
            hashes, edges = shingle_sets(split_words(data, offsets))
            sizes = np.diff(edges)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(scramble(hashes ^ np.uint64(0x5BF03635)))))
            node = scramble((sums[edges[1:]] - sums[edges[:-1]]) + sizes.astype(np.uint64)).view(np.int64)
            buckets = _bucket_ids(signatures(hashes, edges))
            lists = np.arange(len(sizes) + 1, dtype=np.int32) * buckets.shape[1]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    rows.column("text_key"),
                    pa.array(sizes, pa.int64()),
                    pa.array(node, mask=sizes == 0),
                    pa.ListArray.from_arrays(lists, pa.array(buckets.ravel())),
                ],
                ["doc_id", "text_key", "n_shingles", "node", "buckets"],
            )


def _similar(percent: int):
    """Keep the pairs of texts whose shingle sets overlap by ``percent`` of their union."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "text_a"):
                one, at = shingle_sets(split_words(data, offsets))
                two, to = shingle_sets(split_words(*text_bytes(rows.column("text_b"))))
                keep = np.zeros(rows.num_rows, bool)
                for k in range(rows.num_rows):
                    a, b = one[at[k] : at[k + 1]], two[to[k] : to[k + 1]]
                    if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
                        both = np.concatenate((a, b))
                        both.sort()
                        common = int((both[1:] == both[:-1]).sum())
                        keep[k] = 100 * common >= percent * (len(both) - common)
                yield rows.select(["a", "b"]).filter(pa.array(keep))

    return check


#: Cells of the table that tells common shingles from rare ones. Its size is fixed; counts cover all texts given.
CELLS = 1 << 20


def _cell_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CELLS, np.int64)
    for batch in batches:
        for _, data, offsets in slices(batch):
            hashes, _ = shingle_sets(split_words(data, offsets))
            np.add.at(total, (hashes % np.uint64(CELLS)).astype(np.int64), 1)
    cells = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])


def _rarest(percent: int, rank: np.ndarray):
    """Emit each set's rarest shingles: as many as any set with enough overlap must meet."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                hashes, edges = shingle_sets(split_words(data, offsets))
                sizes = np.diff(edges)
                owner, place = ragged(sizes)
                order = np.lexsort((hashes, rank[(hashes % np.uint64(CELLS)).astype(np.int64)], owner))
                wanted = sizes - (percent * sizes + 99) // 100 + 1
                chosen = place < wanted[owner]
                owner = pa.array(owner[chosen])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes[order][chosen].view(np.int64)),
                        rows.column("node").take(owner),
                        rows.column("component").take(owner),
                        pa.array(sizes).take(owner),
                        pa.array((sizes[np.repeat(np.arange(len(sizes)), sizes)] - place)[chosen]),
                    ],
                    ["shingle", "node", "component", "size", "rest"],
                )

    return prefixes


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    one = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    two = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        _similar(percent), "a long, b long"
    )


def _stars(shared: DataFrame) -> DataFrame:
    """Each member of a bucket with the bucket's centre: the member that meets most others in all its buckets."""
    weight = shared.groupBy("node").agg(F.sum("n").alias("weight"))
    centre = shared.join(weight, "node").groupBy("bucket").agg(
        F.max(F.struct("weight", "node")).getField("node").alias("centre")
    )
    return _pairs(shared.join(centre, "bucket").where("node <> centre"), "centre")


def _pairs(rows: DataFrame, other: str) -> DataFrame:
    return rows.select(F.greatest("node", other).alias("a"), F.least("node", other).alias("b")).distinct()


def _mixed(shared: DataFrame, found: DataFrame) -> DataFrame:
    """Members of the buckets that hold several components, each with its component."""
    placed = shared.join(found, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component")
    )
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return placed.join(mixed.where("low < high").select("bucket"), "bucket")


def _more_stars(mixed: DataFrame, turn: int) -> DataFrame:
    """Stars round other centres, drawn anew in each turn, between components only."""
    drawn = F.struct(F.xxhash64("node", "bucket", F.lit(turn)), "node", "component")
    centre = mixed.groupBy("bucket").agg(F.max(drawn).alias("centre"))
    apart = mixed.join(centre, "bucket").where("component <> centre.component")
    return _pairs(apart.select("node", F.col("centre.node").alias("centre")), "centre")


def _apart(mixed: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs still to compare: both in buckets that hold several components, and with a rare shingle in common."""
    open_texts = stored(texts.join(mixed.select("node", "component").distinct(), "node"))
    counts = open_texts.select("text").mapInArrow(_cell_counts, "cell long, n long").groupBy("cell").agg(F.sum("n"))
    rank = np.zeros(CELLS, np.int64)
    for cell, n in counts.toLocalIterator():  # CELLS rows at most
        rank[cell] = n
    rare = stored(
        open_texts.select("node", "component", "text").mapInArrow(
            _rarest(percent, np.log2(rank + 1).astype(np.uint8)),
            "shingle long, node long, component long, size long, rest long",
        )
    )
    # pairs within the shingle's main component need no comparison, so one side leaves it out
    main = (
        rare.groupBy("shingle", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("shingle")
        .agg(F.max(F.struct("n", "component")).getField("component").alias("main"), F.count("*").alias("parts"))
        .where("parts > 1")
    )
    split = rare.join(main, "shingle")
    other = split.where("component <> main").select(
        "shingle", *(F.col(c).alias(f"{c}_b") for c in ("node", "component", "size", "rest"))
    )
    # what is left of both sets from their first common shingle on must be enough for the overlap
    return _pairs(
        split.join(other, "shingle")
        .where("component <> component_b")
        .where(f"{100 + percent} * least(rest, rest_b) >= {percent} * (size + size_b)"),
        "node_b",
    )


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group texts whose sets of five-word shingles overlap by ``percent`` of their union, directly or in a chain.

    Takes (doc_id, text) and returns one row per input row: doc_id, n_shingles, component_id (the smallest doc_id
    of the group) and kept (doc_id = component_id). Words are compared with A-Z folded. A text that is null or has no
    words is linked with nothing and kept. Rows with equal sets form one node, so copies cost no pairs. A null
    doc_id counts only where the whole group has no other; such a row then is its own group and kept. Rows that
    repeat a doc_id are each judged by their own text. Other columns are ignored.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    signed = stored(keyed.mapInArrow(_sign, _SIGNATURE))
    members = signed.where("node is not null").groupBy("node").agg(
        F.min(F.struct("text_key", "doc_id")).alias("sample"), F.min("buckets").alias("buckets")
    )
    hits = members.select("node", "sample", F.explode("buckets").alias("bucket"))
    crowded = hits.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(hits.join(crowded, "bucket"))
    wanted = shared.select("node", "sample.*").distinct()
    texts = stored(
        keyed.alias("k")
        .join(wanted.alias("w"), (F.col("k.text_key") == F.col("w.text_key")) & F.col("k.doc_id").eqNullSafe(F.col("w.doc_id")))
        .select("node", "text")
    )
    links = stored(_verified(_stars(shared), texts, percent))
    for turn in range(TURNS):
        mixed = stored(_mixed(shared, components(links)))
        links = stored(links.unionByName(_verified(_more_stars(mixed, turn), texts, percent)))
    mixed = stored(_mixed(shared, components(links)))
    groups = components(links.unionByName(_verified(_apart(mixed, texts, percent), texts, percent)))
    smallest = (
        signed.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
        .join(groups, "node", "left")
        .select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    )
    ids = smallest.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = smallest.join(ids, "component").select("node", "component_id")
    return (
        signed.select("doc_id", "n_shingles", "node")
        .join(named, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
