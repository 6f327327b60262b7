"""Draw the documents that look most like a target collection, by importance weights with exact ranks.

Words and pairs of neighbouring words are counted in a fixed number of buckets, once over the documents and once over the target
texts. The logarithm of the two shares is a bucket's gain, and a document's weight is its mean gain. Random noise of the Gumbel
kind on top of the weights makes taking the highest scores a draw without replacement in proportion to them.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import stored
from tessera.llm.words import Words, slices, split_words

BUCKETS = 10_000
#: Rows that give splitters, besides one per run, and segments that the rows are sorted in.
SAMPLES = 1 << 16
SEGMENTS = 1 << 10
#: Words of more bytes than this get their checksum one by one.
_LONG = 64

_PARTS = np.ones(256, bool)
_PARTS[48:58] = _PARTS[97:123] = _PARTS[128:] = False
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The CRC-32 of each run data[start:end], continued from the checksum of what comes before it."""
    state, lengths = ~before.astype(np.uint32), ends - starts
    order = np.argsort(-lengths, kind="stable")
    at, size = starts[order], lengths[order]
    long = int(np.searchsorted(-size, -_LONG))
    found = state[order]
    # runs lie in order of length, so those with a byte left are always the first ones
    for step in range(int(size[long]) if long < len(size) else 0):
        to = int(np.searchsorted(-size, -step))
        part = found[long:to]
        found[long:to] = _CRC[(part ^ data[at[long:to] + step]) & 255] ^ (part >> np.uint32(8))
    state[order] = found
    result = ~state
    for k in order[:long].tolist():
        result[k] = zlib.crc32(data[starts[k] : ends[k]].tobytes(), int(before[k]))
    return result


def features(words: Words, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and of every pair of neighbours, and the text that each belongs to."""
    single = checksums(words.data, words.starts, words.ends, np.zeros(len(words.starts), np.uint32))
    owner = np.repeat(np.arange(len(words.first) - 1), words.per_text())
    second = np.flatnonzero(owner[1:] == owner[:-1]) + 1
    spaced = _CRC[(~single[second - 1] ^ np.uint32(32)) & 255] ^ (~single[second - 1] >> np.uint32(8))
    double = checksums(words.data, words.starts[second], words.ends[second], ~spaced)
    return np.concatenate((single, double)) % np.uint32(buckets), np.concatenate((owner, owner[second]))


def _words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of ASCII letters, digits and other characters beyond ASCII, with A-Z as a-z."""
    return split_words(_FOLD[data], offsets, _PARTS)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall in each bucket. Tasks add up their own; ``buckets`` rows come to the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, data, offsets in slices(batch):
                total += np.bincount(features(_words(data, offsets), buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the corpus, one added to every count."""
    size, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    pairs = zip(corpus.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size)))) for s, t in pairs], np.int64)


def _weigh(gain: np.ndarray):
    """Replace each text by its number of words and of features, and their floored mean gain."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                words = _words(data, offsets)
                found, owner = features(words, len(gain))
                total, n = np.zeros(rows.num_rows, np.int64), np.bincount(owner, minlength=rows.num_rows)
                np.add.at(total, owner, gain[found])
                columns = [rows.column("doc_id"), *map(pa.array, (words.per_text(), n, total // np.maximum(n, 1)))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    return weigh


def exact_ranks(rows: DataFrame, order: list[str], descending: str, samples: int = SAMPLES, segments: int = SEGMENTS) -> DataFrame:
    """Add ``rank``, from 1, by the column ``descending`` from its highest value down, then by the columns ``order``; all are longs.

    Runs are sorted where they lie, and every so many rows of a run go into a sample. The driver gets ``samples`` rows at most, besides
    one per run, and takes splitters from them at regular distances. Rows between two splitters form a segment, which
    is sorted on its own; the sizes of the segments before it complete its ranks.
    """
    keys = rows.select((-F.col(descending)).alias("first"), *order)
    step = max(1, -(-rows.count() // samples))

    def every(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            yield batch.take(pa.array(np.arange((step // 2 - seen) % step, batch.num_rows, step)))
            seen += batch.num_rows

    found = sorted(tuple(r) for r in keys.sortWithinPartitions(*keys.columns).mapInArrow(every, keys.schema).collect())
    splitters = sorted({found[k * len(found) // segments] for k in range(1, segments)}) if found else []
    table = np.array(splitters, np.int64).reshape(-1, 1 + len(order)).T

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [batch.column(name).to_numpy() for name in (descending, *order)]
            own[0] = -own[0]
            values = [np.concatenate(pair) for pair in zip(own, table)]
            is_splitter = np.arange(batch.num_rows + len(splitters)) >= batch.num_rows
            by_value = np.lexsort((is_splitter, *reversed(values)))
            segment = np.empty(len(by_value), np.int64)
            segment[by_value] = np.cumsum(is_splitter[by_value])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment[: batch.num_rows])], [*batch.schema.names, "segment"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    placed = stored(rows.mapInArrow(place, f"{kinds}, segment long"))
    sizes = placed.groupBy("segment").agg(F.count("*").alias("n"))  # one row per segment at most
    before = sizes.select("segment", (F.sum("n").over(Window.orderBy("segment")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("segment").orderBy(F.col(descending).desc(), *order))
    return placed.withColumn("rank", within.cast("long")).join(F.broadcast(before), "segment").withColumn("rank", F.col("rank") + F.col("before")).drop("segment", "before")


def importance_resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, likelier the more their words resemble the target's.

    Takes (doc_id, text) and target texts (text). Returns one row per input row: doc_id, n_words, n_features, weight, score and rank,
    which is null for rows that aren't drawn. Ties go to the smaller doc_id; a null one counts as the largest. The noise follows from
    ``seed`` and doc_id, so reruns agree. A null text has no words. Other columns are ignored.
    """
    gain = gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    weighed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _weigh(gain), "doc_id long, n_words long, n_features long, weight long"
    )
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))
    scored = stored(weighed.withColumn("score", (F.col("weight") + noise).cast("long")))
    able = scored.where(F.col("n_words") >= min_words)
    wanted = able.count() * percent // 100
    last = F.lit(2**63 - 1)
    ranked = exact_ranks(able.withColumn("id", F.coalesce("doc_id", last)), ["id"], "score").drop("id")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    others = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select("doc_id", "n_words", "n_features", "weight", "score", "rank")
