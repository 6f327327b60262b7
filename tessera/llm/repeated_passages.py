"""Remove passages that occur more than once in a corpus, in the same text or in another one.

A window is a fixed number of consecutive words. The minimiser of a window is its word group with the smallest
hash, so equal windows have equal minimisers, and a stretch of neighbouring windows mostly shares one. Such a
stretch travels as one packed string to the bucket of its minimiser, where a sort finds the windows that occur
again. A minimiser that occurs once in the corpus can't belong to a repeated window, so its stretch stays where it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import ragged, run_hashes, slices, split_words

WINDOW = 35
#: Words in the groups that minimisers are chosen from.
GROUP = 6
#: Stretches of one minimiser that are sorted together. Busier minimisers have their windows counted one by one.
BUSY = 20_000


def _stretches(window: int, group: int):
    """Emit each stretch of windows that share the place of their minimiser: its text, minimiser, start and length."""
    width = window - group + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                words = split_words(data, offsets)
                owner, place = ragged(np.maximum(words.per_text() - window + 1, 0))
                if not len(owner):
                    continue
                groups = np.arange(len(words.starts) - group + 1)
                low = run_hashes(words.hashes(), groups, groups + group)
                at, reach = groups, 1
                while reach < width:
                    step = min(reach, width - reach)
                    later = low[step:] < low[:-step]
                    at = np.where(later, at[step:], at[:-step])
                    low = np.where(later, low[step:], low[:-step])
                    reach += step
                start = words.first[owner] + place
                chosen = at[start]
                new = np.ones(len(owner), bool)
                new[1:] = (chosen[1:] != chosen[:-1]) | (owner[1:] != owner[:-1])
                new = np.flatnonzero(new)
                count = np.diff(np.append(new, len(owner)))
                source = pa.array(owner[new])
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("text_key").take(source),
                        rows.column("doc_id").take(source),
                        pa.array(low[start[new]].view(np.int64)),
                        pa.array(place[new] * 64 + count),
                    ],
                    ["text_key", "doc_id", "minimiser", "span"],
                )

    return find


def _pack(window: int):
    """Cut the words under each wanted stretch out of its text, as one string."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                words = split_words(data, offsets)
                spans = rows.column("spans")
                owner = np.repeat(np.arange(rows.num_rows), spans.value_lengths().to_numpy())
                span, minimiser, n = (x.to_numpy(zero_copy_only=False) for x in spans.flatten().flatten())
                begin = words.first[owner] + span // 64
                at, to = words.starts[begin], words.ends[begin + span % 64 + window - 2]
                whole = data.tobytes()
                source = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(minimiser),
                        pa.array(n),
                        rows.column("text_key").take(source),
                        rows.column("copies").take(source),
                        pa.array(span),
                        pa.array([whole[a:b] for a, b in zip(at.tolist(), to.tolist())], pa.binary()),
                    ],
                    ["minimiser", "n", "text_key", "copies", "span", "packed"],
                )

    return cut


def _window_hashes(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, window: int):
    words = split_words(data, offsets)
    owner, place = ragged(words.per_text() - window + 1)
    start = words.first[owner] + place
    return owner, place, run_hashes(words.hashes(), start, start + window)


def _sorted_bucket(window: int):
    """Sort the windows of each minimiser; emit, per stretch, a bit for each window that occurs again."""

    def mark(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        # a slice must not part the stretches of a minimiser, so all of ``rows`` is sorted at once
        hashes, owners, places, done = [], [], [], 0
        for part, data, offsets in slices(rows, "packed"):
            owner, place, found = _window_hashes(part, data, offsets, window)
            hashes.append(found)
            owners.append(owner + done)
            places.append(place)
            done += part.num_rows
        value, owner, place = np.concatenate(hashes), np.concatenate(owners), np.concatenate(places)
        bucket = rows.column("minimiser").to_numpy()[owner]
        order = np.lexsort((value, bucket))
        same = (value[order][1:] == value[order][:-1]) & (bucket[order][1:] == bucket[order][:-1])
        again = np.zeros(len(order), bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        again |= rows.column("copies").to_numpy()[owner] > 1
        bits = np.where(again, np.int64(1) << place, 0)
        marks = np.add.reduceat(bits, np.flatnonzero(np.diff(owner, prepend=-1)))
        kept = pa.array(np.flatnonzero(marks))
        yield pa.RecordBatch.from_arrays(
            [rows.column("text_key").take(kept), rows.column("span").take(kept), pa.array(marks).take(kept)],
            ["text_key", "span", "marks"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("minimiser").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut or (held and held[-1].column("minimiser")[-1].as_py() != keys[0]):
                whole = pa.concat_batches([*held, batch.slice(0, cut)])
                held = []
                yield from mark(whole) if whole.num_rows else ()
            held.append(batch.slice(cut))
        if held:
            yield from mark(pa.concat_batches(held))

    return count


def _single_windows(window: int):
    """Emit every window of a stretch on its own, as a hash beside its minimiser."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "packed"):
                owner, place, found = _window_hashes(rows, data, offsets, window)
                source = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c).take(source) for c in ("minimiser", "text_key", "copies", "span"))]
                    + [pa.array(found.view(np.int64)), pa.array(np.int64(1) << place)],
                    ["minimiser", "text_key", "copies", "span", "window", "marks"],
                )

    return part


def _remove(window: int):
    """Drop the words under marked windows; the others are joined by one space."""

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                words = split_words(data, offsets)
                found = rows.column("found")
                source = np.repeat(np.arange(rows.num_rows), found.value_lengths().fill_null(0).to_numpy())
                span, marks = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in found.flatten().flatten())
                cover = np.zeros(len(words.starts) + 1, np.int64)
                first = words.first[source] + span // 64
                for k in range(int(np.max(span % 64, initial=0))):
                    hit = first[(marks >> k) & 1 == 1] + k
                    np.add.at(cover, hit, 1)
                    np.add.at(cover, hit + window, -1)
                kept = np.cumsum(cover[:-1]) == 0
                left = np.concatenate(([0], np.cumsum(kept)))[words.first]
                # one byte after each kept word is its space, but for the last kept word of a text
                at, to = words.starts[kept], words.ends[kept] + 1
                to[left[1:][left[1:] > left[:-1]] - 1] -= 1
                taken = np.zeros(len(data) + 2, np.int8)
                np.add.at(taken, at, 1)
                np.add.at(taken, to, -1)
                taken = np.cumsum(taken[:-2], dtype=np.int8).astype(bool)
                spaced = np.where((data == 32) | ((data >= 9) & (data <= 13)), np.uint8(32), data)[taken]
                ends = np.concatenate(([0], np.cumsum(taken)))[offsets].astype(np.int32)
                text = pa.StringArray.from_buffers(rows.num_rows, pa.py_buffer(ends), pa.py_buffer(spaced.tobytes()))
                total = words.per_text()
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), text, pa.array(total), pa.array(total - np.diff(left))],
                    ["doc_id", "text", "n_words", "n_removed"],
                )

    return strip


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, group: int = GROUP, busy: int = BUSY) -> DataFrame:
    """Remove each word that lies in a window of ``window`` words which also starts anywhere else in the corpus.

    Takes (doc_id, text) and returns, per input row: doc_id, text (the kept words joined by one space), n_words and
    n_removed. Words are compared as they are, and windows are judged on the input. Null and empty texts give an
    empty text and zeros; texts shorter than a window stay whole. Rows that repeat, with or without their doc_id, are
    occurrences of their own. Other columns are ignored. ``window - group`` must be below 62.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    found = texts.mapInArrow(_stretches(window, group), "text_key long, doc_id long, minimiser long, span long")
    again = found.groupBy("minimiser").agg(F.count("*").alias("n")).where("n > 1")
    wanted = (
        found.join(again, "minimiser")
        .groupBy("text_key")
        .agg(
            F.collect_set(F.struct("span", "minimiser", "n")).alias("spans"),
            F.min("doc_id").alias("sample"),
            F.count("*").alias("rows"),
        )
        .select("text_key", "spans", "sample", (F.col("rows") / F.size("spans")).cast("long").alias("copies"))
    )
    packed = (
        texts.join(wanted, "text_key")
        .where(F.col("doc_id").eqNullSafe(F.col("sample")))
        .select("text_key", "text", "spans", "copies")
        .mapInArrow(_pack(window), "minimiser long, n long, text_key long, copies long, span long, packed binary")
    )
    calm = (
        packed.where(F.col("n") <= busy)
        .repartition("minimiser")
        .sortWithinPartitions("minimiser")
        .mapInArrow(_sorted_bucket(window), "text_key long, span long, marks long")
    )
    single = packed.where(F.col("n") > busy).mapInArrow(
        _single_windows(window), "minimiser long, text_key long, copies long, span long, window long, marks long"
    )
    counted = single.groupBy("minimiser", "window").agg(F.sum("copies").alias("times")).where("times > 1")
    crowded = single.join(counted, ["minimiser", "window"]).select("text_key", "span", "marks")
    marks = calm.unionByName(crowded).groupBy("text_key").agg(F.collect_set(F.struct("span", "marks")).alias("found"))
    return (
        texts.join(marks, "text_key", "left")
        .select("doc_id", "text", "found")
        .mapInArrow(_remove(window), "doc_id long, text string, n_words long, n_removed long")
    )
