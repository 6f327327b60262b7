"""Encode texts to token ids with a published BPE vocabulary, and decode them again.

A short word is held as one contiguous array of parts beside an array of the ranks of adjacent parts. The pair with
the lowest rank is merged by deleting the boundary between its parts, and only the two neighbouring ranks are looked up
again; many words take these steps together. Words of unusual length use a heap over the same ranks instead, as
scanning them would take quadratic time.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of more parts than this are merged with a heap.
SHORT = 64
#: Words whose ids a task remembers; the memory is emptied when it is full.
REMEMBERED = 400_000
NEVER = 1 << 40
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in plain}
    letters.update((b, chr(256 + k)) for k, b in enumerate(b for b in range(256) if b not in letters))
    return [letters[b] for b in range(256)]


class WordCoder:
    """Ids and texts for a tokenizer file of the kind: BPE, byte letters, word-end suffix, lower case, no decoder."""

    def __init__(self, definition: dict):
        model = definition["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.special = {t["content"]: t["id"] for t in definition.get("added_tokens", [])}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pieces = regex.compile(definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + r"|\n")
        self.spaces = regex.compile(r"[\s--[\x1c-\x1f]]+", regex.V1)
        tokens = {i: t for t, i in (self.vocabulary | self.special).items()}
        self.names = [tokens.get(i, "") for i in range(max(tokens) + 1)]
        ids = self.vocabulary
        self.merged = np.array([ids[a + b] for a, b in merges])
        pairs = np.array([ids[a] * len(self.names) + ids[b] for a, b in merges])
        self.pair_ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.pair_ranks]
        # one pair beyond all others, so that a search always ends on an entry
        self.pairs, self.pair_ranks = np.append(self.pairs, NEVER), np.append(self.pair_ranks, NEVER)
        self.by_pair = dict(zip(self.pairs.tolist(), self.pair_ranks.tolist()))
        letters = byte_letters()
        self.first_ids = np.array([ids[c] for c in letters])
        self.last_ids = np.array([ids[c + suffix] for c in letters])
        self.always = {t: i.to_bytes(4, "little") for t, i in self.special.items()}
        self.known: dict[str, bytes] = dict(self.always)
        self.stops = re.compile(r"([.,])(?<=[^\W\d_][.,])(?=\s)")

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbouring parts, or NEVER."""
        pairs = left * len(self.names) + right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], NEVER)

    def merge(self, parts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge many short words at once, one per row; returns their parts, and how many each has left.

        ``ranks`` runs beside ``parts``: entry k is the rank of parts k and k + 1. Each round finds the lowest rank
        of every word, leftmost among equals, merges there, and looks up the two ranks that this changes.
        """
        places = np.arange(parts.shape[1])
        ranks = np.full(parts.shape, NEVER)
        ranks[:, :-1] = np.where(places[1:] < lengths[:, None], self._ranks(parts[:, :-1], parts[:, 1:]), NEVER)
        done, left, row, sizes = parts.copy(), lengths.copy(), np.arange(len(parts)), lengths
        while len(row):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(row)), at]
            if (best == NEVER).any():
                ended, live = best == NEVER, best < NEVER
                done[row[ended]], left[row[ended]] = parts[ended], sizes[ended]
                parts, ranks, row, sizes, at, best = (x[live] for x in (parts, ranks, row, sizes, at, best))
            each, sizes = np.arange(len(row)), sizes - 1
            parts[each, at] = self.merged[best]
            # delete the boundary: what is right of it moves up by one
            moved = np.minimum(places + (places > at[:, None]), len(places) - 1)
            parts, ranks = np.take_along_axis(parts, moved, 1), np.take_along_axis(ranks, moved, 1)
            after = np.minimum(at + 1, len(places) - 1)
            ranks[each, at] = np.where(at + 1 < sizes, self._ranks(parts[each, at], parts[each, after]), NEVER)
            inner = np.flatnonzero(at)
            at = at[inner]
            ranks[inner, at - 1] = self._ranks(parts[inner, at - 1], parts[inner, at])
        return done, left

    def _merge_long(self, parts: list[int]) -> list[int]:
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] >= 0:
                left, right = parts[at], parts[after[at]]
                rank = self.by_pair.get(left * len(self.names) + right)
                if rank is not None:
                    heapq.heappush(queue, (rank, at, left, right, int(self.merged[rank])))

        for k in range(len(parts) - 1):
            offer(k)
        while queue:
            _, at, left, right, merged = heapq.heappop(queue)
            gone = after[at]
            if parts[at] != left or gone < 0 or parts[gone] != right:
                continue
            parts[at], parts[gone] = merged, -1
            after[at] = after[gone]
            if after[gone] >= 0:
                before[after[gone]] = at
            offer(before[at])
            offer(at)
        return [p for p in parts if p >= 0]

    def _pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece (a run of letters, a digit or a run of signs), as little-endian 32-bit integers."""
        data = np.frombuffer("".join(pieces).encode(), np.uint8)
        lengths = np.array([len(p.encode()) for p in pieces])
        ends = np.cumsum(lengths)
        parts = self.first_ids[data]
        parts[ends - 1] = self.last_ids[data[ends - 1]]
        found: list[bytes] = [b""] * len(pieces)
        for low, high in ((0, 6), (6, 12), (12, 24), (24, SHORT)):
            chosen = np.flatnonzero((lengths > low) & (lengths <= high))
            size = lengths[chosen]
            grid = np.minimum((ends[chosen] - size)[:, None] + np.arange(high), len(parts) - 1)
            merged, left = self.merge(parts[grid], size)
            packed = merged.astype("<u4")
            for k, row, n in zip(chosen.tolist(), packed, (4 * left).tolist()):
                found[k] = row.tobytes()[:n]
        for k in np.flatnonzero(lengths > SHORT).tolist():
            long = parts[ends[k] - lengths[k] : ends[k]].tolist()
            found[k] = np.array(self._merge_long(long), "<u4").tobytes()
        return found

    def learn(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each normalised text without spaces."""
        cut = self.pieces.findall("\n".join(words))
        new = [p for p in dict.fromkeys(cut) if p != "\n"]
        ids = dict(zip(new, self._pieces(new))) if new else {}
        found, own = [], b""
        for piece in cut:
            if piece == "\n":
                found.append(own)
                own = b""
            else:
                own += ids[piece]
        return dict(zip(words, [*found, own]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts. Strings of special tokens become these tokens."""
        parts = [self._split(text) for text in texts]
        new = set().union(*parts).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known = dict(self.always)
            new = set().union(*parts).difference(self.known)
        if new:
            self.known.update(self.learn(list(new)))
        return [b"".join(map(self.known.__getitem__, text)) for text in parts]

    def _split(self, text: str) -> list[str]:
        if self.at_special is not None and "<|" in text:
            parts = self.at_special.split(text)
            return [w for p in parts for w in ([p] if p in self.special else self._words(p))]
        return self._words(text)

    def _words(self, text: str) -> list[str]:
        # lower case goes letter by letter, so a final capital sigma is no exception
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # a comma or full stop after a letter is a piece of its own, and its word then is the same as without it
        text = self.stops.sub(r" \1", text)
        # str.split also parts at four control characters that the vocabulary takes for signs
        return self.spaces.split(text) if any(c in text for c in _SEPARATORS) else text.split()

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, joined by spaces: what a vocabulary without a decoder stands for."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(1)
def _coder(definition: str) -> WordCoder:
    """A worker process keeps its coder, and the words it knows, from task to task."""
    return WordCoder(json.loads(definition))


def encode_texts(docs: DataFrame, tokenizer: str, decoded: bool = False) -> DataFrame:
    """Encode whole texts: doc_id, n_tokens and ids (little-endian unsigned 32-bit integers, as token files hold them).

    ``tokenizer`` is the path of a tokenizer definition in JSON that the session's own process can read; tasks get
    its content. With ``decoded``, a text column holds the ids decoded again. Null and empty texts give no tokens.
    One row comes out per input row, repeated rows included; other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids = coder.encode([text or "" for text in rows.column("text").to_pylist()])
                columns = [rows.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())]
                names = ["doc_id", "n_tokens", "ids"]
                if decoded:
                    columns.append(pa.array([coder.decode(i) for i in ids], pa.string()))
                    names.append("text")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n_tokens long, ids binary" + (", text string" if decoded else "")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, schema)
