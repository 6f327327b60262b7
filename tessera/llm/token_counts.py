"""Count the tokens of whole texts, with huge texts cut into chunks that many tasks encode at once.

Neighbouring chunks overlap. Within the overlap both encodings are compared: at a place where both start a new word, the
second one is in step with the encoding of the whole text from there on, as a word is cut by what follows it, never by what
precedes it. The first such place joins the two. Only places far enough from the end of the first chunk count, where nothing
that follows could change its words. A text with a seam without such a place is encoded anew with wider overlaps and chunks.

A white space after another character is such a place in every text. So shorter texts are taken as pieces between these
places, and each different piece is encoded once only.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored

#: Characters in a chunk, and how many of them are also in the next one.
CHUNK = 1 << 16
OVERLAP = 1 << 9
#: How much wider chunks and overlaps get when a text can't be joined.
WIDER = 8
#: Characters after a word that may decide where it ends, besides a special token.
LOOK_AHEAD = 3
#: Pieces whose number of tokens a task remembers; the memory is emptied when it is full.
REMEMBERED = 1_000_000
#: White space with what follows it, up to the next white space.
_PIECE = re.compile(r"\s*\S+|\s+")
#: Four control characters that are white space to Python but signs to tokenizers.
_SIGNS = re.compile(r"[\x1c-\x1f]")


class PieceCounter:
    """Counts the tokens of texts, and remembers those of their pieces."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        from tokenizers import Tokenizer

        self.coder = Tokenizer.from_str(definition)
        self.coder.no_truncation()
        self.coder.no_padding()
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        parts = [[text] if _SIGNS.search(text) else _PIECE.findall(text) for text in texts]
        new = list(set().union(*parts).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = list(set().union(*parts))
        self.known.update(zip(new, map(len, self.coder.encode_batch_fast(new, add_special_tokens=False))))
        return [sum(map(self.known.__getitem__, text)) for text in parts]


@functools.lru_cache(1)
def _counter(definition: str) -> PieceCounter:
    """A worker process keeps its counter, and the pieces it knows, from task to task."""
    return PieceCounter(definition)


def _count(definition):
    """Replace each text by its number of tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                numbers = counter.count([text or "" for text in rows.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(numbers, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return count


def _cut(chunk: int, overlap: int):
    """Cut each text into chunks; ``place`` numbers them, and the last one is marked."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch.column("text").to_pylist()):
                own = batch.slice(row, 1).select(["text_key", "check_key"])
                for place, at in enumerate(range(0, max(len(text) - overlap, 1), chunk)):
                    end = at + chunk + overlap
                    columns = [*own.columns, pa.array([place], pa.int64()), pa.array([end >= len(text)]), pa.array([text[at:end]])]
                    yield pa.RecordBatch.from_arrays(columns, ["text_key", "check_key", "place", "last", "text"])

    return cut


def word_starts(coder, text: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Where words start in the text, the number of tokens before each of these places, and the number of all tokens."""
    coded = coder.encode(text, add_special_tokens=False)
    words = np.array([-1 if w is None else w for w in coded.word_ids], np.int64)
    first = np.flatnonzero(np.diff(words, prepend=-2))
    offsets = np.array(coded.offsets, np.int64).reshape(-1, 2)
    return offsets[first, 0], first, len(words)


def _encode_chunks(definition, chunk: int, overlap: int):
    """For each chunk its tokens (seam -1), and for each seam the word starts in the overlap with the tokens to leave out there."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _counter(definition.value).coder
        margin = LOOK_AHEAD + max((len(t.content) for t in coder.get_added_tokens_decoder().values()), default=0)
        for batch in batches:
            for row, (place, last, text) in enumerate(zip(*(batch.column(k).to_pylist() for k in ("place", "last", "text")))):
                at, before, total = word_starts(coder, text)
                seams, places, counts = [np.array([-1])], [np.array([-1])], [np.array([total])]
                if place:
                    inside = at < overlap
                    seams.append(np.full(inside.sum(), place - 1))
                    places.append(at[inside])
                    counts.append(-before[inside])
                if not last:
                    inside = (at >= chunk) & (at < len(text) - margin)
                    seams.append(np.full(inside.sum(), place))
                    places.append(at[inside] - chunk)
                    counts.append(before[inside] - total)
                columns = [pa.array(np.concatenate(c), pa.int64()) for c in (seams, places, counts)]
                keys = [batch.column(k).take(pa.array(np.full(len(columns[0]), row))) for k in ("text_key", "check_key")]
                yield pa.RecordBatch.from_arrays([*keys, *columns], ["text_key", "check_key", "seam", "at", "n"])

    return encode


def _joined(texts: DataFrame, definition, chunk: int, overlap: int) -> DataFrame:
    """(text_key, check_key, n_tokens) of every text; n_tokens is null if a seam has no common word start."""
    key = ["text_key", "check_key"]
    chunks = texts.mapInArrow(_cut(chunk, overlap), "text_key long, check_key long, place long, last boolean, text string")
    found = chunks.repartition("text_key", "place").mapInArrow(
        _encode_chunks(definition, chunk, overlap), "text_key long, check_key long, seam long, at long, n long"
    )
    # both sides of a seam have a row for a common place; chunks have one row each, all at the same place
    places = found.groupBy(*key, "seam", "at").agg(F.count("*").alias("sides"), F.sum("n").alias("n"))
    common = F.when((F.col("seam") < 0) | (F.col("sides") == 2), F.struct("at", "n"))
    seams = places.groupBy(*key, "seam").agg(F.min(common).getField("n").alias("n"), F.max("sides").alias("sides"))
    sums = seams.groupBy(*key).agg(
        F.sum("n").alias("n_tokens"), F.count("n").alias("known"), F.sum(F.when(F.col("seam") < 0, F.col("sides"))).alias("chunks")
    )
    return sums.select(*key, F.when(F.col("known") == F.col("chunks"), F.col("n_tokens")).alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Tokens of whole texts: doc_id, n_bytes (UTF-8) and n_tokens, one row per input row, repeated rows included.

    ``tokenizer`` is the path of a tokenizer definition in JSON that the session's own process can read; its pattern must cut
    words without looking back, as byte-level vocabularies do. Special tokens are not added; where their strings occur in a
    text, they count as one token. Texts of more than ``chunk`` characters are cut up. Null and empty texts have no tokens, and other columns are ignored.
    """
    if not chunk >= overlap > 0:
        raise ValueError("an overlap must be shorter than a chunk")
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    # a text has as many characters as bytes at most, so the cheap test comes first
    is_long = (F.col("n_bytes") > chunk) & (F.length("text") > chunk)
    result = "doc_id long, n_bytes long, n_tokens long"
    short = sized.where(~F.coalesce(is_long, F.lit(False))).select("doc_id", "n_bytes", "text").mapInArrow(_count(definition), result)

    keyed = sized.where(is_long).withColumns({"text_key": F.xxhash64("text"), "check_key": F.xxhash64(F.lit("second"), "text")})
    key = ["text_key", "check_key"]
    rows = stored(keyed.select("doc_id", "n_bytes", *key))
    left, known = keyed.dropDuplicates(key).select(*key, "text"), None
    while True:
        counts = stored(_joined(left, definition, chunk, overlap))
        done = counts.where("n_tokens is not null")
        known = done if known is None else known.unionByName(done)
        open_keys = counts.where("n_tokens is null").select(*key)
        if open_keys.isEmpty():
            return short.unionByName(rows.join(known, key).select("doc_id", "n_bytes", "n_tokens"))
        chunk, overlap = chunk * WIDER, overlap * WIDER
        left = left.join(open_keys, key, "left_semi")
