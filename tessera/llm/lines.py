"""Remove lines that repeat another line of the corpus, also where a few words differ.

A line is compared by its words in lower case. Its SimHash sums the hashes of the words bit by bit. Lines whose
SimHashes differ in up to two bits agree in two of four blocks of bits, so each pair of blocks is a bucket. In a bucket
all lines are compared with one of them only, by the edit distance between their words. That links most near copies
cheaply. An exact pass finds the rest: lines within the allowed edits have one of their longest runs of three words in
common. Lines that share such a run are compared with a few centres first, then with every line that is still in another
group. What hangs together is one group, of which the first line in the corpus stays. Words, SimHashes and runs are
computed on the bytes of Arrow batches; Spark's own functions do the rest.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.graph import components
from tessera.llm.near_duplicates import _pairs
from tessera.llm.tables import StoredSteps
from tessera.llm.words import ragged, run_hashes, scramble, slices, split_words, text_bytes

BREAK = "\n"
#: What parts the words of a line: ASCII spaces, control characters and signs.
_APART = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
#: Share of words that an edit may leave changed in linked lines.
DIFFERENCE = 0.2
#: Signs that stand for words when edits are counted: the ideographs of Unicode's basic block, so that different words hardly ever look alike.
FIRST_SIGN, SIGNS = 0x4E00, 20_992
BLOCK_BITS = 15
BLOCKS = 4
#: Words in a run, unless so many edits are allowed that only shorter runs are sure to be left.
RUN = 3
#: Times that lines with a run in common are compared with another centre before all that are still apart.
TURNS = 2
#: Shares in which the runs are shuffled one after the other: more of them take less disk space and more time.
SHARES = 2
#: Columns of marks that tell most lines apart without their words.
MARKS = [f"marks_{k}" for k in range(4)]
#: Lines whose runs are sorted at once, as a power of two.
LINE_BITS = 12


def _worded_lines(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """The lines of a slice of texts that have a word: their text, place and hash; then all word hashes, their lengths and each line's first one."""
    data, offsets = text_bytes(pc.utf8_lower(pc.fill_null(texts, "")))
    words = split_words(data, offsets, _APART)
    breaks = np.flatnonzero(data == ord(BREAK))
    text = np.repeat(np.arange(len(texts)), words.per_text())
    before = np.searchsorted(breaks, words.starts)
    fresh = np.ones(len(text), bool)
    fresh[1:] = (before[1:] != before[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(fresh)
    at = before[first] - np.searchsorted(breaks, offsets[text[first]])
    edges = np.append(first, len(text))
    hashes = words.hashes()
    return text[first], at, run_hashes(hashes, edges[:-1], edges[1:]).view(np.int64), hashes, words.ends - words.starts, edges


def simhash(hashes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """For each line, the bits that more than half of its words' hashes have set."""
    if len(edges) < 2:
        return np.zeros(0, np.int64)
    columns = hashes.view(np.uint8).reshape(-1, 8)
    half = np.diff(edges)[:, None]
    signs = np.empty((len(edges) - 1, 8), np.uint8)
    for k in range(8):
        ones = np.unpackbits(columns[:, k]).reshape(-1, 8)
        signs[:, k] = np.packbits(2 * np.add.reduceat(ones, edges[:-1], axis=0, dtype=np.int64) > half, axis=1)[:, 0]
    return signs.view(np.int64)[:, 0]


def _signs(hashes: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Each line as a string with one sign for each word."""
    points = FIRST_SIGN + (hashes % np.uint64(SIGNS)).astype(np.int64)
    # three bytes of UTF-8 for every sign
    data = np.stack((0xE0 | points >> 12, 0x80 | points >> 6 & 63, 0x80 | points & 63), axis=1).astype(np.uint8)
    return pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer((3 * edges).astype(np.int32)), pa.py_buffer(data.tobytes()))


def _counted(hashes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A hash for each word of a line and the number of times it came before in that line; lines keep their places, words don't."""
    bits = np.uint64(len(edges).bit_length())
    owner = np.repeat(np.arange(len(edges) - 1, dtype=np.uint64), np.diff(edges))
    keys = owner << (np.uint64(64) - bits) | hashes >> bits
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    _, before = ragged(np.diff(np.append(first, len(keys))))
    return scramble(hashes[order] + before.astype(np.uint64))


def _marks(hashes: np.ndarray, edges: np.ndarray) -> list[pa.Array]:
    """For each line, 64 marks in each column of MARKS.

    Every word turns one over, so long lines differ as much as short ones. A repeated word turns over another mark each time,
    so that its repeats don't cancel out.
    """
    if len(edges) < 2:
        return [pa.array([], pa.int64())] * len(MARKS)
    hashes = _counted(hashes, edges)
    mark = np.uint64(1) << (hashes >> np.uint64(58))
    column = hashes >> np.uint64(50) & np.uint64(255)
    return [pa.array(np.bitwise_xor.reduceat(np.where(column % np.uint64(len(MARKS)) == k, mark, np.uint64(0)), edges[:-1]).view(np.int64)) for k in range(len(MARKS))]


def _sign_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, _, _ in slices(batch):
            text, at, line, hashes, _, edges = _worded_lines(rows.column("text"))
            owner = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("document").take(owner),
                    rows.column("doc_id").take(owner),
                    pa.array(at.astype(np.int32)),
                    pa.array(line),
                    pa.array(simhash(hashes, edges)),
                    _signs(hashes, edges),
                    *_marks(hashes, edges),
                ],
                ["document", "doc_id", "at", "line", "bits", "signs", *MARKS],
            )


def line_runs(hashes: np.ndarray, lengths: np.ndarray, edges: np.ndarray, difference: float) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each line's longest runs of words, of which lines within the allowed edits have at least one in common.

    A run starts at each word; the last ones are cut short by the end of the line. An edit changes ``size`` runs at most, so
    of n words' runs no more than size * difference * n are missing in the other line. The first run in any fixed order that
    both have is thus among the first of each, one more than may be missing. Runs with more bytes come first, as they are rarer.
    Returns the line and the hash of each run.
    """
    size = max(1, min(RUN, math.ceil(1 / difference) - 1)) if difference > 0 else RUN
    counts = np.diff(edges)
    # shorter lines have no near copies but equal ones
    counts = np.where((counts + 1) * difference + 1e-6 >= 1, counts, 0)
    total = np.concatenate(([0], np.cumsum(lengths)))
    found = []
    for low in range(0, len(counts), 1 << LINE_BITS):
        part = counts[low : low + (1 << LINE_BITS)]
        owner, place = ragged(part)
        starts = edges[low + owner] + place
        ends = np.minimum(starts + size, edges[low + owner + 1])
        short = (63 - np.minimum(total[ends] - total[starts], 63)).astype(np.uint64)
        # sorted by line, then length, then hash, all in one number
        keys = owner.astype(np.uint64) << np.uint64(64 - LINE_BITS) | short << np.uint64(58 - LINE_BITS) | run_hashes(hashes, starts, ends) >> np.uint64(6 + LINE_BITS)
        keys = np.unique(keys)
        owner = (keys >> np.uint64(64 - LINE_BITS)).astype(np.int64)
        _, place = ragged(np.bincount(owner, minlength=len(part)))
        chosen = place <= np.floor(part * (size * difference) + 1e-6)[owner]
        found.append((low + owner[chosen], (keys[chosen] & np.uint64((1 << 64 - LINE_BITS) - 1)).view(np.int64)))
    return tuple(np.concatenate(parts) for parts in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _runs(difference: float, share: int):
    """Emit the runs of all lines whose hash leaves ``share`` when divided by SHARES, each line once for a slice of texts."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, _ in slices(batch):
                _, _, line, hashes, lengths, edges = _worded_lines(rows.column("text"))
                owner, bucket = line_runs(hashes, lengths, edges, difference)
                again = np.ones(len(line), bool)
                again[np.unique(line, return_index=True)[1]] = False
                chosen = (bucket % SHARES == share) & ~again[owner]
                yield pa.RecordBatch.from_arrays([pa.array(bucket[chosen]), pa.array(line[owner[chosen]])], ["run", "node"])

    return runs


def _candidates(lines: DataFrame) -> DataFrame:
    """Each line of a bucket with the bucket's centre, which differs from bucket to bucket."""
    mask = (1 << BLOCK_BITS) - 1
    keys = [
        F.shiftleft(F.shiftrightunsigned("bits", BLOCK_BITS * a).bitwiseAND(mask), BLOCK_BITS)
        .bitwiseOR(F.shiftrightunsigned("bits", BLOCK_BITS * b).bitwiseAND(mask))
        .bitwiseOR(F.lit(k << 2 * BLOCK_BITS))
        for k, (a, b) in enumerate(itertools.combinations(range(BLOCKS), 2))
    ]
    hits = lines.select("line", F.explode(F.array(*keys)).alias("bucket"))
    centres = hits.groupBy("bucket").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low < high")
    return (
        hits.join(centres, "bucket")
        .select("line", F.when(F.col("bucket") % 2 == 0, F.col("low")).otherwise(F.col("high")).alias("centre"))
        .where("line <> centre")
        .select(F.greatest("line", "centre").alias("a"), F.least("line", "centre").alias("b"))
        .distinct()
    )


def _shared_runs(texts: DataFrame, difference: float, steps: StoredSteps) -> DataFrame:
    """(bucket, node): different lines that have runs in common.

    A long passage gives many runs with the same lines. Runs whose lines have the same ends in two orders share a bucket, so
    such a passage is one bucket and no two lines with a common run are parted. Shares of the runs follow one another to save
    disk space.
    """
    shares = []
    for share in range(SHARES):
        hits = texts.select("text").mapInArrow(_runs(difference, share), "run long, node long")
        run = Window.partitionBy("run")
        ends = hits.withColumns({"low": F.min("node").over(run), "high": F.max("node").over(run), "other": F.min(F.xxhash64("node")).over(run)})
        shares.append(steps.store(ends.where("low < high").select(F.xxhash64("low", "high", "other").alias("bucket"), "node").distinct()))
    shared = steps.store(functools.reduce(DataFrame.unionByName, shares).distinct())
    steps.free(*shares)
    return shared


def _may_link(difference: float) -> Column:
    """Whether a line and another one, with columns in _b, are close enough in length and marks for the allowed edits.

    A changed word changes two marks at most, one more or less word only one.
    """
    allowed = F.floor(difference * F.greatest("size", "size_b"))
    longer = F.abs(F.col("size") - F.col("size_b"))
    changed = functools.reduce(Column.__add__, (F.bit_count(F.col(c).bitwiseXOR(F.col(f"{c}_b"))) for c in MARKS))
    return (longer <= allowed) & (changed <= 2 * allowed - longer)


def _outlines(words: DataFrame) -> DataFrame:
    """What tells most lines apart without their words."""
    return words.select(F.col("line").alias("node"), F.length("signs").alias("size"), *MARKS)


def _other(rows: DataFrame, *keys: str) -> DataFrame:
    """The same rows with all columns but ``keys`` in _b."""
    return rows.select(*keys, *(F.col(c).alias(f"{c}_b") for c in rows.columns if c not in keys))


def _outlined(shared: DataFrame, words: DataFrame) -> DataFrame:
    """The lines of each bucket with their outlines and how many others they meet in all their buckets."""
    crowds = shared.groupBy("bucket").agg(F.count("*").alias("n"))
    met = shared.join(crowds, "bucket").groupBy("node").agg(F.sum("n").alias("met"))
    return shared.join(_outlines(words).join(met, "node"), "node")


def _mixed(shared: DataFrame, found: DataFrame) -> DataFrame:
    """Lines of the buckets that hold several groups, each with its group."""
    placed = shared.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return placed.join(several.select("bucket"), "bucket")


def _stars(mixed: DataFrame, turn: int, difference: float) -> DataFrame:
    """Pairs of each bucket's centre with lines of other groups that may be linked with it.

    The first centre is the line that meets most others, as the original of many edited copies does. Later ones are drawn.
    """
    order = F.xxhash64("node", "bucket", F.lit(turn)) if turn else F.col("met")
    kept = ("node", "component", "size", *MARKS)
    centres = mixed.groupBy("bucket").agg(F.max(F.struct(order.alias("order"), *kept)).alias("centre")).select("bucket", *(F.col(f"centre.{c}") for c in kept))
    return _pairs(mixed.join(_other(centres, "bucket"), "bucket").where("component <> component_b").where(_may_link(difference)), "node_b")


def _apart(mixed: DataFrame, difference: float) -> DataFrame:
    """All pairs of lines with a run in common that are in different groups and may be linked."""
    # pairs within the run's main group need no comparison, so one side leaves it out
    main = (
        mixed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
        .groupBy("bucket").agg(F.max(F.struct("n", "component")).getField("component").alias("main"))
    )
    other = _other(mixed.join(main, "bucket").where("component <> main").drop("main", "met"), "bucket")
    return _pairs(mixed.join(other, "bucket").where("component <> component_b").where(_may_link(difference)), "node_b")


def _likely(pairs: DataFrame, words: DataFrame, difference: float) -> DataFrame:
    """The pairs that may be linked, found without their words, which take far more space."""
    outlines = _outlines(words)
    both = pairs.join(outlines.withColumnRenamed("node", "a"), "a").join(_other(outlines).withColumnRenamed("node_b", "b"), "b")
    return both.where(_may_link(difference)).select("a", "b")


def _linked(pairs: DataFrame, lines: DataFrame, difference: float) -> DataFrame:
    """The pairs of lines with at most the share ``difference`` of their words edited."""
    one, two = (
        lines.select(F.col("line").alias(side), F.col("signs").alias(f"signs_{side}")) for side in "ab"
    )
    allowed = F.floor(difference * F.greatest(F.length("signs_a"), F.length("signs_b"))).cast("int")
    return (
        pairs.join(one, "a").join(two, "b")
        .where(F.abs(F.length("signs_a") - F.length("signs_b")) <= allowed)
        .where(F.expr(f"levenshtein(signs_a, signs_b, cast(floor({difference} * greatest(length(signs_a), length(signs_b))) as int)) >= 0"))
        .select("a", "b")
    )


def remove_repeated_lines(docs: DataFrame, difference: float = DIFFERENCE) -> DataFrame:
    """Remove every line that repeats an earlier one, with at most the share ``difference`` of its words edited.

    Takes (doc_id, text) and returns all columns of ``docs``, with the other lines as text, and adds n_lines and n_removed. The
    first line of a group by doc_id (null last) and place stays. Lines without a letter, digit or non-ASCII character are no
    repeats and stay. Null texts stay null and have no lines. Rows that repeat both doc_id and text are one document and
    all keep the same lines. Columns named n_lines and n_removed are replaced.
    """
    keyed = docs.withColumn("_document", F.xxhash64("doc_id", "text"))
    texts = keyed.select(F.col("_document").alias("document"), F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id"), "text")
    steps = StoredSteps()
    lines = steps.store(texts.mapInArrow(_sign_lines, ", ".join(["document long, doc_id long, at int, line long, bits long, signs string", *(f"{c} long" for c in MARKS)])))
    # equal lines have equal hashes: one row for each, however often it occurs
    candidates = steps.store(_candidates(lines.select("line", "bits").distinct()))
    shared = _shared_runs(texts, difference, steps)
    met = shared.select(F.col("node").alias("line")).unionByName(candidates.select(F.explode(F.array("a", "b")).alias("line"))).distinct()
    # the words of lines that are compared with any other
    words = steps.store(lines.select("line", "signs", *MARKS).join(met, "line", "left_semi").dropDuplicates(["line"]))
    places = steps.store(lines.select("document", "doc_id", "at", "line"))
    steps.free(lines)
    links = steps.store(_linked(_likely(candidates, words, difference), words, difference))
    steps.free(candidates)
    outlined = steps.store(_outlined(shared, words))
    steps.free(shared)
    for turn in range(TURNS):
        mixed = steps.store(_mixed(outlined, components(links)))
        pairs = steps.store(_stars(mixed, turn, difference))
        steps.free(mixed)
        more = steps.store(links.unionByName(_linked(pairs, words, difference)))
        steps.free(pairs, links)
        links = more
    mixed = steps.store(_mixed(outlined, components(links)))
    steps.free(outlined)
    pairs = steps.store(_apart(mixed, difference))
    steps.free(mixed)
    groups = components(links.unionByName(_linked(pairs, words, difference))).withColumnRenamed("node", "line")
    steps.free(pairs, words, links)
    placed = steps.store(places.join(groups, "line", "left").select("document", "doc_id", "at", F.coalesce("component", "line").alias("group")))
    steps.free(places)
    first = placed.groupBy("group").agg(F.min(F.struct("doc_id", "at", "document")).alias("first"), F.count("*").alias("n")).where("n > 1")
    gone = (
        placed.join(first, "group")
        .where("document <> first.document or at <> first.at")
        .groupBy("document", F.floor(F.col("at") / 64).alias("part"))
        .agg(F.bit_or(F.expr("shiftleft(1L, at % 64)")).alias("marks"))
        .groupBy("document")
        .agg(F.map_from_entries(F.collect_list(F.struct("part", "marks"))).alias("_gone"))
    )
    split = F.split("text", BREAK, -1)

    def stays(_: Column, at: Column) -> Column:
        marks = F.coalesce(F.try_element_at("_gone", F.floor(at / 64)), F.lit(0).cast("long"))
        return F.getbit(marks, at % 64) == 0

    kept = F.when(F.col("_gone").isNull(), split).otherwise(F.filter(split, stays))
    joined = keyed.join(gone.withColumnRenamed("document", "_document"), "_document", "left").withColumn("_kept", kept)
    counts = {"n_lines": F.coalesce(F.size(split), F.lit(0)), "n_removed": F.coalesce(F.size(split) - F.size("_kept"), F.lit(0))}
    joined = joined.withColumns({k: F.when(F.col("text").isNull(), 0).otherwise(v).cast("long") for k, v in counts.items()})
    return joined.withColumn("text", F.array_join("_kept", BREAK)).drop("_document", "_gone", "_kept")
