"""The conversation trie, token counts and resampling against plain versions on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest

from tessera.llm.prefix_trie import prefix_trie
from tessera.llm.resampling import exact_ranks, importance_resample
from tessera.llm.token_counts import count_tokens

FIELDS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "n_ends", "ends_sha256"]


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes, found by comparing whole beginnings."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = set()
    for start, ids in members.items():
        below = [p for p in members if p[: len(start)] == start]
        parents = {p[:-1] for p in members if p}
        ends = sorted(c for c in ids if len(conversations[c]) == len(start))
        found.add((
            min(ids), len(start), min(members[start[:-1]]) if start else None, len(ids),
            sum(len(p) == len(start) + 1 for p in below), sum(p not in parents for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), len(ends),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return found


@pytest.mark.parametrize("height", [2, 16])
def test_trie_of_conversations(spark, height):
    draw = random.Random(4)
    # made-up turns: few different ones, so that beginnings are shared, also deep ones
    conversations = {c: [(draw.choice("ab"), "é" if k < 3 else "same") for k in range(draw.choice([0, 1, 2, 5, 19]))] for c in range(24)}
    rows = [(c, k or None, role if role == "a" else None, text, 1) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rows += [(None, 0, "a", "no conversation", 1), (50, 1, "a", None, 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in [*conversations, 3, None]], "conv_id long")
    expected = plain_trie({c: [(r if r == "a" else "", t) for r, t in turns] for c, turns in conversations.items()} | {50: [("a", "")]})
    got = [tuple(r) for r in prefix_trie(turns, ids, height).select(*FIELDS).collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert prefix_trie(turns.limit(0)).count() == 0


def test_token_counts_join_chunks(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coder = tokenizers.Tokenizer.from_file(path)
    draw = random.Random(2)
    parts = ["it's", "'", "r", "é", "😀", "   ", "\n\n", " ", "x", "The quick", "123", "!?", "<|endoftext|>", "<|endof", "漢字", "\x1c"]
    texts = ["".join(draw.choices(parts, k=n)) for n in (1, 5, 60, 300, 300, 1000)]
    # runs without a word start, so that overlaps must widen; and the same row twice
    texts += [None, "", "a" * 900, " " * 400 + "b", "ab" * 300 + " " + "c" * 300, texts[4]]
    docs = spark.createDataFrame([(k % 11, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    expected = Counter((k % 11, len((t or "").encode()), len(coder.encode(t or "", add_special_tokens=False))) for k, t in enumerate(texts))
    for chunk, overlap in ((64, 32), (1 << 16, 1 << 9)):
        assert Counter(tuple(r) for r in count_tokens(docs, path, chunk, overlap).collect()) == expected
    assert count_tokens(docs.limit(0), path).count() == 0


def plain_features(text: str | None) -> tuple[int, list[int]]:
    lower = bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode())
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [zlib.crc32(f) % 50 for f in words + [a + b" " + b for a, b in zip(words, words[1:])]]


def test_resampling_towards_a_target(spark):
    draw = random.Random(6)
    texts = [" ".join(draw.choices(["One", "two", "drei", "vièr", "5five", "x" * 90, "-"], k=draw.randint(0, 12))) for _ in range(60)]
    texts += [None, "", "One,two;DREI"]
    target = ["one two one two", None]
    counts = [Counter(b for t in part for b in plain_features(t)[1]) for part in (texts, target)]
    total, aim = (sum(c.values()) for c in counts)
    gain = [math.floor(1000 * math.log((counts[1][b] + 1) * (total + 50) / ((counts[0][b] + 1) * (aim + 50)))) for b in range(50)]
    expected = {}
    for k, text in enumerate(texts):
        n, found = plain_features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        drawn = int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16)
        expected[k] = [n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32))), None]
    able = sorted((-row[3], k) for k, row in expected.items() if row[0] >= 5)
    for rank, (_, k) in enumerate(able[: len(able) * 40 // 100], 1):
        expected[k][4] = rank
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, score int")
    aims = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r[0]: list(r)[1:] for r in importance_resample(docs, aims, 40, 5, buckets=50).collect()}
    assert got == expected
    assert importance_resample(docs.limit(0), aims).count() == 0


def test_exact_ranks_with_ties(spark):
    rows = spark.createDataFrame([(k % 7, k // 2) for k in range(999)], "score long, id long").repartition(5)
    ranked = sorted((r["rank"], -r.score, r.id) for r in exact_ranks(rows, ["id"], "score", samples=40, segments=9).collect())
    assert [r[0] for r in ranked] == list(range(1, 1000))
    assert [r[1:] for r in ranked] == sorted(r[1:] for r in ranked)
