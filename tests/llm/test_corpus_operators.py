"""Each corpus operator against a plain version on small rows, with nulls, empty texts, repeats and clashing columns."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from tessera.llm.bpe import encode_texts
from tessera.llm.lines import remove_repeated_lines
from tessera.llm.mixing import mix_sources, mixed_documents
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.near_vectors import near_vectors
from tessera.llm.quality import fit_quality, good_documents, score_quality
from tessera.llm.repeated_passages import remove_repeated_passages
from tessera.llm.secrets import find_secrets, labelled_strings, letter_ratios
from tessera.llm.top_products import top_products
from tessera.llm.toxicity import Restorer, fit_toxicity, letter_model, score_toxicity

# ``node`` and ``copies`` are names that operators use inside
DOCS = "doc_id long, text string, source string, node string, copies int"
LABELS = "doc_id long, quality int, toxic int"
VECTORS = "vec_id long, embedding array<float>, label int, node string"


def words(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choices("abcdefgh", k=draw.randint(3, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: ordinary ones, an exact and a near copy, a shared passage, and empty ones."""
    draw = random.Random(3)
    plain = [" ".join(words(draw, 60)) for _ in range(6)]
    near = plain[0].split(" ")
    near[30] = "changed"
    passage = " ".join(words(draw, 40))
    shared = [f"{' '.join(words(draw, 20))} {passage} {' '.join(words(draw, 20))}" for _ in range(2)]
    return [*plain, plain[1], " ".join(near), *shared, "", None, "one", " \n\t "]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None if k == 4 else f"s{k % 2}", "x", 7) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_repeated_passages(docs, texts):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen: dict[tuple, int] = {}
    for w in split:
        for k in range(len(w) - 34):
            seen[tuple(w[k : k + 35])] = seen.get(tuple(w[k : k + 35]), 0) + 1
    expected = []
    for w in split:
        gone = {k + j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(35)}
        expected.append((len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs).collect()}
    assert [got[k] for k in range(len(texts))] == expected
    again = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs, busy=1).collect()}
    assert again == got


def test_near_duplicates(docs, texts):
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert (got[6].component_id, got[7].component_id) == (1, 0) and not got[6].kept
    assert all(got[k].kept for k in range(len(texts)) if k not in (6, 7))
    assert (got[10].n_shingles, got[11].n_shingles, got[12].n_shingles) == (0, 0, 1)


def edits(one: list[str], two: list[str]) -> int:
    """Words to insert, delete or replace to turn one line into the other."""
    row = list(range(len(two) + 1))
    for i, a in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(two, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def left_by_all_pairs(lines: list[list[str]]) -> list[int]:
    """Places of the lines that stay when each is compared with every other one."""
    group = list(range(len(lines)))
    for b in range(len(lines)):
        for a in range(b):
            if group[a] != group[b] and 5 * edits(lines[a], lines[b]) <= max(len(lines[a]), len(lines[b])):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return sorted(set(group))


def edited(draw: random.Random, line: list[str], n: int) -> list[str]:
    """The line after n edits at made-up places."""
    line = list(line)
    for _ in range(n):
        at, kind = draw.randrange(len(line)), draw.choice(["replace", "replace", "insert", "delete"])
        line[at : at + (kind != "insert")] = [] if kind == "delete" else words(draw, 1)
    return line


def test_lines_with_a_fifth_of_the_words_edited(spark):
    draw = random.Random(5)
    plain = [words(draw, n) for n in (5, 6, 8, 9, 10, 10, 12, 15, 20, 20, 25, 30, 30, 40, 50, 50)]
    lines = [*plain, *(edited(draw, line, 1) for line in plain), *(edited(draw, line, len(line) // 5) for line in plain)]
    frame = spark.createDataFrame([(k, " ".join(line)) for k, line in enumerate(lines)], "doc_id long, text string")
    left = sorted(r.doc_id for r in remove_repeated_lines(frame).where("n_removed = 0").collect())
    assert left == left_by_all_pairs(lines)


def test_lines_just_over_the_allowed_edits_stay(spark):
    draw = random.Random(7)
    lines = [words(draw, 5) for _ in range(1500)]
    rows = [" ".join(line) for line in lines] + [" ".join([*line[:2], *words(draw, 2), line[4]]) for line in lines]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert remove_repeated_lines(frame).where("n_removed > 0").count() == 0


def test_lines_that_differ_in_a_word_or_in_signs(spark):
    draw = random.Random(5)
    long = words(draw, 200)
    changed = [*long[:100], "other", *long[101:]]
    rows = [
        (1, "First line here.\n" + " ".join(long) + "\n--\nfirst LINE, here"),
        (2, " ".join(changed) + "\nsomething else\n--"),
        (3, None), (4, ""), (5, "something else"), (5, "something else"),
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as line", "1 as n_lines")
    got = {r.doc_id: r for r in remove_repeated_lines(frame).collect()}
    assert got[1].text == "First line here.\n" + " ".join(long) + "\n--" and (got[1].n_lines, got[1].n_removed) == (4, 1)
    assert got[2].text == "something else\n--"
    assert got[3].text is None and got[4].text == "" and got[5].text == ""
    assert remove_repeated_lines(frame.limit(0)).count() == 0


def test_near_vectors_and_top_products(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(12, 8))
    vectors = np.concatenate((base, base + 0.1 * draw.normal(size=base.shape), base[:3])).astype(np.float32)
    rows = [(k, v.tolist(), k % 2, "x") for k, v in enumerate(vectors)]
    odd = [(90, None, 0, "x"), (91, [0.0] * 8, 0, "x"), (92, [float("nan")] * 8, 0, "x"), (93, [None] * 8, 0, "x"), (94, vectors[0].tolist(), None, "x")]
    frame = spark.createDataFrame(rows + odd, VECTORS)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93) & (np.arange(27)[:, None] % 2 == np.arange(27) % 2)
    np.fill_diagonal(close, False)
    reach = np.linalg.matrix_power(close.astype(int) + np.eye(27, dtype=int), 27) > 0
    got = {r.vec_id: r for r in near_vectors(frame).collect()}
    assert [(got[k].n_links, got[k].component_id) for k in range(27)] == [(int(close[k].sum()), int(reach[k].argmax())) for k in range(27)]
    assert all(got[k].n_links == 0 and got[k].kept for k in range(90, 95))
    assert near_vectors(frame.limit(0)).count() == 0

    whole = {r[0]: np.floor(64 * np.array(r[1], float)) for r in rows + odd if r[0] not in (90, 92, 93)}
    best = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_products(frame, k=5, every=5).collect()}
    for query in (k for k in whole if k % 5 == 0):
        ranked = sorted((-int(whole[query] @ v), k) for k, v in whole.items() if k != query)[:5]
        assert [best[query, k + 1] for k in range(5)] == [(k, -s) for s, k in ranked]
    assert len(best) == 5 * sum(k % 5 == 0 for k in whole)


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(9)
    rows = [(k, " ".join(["w"] * draw.randint(1, 30)), ("a", "b", "c", None)[min(k % 7, 3)], "x", 7) for k in range(700)]
    docs = spark.createDataFrame([*rows, (700, None, "a", "x", 7), (701, "w " * 900, "b", "x", 7)], DOCS)
    got = mix_sources(docs).toPandas()
    again = mix_sources(docs).toPandas()
    assert sorted(zip(got.doc_id, got.taken)) == sorted(zip(again.doc_id, again.taken))
    assert (got.taken <= 3 * got["size"]).all()
    groups = got.groupby("source_size").agg(taken=("taken", "sum"), target=("target", "first"))
    assert len(groups) == 4 and (abs(groups.taken - groups.target) < 30).all()
    assert abs(groups.target.sum() - got["size"].sum()) < 1e-6 * got["size"].sum()
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == got.copies.sum()
    assert mix_sources(docs.limit(0)).count() == 0


def test_secrets(spark):
    # all of these are made up for the test
    key, digest, run = "AKIA" + "Q7" * 9, "0123456789abcdef" * 2, "zQ7xK2vB9nM4wT8rY1pL5sD3"
    rows = [
        (1, f'é password: "hunter22" and {key}, {digest}'), (2, "token=abc secret=token:abcdefgh"), (3, None), (4, ""),
        (5, f"see {run} there"), (6, "averyordinaryidentifierwithmanyletters"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_secrets(docs).collect()}
    text = rows[0][1]
    assert found[1] == [("assign", 2, 21), ("access", text.index(key), text.index(key) + len(key)), ("hex", text.index(digest), len(text))]
    assert all(found[k] == [] for k in range(2, 7))
    prose = spark.createDataFrame([(" ".join(["ordinary", "identifier", "letters", "averyverylongname", f"number{k}"]),) for k in range(300)], "text string")
    ratios = letter_ratios(labelled_strings(prose))
    more = {r.doc_id: [s.kind for s in r.spans] for r in find_secrets(docs, ratios).collect()}
    assert more[1] == ["assign", "access", "hex"] and more[5] == ["random"] and more[6] == []


def test_tokens_match_the_tokenizers_library(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = tokenizers.Tokenizer.from_file(path)
    odd = ["Don't STOP, it's 2027!", "Ωμέγας ΣΑΣ <|endoftext|> x", "x" * 300, "tab\x1cbed　wide"]
    frame = docs.sparkSession.createDataFrame(list(enumerate([*texts, *odd])), "doc_id long, text string")
    got = {r.doc_id: r for r in encode_texts(frame, path, decoded=True).collect()}
    for k, text in enumerate([*texts, *odd]):
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[k].ids, "<u4").tolist() == ids and got[k].n_tokens == len(ids)
        assert got[k].text == plain.decode(ids, skip_special_tokens=False)


def test_scores_of_held_out_documents(spark):
    draw = random.Random(1)
    good = [" ".join(words(draw, 80)) for _ in range(150)]
    junk = [" ".join(draw.choices(["$$$", "!!!", "1234", "BUY"], k=80)) for _ in range(150)]
    toxic = {k for k in range(0, 300, 3)}
    texts = [t + (" horrid nasty" if k in toxic else "") for k, t in enumerate(good + junk)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 150), int(k in toxic)) for k in range(300)], LABELS)
    quality = fit_quality(docs, labels)
    scores = {r.doc_id: r for r in score_quality(docs, quality).collect()}
    assert all(scores[k].predicted == (k < 150) for k in range(300)) and 0 < scores[900].score == scores[901].score < 1
    assert good_documents(docs.where("doc_id < 300"), quality).count() == 150
    scores = {r.doc_id: r for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    held = [k for k in range(300) if scores[k].held_out]
    assert held and all(scores[k].predicted == (k in toxic) for k in held) and scores[900].predicted == 0
    restorer = Restorer(letter_model(spark.createDataFrame([("horrid nasty words " * 50,)], "text string")))
    assert {"horrid", "nasty"} <= restorer.words("h0rr1d n a s t y")
    assert "horrid" in restorer.words("so h o r r ! d") and "nas" in restorer.words("so n a s")


def test_copies_of_a_text_do_not_fill_the_sample_of_strings(spark):
    texts = [f"identifier_number_{k}" for k in range(5)]
    docs = spark.createDataFrame([(text,) for text in texts for _ in range(20)], "text string")
    assert sorted(r.value for r in labelled_strings(docs, rows=5).where("random = 0").collect()) == texts


def test_one_row_stays_of_near_duplicates_with_equal_or_null_ids(spark):
    draw = random.Random(11)
    one, two = (" ".join(words(draw, 60)) for _ in range(2))
    rows = [(1, one), (1, one), (1, one + " more"), (None, two), (None, two + " more"), (None, None), (None, None)]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert len(left) == 4 and sum(r.doc_id == 1 for r in left) == 1 and sum(r.text is None for r in left) == 2


def test_the_last_stage_also_decodes(docs, texts):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs the vocabulary file")
    got = {r.doc_id: r.text for r in corpus_pipeline.encode(docs.sparkSession, docs, "").collect()}
    assert set(got) == set(range(len(texts))) and "one" in got[texts.index("one")]
